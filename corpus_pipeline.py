"""From raw documents to packed training sequences, in stages that are each written before the next.

Every stage takes the session, the documents that the one before it left, and the data folder (for tables
other than ``documents``). All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.jobs import letter_share, read, word_tokenizer
from funnelcast.llm.line_duplicates import drop_repeated_lines
from funnelcast.llm.mixing import mix_sources
from funnelcast.llm.near_duplicates import near_duplicates
from funnelcast.llm.packing import pack_documents
from funnelcast.llm.toxicity import score_toxicity
from funnelcast.operators.joins import bounded_broadcast
from funnelcast.operators.staging import staged

BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those named in ``ids``. Documents without an id stay."""
    return docs.join(bounded_broadcast(staged(ids.select("doc_id").distinct()), BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    scored = score_toxicity(docs, read(spark, sf_dir, "labels"), F.lit(True))
    return _without(docs, scored.where("predicted = 1"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and leave out documents of which nothing remains."""
    cleaned = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.where((F.col("dropped") == 0) | (F.trim("text") != "")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of words."""
    mixed = mix_sources(docs, quality=letter_share()).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    often = bounded_broadcast(staged(mixed.where("copies > 0")), BROADCAST_IDS)
    taken = docs.join(often, F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Each stage's result is written to the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs

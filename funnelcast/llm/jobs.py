"""Runnable training-data jobs: each takes a session and a data folder and returns a DataFrame.

The tokenizer file comes from the folder that the environment variable TOKENIZER_DIR names; it has to lie
at the same path on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .embedding_duplicates import near_embeddings
from .exact_duplicates import exact_duplicates
from .fingerprints import compare_with_edits
from .language import identify_languages
from .line_duplicates import drop_repeated_lines
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .tokens import token_counts
from .toxicity import score_toxicity
from .whitening import whiten


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file that token counts and packed sequences are made with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def letter_share(text_col: str = "text"):
    """A document's quality for sampling: the share of letters in its text, from 0.05 to 1."""
    letters = F.length(F.regexp_replace(text_col, r"[^\p{L}]+", ""))
    return F.greatest(F.coalesce(letters / F.greatest(F.length(text_col), F.lit(1)), F.lit(0.0)), F.lit(0.05))


def _fold(parts: int):
    """A fixed part of the documents, by checksum of the id, for telling learning rows from held-out ones."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier document or line already has."""
    return drop_repeated_lines(read(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "dropped")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), word_tokenizer())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = _fold(4) == 2
    found = identify_languages(read(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of all sources at their target weights."""
    mixed = mix_sources(read(spark, data_dir, "documents"), quality=letter_share())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(read(spark, data_dir, "documents"), word_tokenizer())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point nearly the same way."""
    return near_embeddings(read(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    held_out = _fold(5) == 0
    found = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SimHash fingerprint of every document, set against an edited copy and an unrelated document."""
    return compare_with_edits(read(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of those with the same text stays: the one with the largest id."""
    return exact_duplicates(read(spark, data_dir, "documents"), keep="largest")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components of all, scaled to variance one."""
    found = whiten(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))

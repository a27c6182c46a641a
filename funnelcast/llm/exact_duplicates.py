"""Exact duplicates of whole texts, found by merging sorted runs of digests in a tree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.staging import staged

WAYS = 16  # runs that one merge takes in; a power of two
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TEXT = ["digest", "check"]  # equal in equal texts


def without_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _merged(runs: DataFrame, run: Column, best: Column) -> DataFrame:
    """One row for each text of each run, in the order of the digests."""
    one = runs.groupBy(run.alias("run"), *_TEXT).agg(best.alias("best"), F.sum("n").alias("n"))
    return staged(one.sortWithinPartitions("run", *_TEXT))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """For every document, which document of the same text stays.

    Texts are the same when they are identical after lower-casing A-Z; a null text counts as empty. Of
    each group the row with the ``keep`` id stays, "smallest" or "largest". An id that is null comes after
    all others. Of rows that repeat the same id and text, one stays. An empty table gives no rows.

    Returns, for each input row, ``doc_id``, ``keep_id`` (the id that stays), ``group_size`` (rows of that
    text), ``kept`` and ``text_sha256``.

    The texts are read once. Each input partition becomes a run of digests, one row for a text, sorted.
    Runs then merge, ``WAYS`` at a time, until one is left, and each merge keeps the best id of a text.
    An id counts for a text only where SHA-256 and a second checksum both agree. The result goes back down
    the same tree. So the copies of one text, however many, meet at most ``WAYS`` at a time on the way
    up, and on the way down each partition's copies look for their result apart from all others.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    best = (F.max if largest else F.min)("best")
    known = F.col("id").isNotNull() if largest else F.col("id").isNull()
    text = documents.select(F.col(id_col).alias("id"), without_case(F.col(text_col)).alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = staged(
        text.select(
            F.shiftright("row", 33).alias("run"),  # the partition that the row was read in
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("check"),
            F.struct(known.alias("order"), "id", "row").alias("best"),
        )
    )
    tree = [_merged(rows.withColumn("n", F.lit(1).cast("long")), F.col("run"), best)]
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        tree.append(_merged(tree[-1], F.floor(F.col("run") / WAYS), best))
        runs = -(-runs // WAYS)

    def handed_down(above: DataFrame, below: DataFrame) -> DataFrame:
        known = above.withColumnRenamed("run", "above")
        return below.select("run", *_TEXT).withColumn("above", F.floor(F.col("run") / WAYS)).join(known, ["above", *_TEXT]).drop("above")

    result = reduce(handed_down, reversed(tree)).withColumnRenamed("best", "stays")
    return rows.join(result, ["run", *_TEXT]).select(
        F.col("best.id").alias("doc_id"),
        F.col("stays.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("best.row") == F.col("stays.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

"""Removal of lines that repeat an earlier line of the corpus, exactly or with one edit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.staging import staged
from .words import mix

BROADCAST_LINES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
WHOLE, SHORTENED, GAP = 0, 1, 2


def deletion_keys(line: str, from_start: bool = True, from_end: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashed keys of the line itself and of the line less each single character, and the kind of each key.

    A substitution leaves equal strings with a gap at the same place (``GAP``). An insertion makes the longer
    line, shortened (``SHORTENED``), equal to the other one (``WHOLE``). Only characters of the first half
    (``from_start``) or the last (``from_end``) are left out if the other half is known to be the same.
    """
    chars = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(chars)
    powers = np.full(n, _BASE, np.uint64)
    powers[:1] = 1
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(chars) * np.multiply.accumulate(powers), dtype=np.uint64)])
    at = np.arange(0 if from_start else (n - 1) // 2, n if from_end else n // 2 + 1)
    without = upto[at] + (upto[-1] - upto[at + 1]) * _INVERSE
    gaps = mix(without ^ mix(at.astype(np.uint64) + np.uint64(7)))
    keys = np.concatenate([mix(upto[-1:]), mix(without), gaps])
    return keys, np.repeat(np.array([WHOLE, SHORTENED, GAP], np.int8), [1, len(at), len(at)])


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            number, *columns = batch.slice(start, 200).columns
            made = [deletion_keys(*line) for line in zip(*(c.to_pylist() for c in columns), strict=True)]
            row = pa.array(np.repeat(np.arange(len(made)), [len(k) for k, _ in made]))
            keys, kinds = (np.concatenate(x) for x in zip(*made, strict=True))
            yield pa.RecordBatch.from_arrays([number.take(row), pa.array(keys.view(np.int64)), pa.array(kinds)], ["n", "key", "kind"])


def repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact_chars: int = 8, edit_chars: int = 40
) -> DataFrame:
    """The lines of each document that an earlier line equals or differs from by one edit.

    Returns ``id`` and ``gone`` (numbers of those lines, from 0) for each document that has some. An edit
    inserts, deletes or replaces one character. Earlier means a smaller document id, then a smaller line
    number; an earlier line counts even if it is itself repeated. Equal lines count from ``exact_chars``
    characters on, indentation aside, as shorter ones, such as single words and brackets, repeat by chance. Lines one edit apart
    count if both have ``edit_chars`` characters: short lines with different meanings are often that close.

    Equal lines are one class. Two lines one edit apart agree in their first or their last half, so only
    classes that share a half with another emit their deletion variants. Variants are joined as hashed keys,
    of which each needs only its earliest lines, and what they propose is confirmed by edit distance.

    Rows that repeat an id are one document, so they do not count as repeats of each other. A null or empty
    text has no line to report. Other columns play no part.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = documents.schema[id_col].dataType.simpleString()
    n = F.length("words")
    counts = (F.length(F.btrim("words", F.lit(" \t\r"))) >= exact_chars) | (n >= edit_chars)
    every = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words")).where(counts)

    def halves(longest):
        middle = F.floor(longest / 2).cast("int")
        start = F.xxhash64(F.lit(0), longest, F.substring("words", F.lit(1), middle))
        return start, F.xxhash64(F.lit(1), longest, F.substring("words", n - (longest - middle) + 1, longest - middle))

    lines = staged(
        every.select(
            F.struct("doc_id", "line").alias("at"),
            F.xxhash64("words").alias("a"),
            F.xxhash64(F.lit(1), "words").alias("b"),
            F.when(n >= edit_chars, F.array(*halves(n), *halves(n - 1))).alias("halves"),
        )
    )
    classes = staged(lines.groupBy("a", "b").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.first("halves").alias("halves")))
    sides = classes.select("first", F.posexplode("halves").alias("side", "half"))
    shared = sides.groupBy("half").agg(F.min("first").alias("x"), F.max("first").alias("y")).where("x != y").select("half")
    start_shared = F.col("side") % 2 == 0
    near = staged(
        sides.join(shared, "half", "left_semi")
        .groupBy("first")
        .agg(F.max(~start_shared).alias("from_start"), F.max(start_shared).alias("from_end"))
    )

    # The texts of those classes, each read at its first line and numbered in their order.
    texts = every.select(F.struct("doc_id", "line").alias("first"), "words").join(bounded_broadcast(near, BROADCAST_LINES), "first")
    numbered = staged(texts.dropDuplicates(["first"]).orderBy("first").withColumn("n", F.monotonically_increasing_id()))
    keys = staged(numbered.select("n", "words", "from_start", "from_end").mapInArrow(_line_keys, "n long, key long, kind byte"))
    gap, whole = F.col("kind") == GAP, F.col("kind") == WHOLE
    met = (
        keys.groupBy("key", gap.alias("gap"))
        .agg(F.min(F.when(whole, F.col("n"))).alias("whole"), F.min(F.when(~whole, F.col("n"))).alias("other"), F.max("n").alias("last"))
        .where(F.when(F.col("gap"), F.col("other") < F.col("last")).otherwise(F.col("whole").isNotNull() & F.col("other").isNotNull()))
        .drop("last")
    )
    rival = F.when(F.col("gap") | whole, F.col("other")).otherwise(F.col("whole"))
    few = bounded_broadcast(staged(met), BROADCAST_LINES).withColumnRenamed("key", "met_key")
    proposed = keys.join(few, (F.col("key") == F.col("met_key")) & (gap == F.col("gap"))).where(rival < F.col("n")).select("n", rival.alias("rival"))
    lines_of = numbered.select("n", "words")
    confirmed = (
        proposed.distinct()
        .join(lines_of, "n")
        .join(lines_of.toDF("rival", "earlier"), "rival")
        .where(F.levenshtein("words", "earlier", 1) >= 0)
        .select("n")
        .distinct()
        .join(numbered.select("n", "first"), "n")
        .select("first")
    )

    marked = classes.join(confirmed.withColumn("edited", F.lit(True)), "first", "left")
    repeated = marked.where(F.col("edited") | (F.col("first") != F.col("last"))).select("a", "b", "first", "edited")
    return (
        lines.select("at", "a", "b")
        .join(repeated, ["a", "b"])
        .where(F.col("edited") | (F.col("at") != F.col("first")))
        .groupBy(F.col("at.doc_id").alias("id"))
        .agg(F.collect_set("at.line").alias("gone"))
    )


def drop_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact_chars: int = 8, edit_chars: int = 40
) -> DataFrame:
    """The documents, all columns kept, with the lines taken out of their texts that ``repeated_lines`` finds.

    Two columns are added (and replace any of these names): ``n_lines``, as before, and ``dropped``, the
    number of lines removed. A null text stays null and has no lines; an empty one has one empty line.
    """
    gone = repeated_lines(documents, id_col, text_col, exact_chars, edit_chars)
    # The documents' own columns travel in one, so that none of them clashes with the two joined here.
    row = F.col("row")
    joined = documents.select(F.struct("*").alias("row")).join(gone, row[id_col] == F.col("id"), "left")
    lines = F.split(row[text_col], "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    # Split once and then looked up by number; named directly, the split would run again for every line.
    both = F.array(F.struct(lines.alias("lines"), stay.alias("stay")))
    kept = F.transform(both, lambda x: F.array_join(F.transform(x["stay"], lambda k: x["lines"][k]), "\n"))[0]
    changed = {
        text_col: F.when(F.col("gone").isNull(), row[text_col]).otherwise(kept),
        "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "dropped": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")),
    }
    return joined.select(*[changed.get(c, row[c]).alias(c) for c in dict.fromkeys([*documents.columns, *changed])])

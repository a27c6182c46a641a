"""Near-duplicate documents by b-bit MinHash over word shingles, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.joins import bounded_broadcast
from ..operators.staging import staged
from .words import mix, seeds, shingle_sets

MINIMA = 256  # hash functions per document; two bits of each minimum are kept
BANDS, BAND_ROWS = 20, 4  # a pair at 0.8 shares no band once in 38,000 times
SLACK = 0.1  # a candidate's estimate may fall this far short (3.3 deviations) before it is dropped
ID_BROADCAST_ROWS = 1_000_000
BLOCK_DOCS = 256

_FACTORS = (seeds(MINIMA, 21) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (seeds(MINIMA, 22) >> np.uint64(32)).astype(np.uint32)
_BAND_SALT = seeds(BANDS, 23)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, a block of shingles at a time."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 2048):
        hashed = values[None, k : k + 2048] * _FACTORS[:, None]
        hashed += _OFFSETS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        n = batch.num_rows
        sizes, sums, minima = np.zeros(n, np.int64), np.zeros((2, n), np.uint64), np.zeros((n, MINIMA), np.uint32)
        for i, shingles in enumerate(shingle_sets(batch.column(1), length)):
            sizes[i] = len(shingles)
            if len(shingles):
                sums[:, i] = shingles.sum(), mix(shingles ^ np.uint64(0x5DEECE66D)).sum()
                minima[i] = _minima(shingles)
        rows = minima[:, : BANDS * BAND_ROWS].reshape(n, BANDS, BAND_ROWS).astype(np.uint64)
        bands = mix((mix(rows) * (seeds(BAND_ROWS, 24) | np.uint64(1))).sum(axis=2) + _BAND_SALT)
        low = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(30)).astype(np.uint64).reshape(n, MINIMA // 32, 32)
        packed = (low << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)
        lists = [
            pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(np.ascontiguousarray(x).view(np.int64).ravel())
            )
            for x in (bands, packed)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), *map(pa.array, sums.view(np.int64)), *lists],
            ["doc", "n_shingles", "sum_a", "sum_b", "bands", "packed"],
        )


def minhash_signatures(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per document: its set's size and two checksums, its band keys, and its packed low bits."""
    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _signatures(batches, shingle_words),
        f"doc {kind}, n_shingles long, sum_a long, sum_b long, bands array<long>, packed array<long>",
    )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from packed two-bit codes, corrected for codes that agree by chance (1 in 4)."""
    differ = F.lit(0)
    for k in range(MINIMA // 32):
        x = a[k].bitwiseXOR(b[k])
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = differ + F.bit_count(either)
    return F.lit(1.0) - differ / F.lit(MINIMA * 0.75)


def _sets(documents: DataFrame, docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """The full shingle sets of the documents named in ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                sets = list(shingle_sets(part.column(1), length))
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc", "shingles"])

    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return texts.join(bounded_broadcast(docs, ID_BROADCAST_ROWS), "doc", "left_semi").mapInArrow(
        hashed, f"doc {kind}, shingles array<long>"
    )


def links_across(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the different ``part`` of similar documents that have the same ``main``.

    One of the two must be ``apart``. Both sides are dealt to blocks of about ``BLOCK_DOCS`` documents, and each pair
    of blocks is compared on the full ``sets`` in one task. Of a document's links to a part, whose
    members are linked already, one is returned, so the rows grow with the documents and not with their pairs.
    """
    sizes = docs.groupBy("main").agg(F.count_if("apart").alias("x"), F.count(F.lit(1)).alias("y"))
    blocks = lambda side: F.ceil(F.col(side) / BLOCK_DOCS).cast("int")
    sizes = staged(sizes.select("main", blocks("x").alias("x_blocks"), blocks("y").alias("y_blocks")))
    dealt = docs.join(bounded_broadcast(sizes, ID_BROADCAST_ROWS), "main").join(sets, "doc")
    own = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["main", "part", "shingles"]
    x = dealt.where("apart").select(*columns, F.lit(True).alias("asks"), own("x_blocks").alias("i"), every("y_blocks").alias("j"))
    y = dealt.select(*columns, F.lit(False).alias("asks"), every("x_blocks").alias("i"), own("y_blocks").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = np.array(table.column("asks").to_pylist(), bool)
        part = table.column("part").combine_chunks()
        _, group = np.unique(np.array(part.to_pylist()), return_inverse=True)
        lists = table.column("shingles").combine_chunks()
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        sizes = np.diff(ends)
        others = np.flatnonzero(~asks)
        held = np.concatenate([np.zeros(0, np.int64), *[values[ends[k] : ends[k + 1]] for k in others]])
        firsts = np.cumsum(sizes[others]) - sizes[others]
        a, b = [], []
        for k in np.flatnonzero(asks):
            mine = np.sort(values[ends[k] : ends[k + 1]])
            found = mine[np.minimum(np.searchsorted(mine, held), len(mine) - 1)] == held
            shared = np.add.reduceat(found, firsts, dtype=np.int64)
            near = (shared * 100 >= (sizes[k] + sizes[others] - shared) * percent) & (group[others] != group[k])
            _, one = np.unique(group[others[near]], return_index=True)
            a += [k] * len(one)
            b += others[near][one].tolist()
        return pa.table({"a": part.take(pa.array(a, pa.int64())), "b": part.take(pa.array(b, pa.int64()))})

    kind = docs.schema["part"].dataType.simpleString()
    return x.union(y).groupBy("main", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (size of the document's set), ``component_id`` (smallest id
    reachable over such links, itself included) and ``kept`` (whether the two ids are equal).

    Documents with equal sets are one class and travel as one row. Classes that share a band of minima
    are candidates. At first each class is compared with one fixed class of each of its buckets, which
    joins most of a large group at a cost that is linear in its size. Such a pair is dropped if its packed bits
    say that it is far from similar, and otherwise confirmed on the full sets. Buckets that then still hold
    several groups are compared across them, on the full sets and in blocks.

    A text that is null, empty or has no words has an empty set and links with nothing. A row without an
    id is a group of its own (null) and kept. Rows that repeat an id are each returned. Other columns of
    the input play no part.
    """
    signed = staged(minhash_signatures(documents, id_col, text_col, shingle_words))
    classes = staged(
        signed.where((F.col("n_shingles") > 0) & F.col("doc").isNotNull())
        .groupBy("n_shingles", "sum_a", "sum_b")
        .agg(F.min("doc").alias("doc"), F.first("bands").alias("bands"), F.first("packed").alias("packed"))
    )
    packed = classes.select("doc", "packed", "n_shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b), with distinct a < b, that are similar: first by their bits, then exactly."""
        sides = pairs.join(packed.toDF("a", "bits_a", "n_a"), "a").join(packed.toDF("b", "bits_b", "n_b"), "b")
        near = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (
            estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - SLACK
        )
        likely = staged(sides.where(near).select("a", "b", "n_a", "n_b"))
        named = likely.select("a").union(likely.select("b")).distinct().toDF("doc")
        sets = staged(_sets(documents, named, id_col, text_col, shingle_words).dropDuplicates(["doc"]))
        both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return staged(both.where(shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent).select("a", "b"))

    # Every bucket with several classes, and the class in it that comes first in one order for all buckets.
    keyed = classes.select("doc", F.explode("bands").alias("bucket"))
    order = F.struct(F.xxhash64("doc").alias("h"), "doc")
    crowded = keyed.groupBy("bucket").agg(F.min(order)["doc"].alias("lead"), F.max(order)["doc"].alias("other"))
    members = staged(keyed.join(crowded.where(F.col("lead") != F.col("other")).select("bucket", "lead"), "bucket"))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    links = confirmed(members.where(F.col("doc") != F.col("lead")).select(*pair("doc", "lead")).distinct())

    groups = staged(connected_components(links, "a", "b"))
    grouped = members.join(groups.toDF("doc", "part"), "doc", "left").withColumn("part", F.coalesce("part", "doc"))
    open_buckets = grouped.groupBy("bucket").agg(
        F.min("part").alias("least"), F.max("part").alias("most"), F.min(F.struct(F.xxhash64("doc"), "part"))["part"].alias("main")
    )
    still = grouped.join(open_buckets.where(F.col("least") != F.col("most")).select("bucket", "main"), "bucket")
    open_docs = staged(still.groupBy("main", "doc", "part").agg(F.max(F.col("part") != F.col("main")).alias("apart")))
    sets = _sets(documents, open_docs.select("doc").distinct(), id_col, text_col, shingle_words).dropDuplicates(["doc"])
    more = staged(links_across(open_docs, sets, percent))

    joined_parts = connected_components(more, "a", "b").toDF("part", "component")
    member_of = (
        classes.select("n_shingles", "sum_a", "sum_b", "doc")
        .join(groups.toDF("doc", "part"), "doc", "left")
        .withColumn("part", F.coalesce("part", "doc"))
        .join(joined_parts, "part", "left")
    )
    found = signed.select("doc", "n_shingles", "sum_a", "sum_b").join(
        member_of.select("n_shingles", "sum_a", "sum_b", F.coalesce("component", "part").alias("component_id")),
        ["n_shingles", "sum_a", "sum_b"],
        "left",
    )
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc"))
    return found.select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
    )

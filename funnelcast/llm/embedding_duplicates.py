"""Near-duplicate embeddings: a small-world graph for each shard, searched by every vector."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.staging import staged
from .small_world import SmallWorld

SHARDS = 8
SHARD_VECTORS, SHARD_NUMBERS = 250_000, 32_000_000  # there are more shards only once each would hold more than that
SLICE_VECTORS, LEAST_SLICE = 250_000, 8_192  # queries that a task sends to its shard: at most, and the least worth a task
PIECE_BYTES = 1 << 25  # a graph travels in rows of this size
AUDITED, AUDIT_RECALL = 1_024, 0.99


def _rows(table: pa.Table) -> np.ndarray:
    return np.stack(table.column("embedding").to_numpy()).astype(np.float64) if len(table) else np.zeros((0, 1))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def audited_beam(graph: SmallWorld, least: float) -> int:
    """The narrowest beam with which a sample of the graph's vectors finds nearly all that is within ``least``.

    A vector's match with itself does not count. As there may be few other links, each sampled vector is also
    turned towards another one until it is only just within the bound of where it was, and nearly all of
    these have to find the vector that they come from. One whose whole beam is within the bound counts as
    having found everything, as it is then compared with all vectors.
    """
    n = len(graph.vectors)
    if n < 2:
        return 32
    rng = np.random.default_rng(3)
    sample = rng.choice(n, min(n, AUDITED), replace=False)
    own = graph.vectors[sample]
    true = (own @ graph.vectors.T >= least).sum(axis=1) - 1
    aside = graph.vectors[(sample + rng.integers(1, n, len(sample))) % n] + rng.normal(scale=1e-3, size=own.shape)
    aside -= np.einsum("nd,nd->n", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    cosine = min(least + 1e-4, 1.0)
    turned = (cosine * own + np.sqrt(1 - cosine**2) * aside).astype(np.float32)
    beam = 32
    while beam < n:
        met, near = graph.search(own, beam)
        links = ((near >= least) & (met != sample[:, None])).sum(axis=1)
        found = np.where((near >= least).all(axis=1), true, links).sum()
        met, near = graph.search(turned, beam)
        origins = ((met == sample[:, None]).any(axis=1) | (near >= least).all(axis=1)).sum()
        if found >= AUDIT_RECALL * true.sum() and origins >= AUDIT_RECALL * len(sample):
            break
        beam *= 2
    return beam


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to its group's smallest, in place of all links between ``a`` and ``b``."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(values))
    while True:
        before = label.copy()
        least = np.minimum(label[x], label[y])
        np.minimum.at(label, x, least)
        np.minimum.at(label, y, least)
        label = label[label]
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(len(values)))
            return values[label[moved]], values[moved]


def near_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of ``cosine`` or more, computed in double precision.

    Returns ``vec_id``, ``n_links`` (other vectors found within the bound), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (whether the two ids are equal).

    Equal vectors are one class. Classes are dealt to shards by a hash, and each shard gets a small-world
    graph whose search beam is widened until an audit against all its vectors passes. Every class then
    searches every shard. A graph is sent once to each large slice of the queries, which stream past it. Where all that a beam holds is within the bound, there may be more,
    and the query is compared with the whole shard. A task returns link counts and a spanning forest of its
    links, so a large group costs no more rows than it has members.

    Vectors that are null, empty, zero, or hold null or non-finite components have no links. All
    others need the same length. Ids are whole numbers; rows that repeat an id are each returned.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    classes = staged(
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    n, numbers = classes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("embedding").cast("long")), F.lit(0))).first()
    shards = max(1, min(SHARDS, n // 1_000), -(-n // SHARD_VECTORS), -(-numbers // SHARD_NUMBERS))
    busy = -(-3 * spark.sparkContext.defaultParallelism // shards)
    slices = max(1, -(-n // SLICE_VECTORS), min(busy, n // LEAST_SLICE))
    dealt = classes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        table = table.take(np.random.default_rng(1).permutation(len(table)))
        exact = _units(_rows(table))
        graph = SmallWorld(exact.astype(np.float32))
        beam = audited_beam(graph, cosine - 1e-4)
        graph.vectors = None  # made again from the exact ones
        whole = pickle.dumps((graph, beam, table.column("id").to_numpy(), table.column("copies").to_numpy(), exact))
        pieces = [whole[k : k + PIECE_BYTES] for k in range(0, len(whole), PIECE_BYTES)]
        shard = np.full(len(pieces), table.column("shard")[0].as_py(), np.int32)
        return pa.table({"shard": shard, "place": np.arange(-len(pieces), 0, dtype=np.int32), "piece": pa.array(pieces, pa.binary())})

    graphs = staged(dealt.groupBy("shard").applyInArrow(build, "shard int, place int, piece binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of the queries, which follow the pieces of the one graph that they are sent to."""
        pieces: list[bytes] = []
        for batch in batches:
            n_pieces = np.count_nonzero(batch.column("place").to_numpy() < 0)
            pieces += batch.column("piece").slice(0, n_pieces).to_pylist()
            queries = pa.Table.from_batches([batch.slice(n_pieces)])
            if not len(queries):
                continue
            if pieces:
                graph, beam, ids, copies, exact = pickle.loads(b"".join(pieces))
                graph.vectors = exact.astype(np.float32)
                pieces = []
            names, wanted = queries.column("id").to_numpy(), _units(_rows(queries))
            found = []
            for k in range(0, len(names), 512):
                name, query = names[k : k + 512], wanted[k : k + 512]
                met, near = graph.search(query.astype(np.float32), beam)
                q, at = np.nonzero(near >= cosine - 1e-4)
                node = met[q, at]
                full = np.flatnonzero(near[:, -1] >= cosine - 1e-4)
                if len(full):
                    other = ~np.isin(q, full)
                    more, nodes = np.nonzero(query[full].astype(np.float32) @ graph.vectors.T >= cosine - 1e-4)
                    q, node = np.append(q[other], full[more]), np.append(node[other], nodes)
                sure = (np.einsum("nd,nd->n", query[q], exact[node]) >= cosine) & (name[q] != ids[node])
                q, node = q[sure], node[sure]
                counts = np.bincount(q, weights=copies[node], minlength=len(name)).astype(np.int64)
                linked = np.flatnonzero(counts)
                found.append((name[linked], name[linked], counts[linked]))
                a, b = _forest(name[q], ids[node])
                found.append((a, b, np.zeros(len(a), np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b", "links"])

    # Each partition holds one slice of the queries, behind the graph of one shard.
    every = lambda parts, name: F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)
    own_slice = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(slices)).cast("int").alias("slice")
    queries = classes.select("id", "embedding", F.lit(0).alias("place"), own_slice, every(shards, "shard"))
    sent = graphs.select("shard", "place", "piece", every(slices, "slice")).unionByName(queries, allowMissingColumns=True)
    together = sent.repartitionById(shards * slices, F.col("slice") * shards + F.col("shard")).sortWithinPartitions("place")
    found = staged(together.select("place", "piece", "id", "embedding").mapInArrow(search, "a long, b long, links long"))
    groups = connected_components(found.where("a != b"), "a", "b")
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = (
        classes.join(counts, "id", "left")
        .join(groups.toDF("id", "component"), "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    result = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

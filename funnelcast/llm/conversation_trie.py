"""What conversations have in common from their start: the trie of their turns, measured node by node.

A node is a sequence of turns with which at least one conversation starts. Tasks gather the conversations that
they read in z-fast tries, which hold a path without branches as one node, and hand on what each trie
counted. Counts of the same node from several tasks then add up, so no task needs all conversations that
share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..operators.sequencing import number_within
from ..operators.staging import staged

PIECE_TURNS = 2048  # turns of one conversation that are handled together; longer ones are cut
TRIE_STEPS = 500_000  # turns that a task's trie may hold before it is handed on and a new one starts

_PREFIX = ["p1", "p2"]  # the checksums that stand for a sequence of turns


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``number``, ``role`` and ``text``, numbered 1, 2, ... by turn, null turns first.

    A null role or text becomes empty. Turns that repeat a number go by role and text. Rows without a
    conversation are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    return number_within(rows, ["conv_id"], order).select("conv_id", "number", "role", "text")


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """The steps ``low`` + 1 to ``high`` of ``path``, along which no other path leaves."""

    __slots__ = ("path", "low", "high", "parent", "count", "least")

    def __init__(self, path: _Path, low: int, high: int, parent: _Node | None):
        self.path, self.low, self.high, self.parent = path, low, high, parent
        self.count, self.least = 0, None

    def add(self, count: int, least: int | None) -> None:
        self.count += count
        if least is not None and (self.least is None or least < self.least):
            self.least = least


class _Path:
    """A piece of a conversation: its steps are ``low`` + 1 to ``high``, and ``keys[s - low]`` stands for all turns up to step s."""

    __slots__ = ("low", "high", "keys", "sizes")

    def __init__(self, low: int, keys: list[tuple[int, int]], sizes: list[int]):
        self.low, self.high, self.keys, self.sizes = low, low + len(keys) - 1, keys, sizes

    def key(self, depth: int) -> tuple[int, int]:
        return self.keys[depth - self.low]


class ZFastTrie:
    """A compacted trie whose nodes are found by the key of their handle, the two-fattest step of their edge.

    Step 1 is the start of a conversation, before its first turn. Pieces that begin at another step have
    roots of their own.
    """

    def __init__(self) -> None:
        self.handles: dict[tuple, _Node] = {}
        self.edges: dict[tuple, _Node] = {}  # by the first step of the edge
        self.steps = 0

    def _place(self, node: _Node) -> None:
        start = node.path.low
        self.handles[start, node.path.key(two_fattest(node.low, node.high))] = node
        self.edges[start, node.path.key(node.low + 1)] = node

    def exit_node(self, path: _Path) -> tuple[_Node | None, int]:
        """The deepest node that ``path`` runs through whole, and its depth, by fat binary search."""
        found, low, high = None, path.low, path.high
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get((path.low, path.key(depth)))
            if node is None:
                high = depth - 1
            elif node.high <= path.high and node.path.key(node.high) == path.key(node.high):
                found, low = node, node.high
            else:
                high = node.low  # the path leaves within this node's edge
        return found, low

    def insert(self, path: _Path, conv_id: int) -> None:
        parent, depth = self.exit_node(path)
        if depth < path.high:
            node = self.edges.get((path.low, path.key(depth + 1)))
            if node is not None:
                parent, depth = self._split(node, path)
            if depth < path.high:
                parent = _Node(path, depth, path.high, parent)
                self._place(parent)
                self.steps += len(path.keys)
        parent.add(1, conv_id)

    def _split(self, node: _Node, path: _Path) -> tuple[_Node, int]:
        """Cut ``node`` where ``path`` leaves it or ends; the upper part is new."""
        same, differ = node.low + 1, min(node.high, path.high) + 1
        while differ - same > 1:
            middle = (same + differ) // 2
            if node.path.key(middle) == path.key(middle):
                same = middle
            else:
                differ = middle
        upper = _Node(node.path, node.low, same, node.parent)
        del self.handles[node.path.low, node.path.key(two_fattest(node.low, node.high))]
        node.low, node.parent = same, upper
        self._place(upper)
        self._place(node)
        return upper, same

    def expanded(self) -> Iterator[tuple]:
        """Every step of every edge: its key, the key before it, its depth and size, the pieces through it and their least id."""
        nodes = sorted(self.handles.values(), key=lambda n: -n.high)
        for node in nodes:
            if node.parent is not None:
                node.parent.add(node.count, node.least)
            for step in range(node.low + 1, node.high + 1):
                yield *node.path.key(step), *node.path.key(step - 1), step - 1, node.path.sizes[step - node.path.low], node.count, node.least


def _pieces(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Conversations cut into pieces of at most ``PIECE_TURNS`` steps, with the checksum of all before each.

    The first step of a conversation is its start, before any turn. A sequence's checksums are those of its numbered turns, xor-ed,
    so that pieces need to know only the sum of the earlier ones.
    """
    number = F.col("number").cast("long")
    steps = turns.select(
        "conv_id",
        number.alias("depth"),
        F.xxhash64(F.lit(1), number, "role", "text").alias("h1"),
        F.xxhash64("text", F.lit(2), "role", number).alias("h2"),
        F.octet_length("text").cast("long").alias("size"),
    )
    zero = F.lit(0).cast("long")
    starts = ids.select("conv_id", *[zero.alias(c) for c in ("depth", "h1", "h2", "size")])
    rows = steps.unionByName(starts).withColumn("piece", F.floor(F.col("depth") / PIECE_TURNS))
    cut = rows.groupBy("conv_id", "piece").agg(
        F.sort_array(F.collect_list(F.struct("depth", "h1", "h2", "size"))).alias("steps"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2")
    )
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.bit_xor(x).over(earlier), zero).alias(b) for x, b in (("x1", "b1"), ("x2", "b2"))]
    return staged(cut.select("conv_id", "piece", "steps", *before))


def _keys(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece: its row, its first depth, both checksums from before its first step on, and its turns' sizes."""
    steps = batch.column("steps")
    at = steps.offsets.to_numpy()
    depth, h1, h2, size = (f.to_numpy() for f in steps.values.flatten())
    b1, b2 = batch.column("b1").to_numpy(), batch.column("b2").to_numpy()
    for k in range(batch.num_rows):
        a, b = at[k], at[k + 1]
        keys = [np.bitwise_xor.accumulate(np.append(first, h[a:b])) for first, h in ((b1[k], h1), (b2[k], h2))]
        yield k, int(depth[a]), *keys, size[a:b]


def _trie_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the z-fast tries of a task's conversations count, batch after batch inserted."""
    names = ["p1", "p2", "q1", "q2", "depth", "size", "n_convs", "conv_id"]

    def handed_on(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        for rows in batched(trie.expanded(), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    trie = ZFastTrie()
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        for k, first, k1, k2, size in _keys(batch):
            trie.insert(_Path(first, list(zip(k1.tolist(), k2.tolist(), strict=True)), [0, *size.tolist()]), ids[k])
            if trie.steps >= TRIE_STEPS:
                yield from handed_on(trie)
                trie = ZFastTrie()
    yield from handed_on(trie)


def _subtree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each piece adds to the subtrees of the nodes that it runs through: its marks from there on."""
    for batch in batches:
        marks = batch.column("marks")
        at = marks.offsets.to_numpy()
        depth, saved, leaf = (f.to_numpy() for f in marks.values.flatten())
        later = [batch.column(c).to_numpy() for c in ("later_saved", "later_leaves")]
        out: list[list[np.ndarray]] = [[], [], [], []]
        for k, first, k1, k2, size in _keys(batch):
            sums = np.zeros((2, len(size)), np.int64)
            place = depth[at[k] : at[k + 1]] - first
            sums[0, place], sums[1, place] = saved[at[k] : at[k + 1]], leaf[at[k] : at[k + 1]]
            sums[:, -1] += later[0][k], later[1][k]
            parts = k1[1:], k2[1:], *sums[:, ::-1].cumsum(1)[:, ::-1]
            for column, part in zip(out, parts, strict=True):
                column.append(part)
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], [*_PREFIX, "saved_tokens", "n_leaves"])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids under each key, joined by commas. Rows come sorted, so a key of any size streams through."""
    key, digest = None, None
    for batch in batches:
        done = []
        for p1, p2, conv_id in zip(*(batch.column(c).to_pylist() for c in (*_PREFIX, "conv_id")), strict=True):
            if (p1, p2) == key:
                digest.update(b",%d" % conv_id)
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (p1, p2), hashlib.sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*_PREFIX, "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, digest.hexdigest())], [*_PREFIX, "ends_sha256"])


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations: per distinct sequence of first turns.

    ``turns`` has ``conv_id`` (a whole number), ``number`` (1, 2, ... without gaps), ``role`` and ``text``, as
    ``numbered_turns`` gives them. ``ids`` may name further conversations, those without turns.

    Returns, as longs but for the last:

    * ``conv_id``, the smallest conversation that starts with the sequence, and ``depth``, its number of turns,
      which together name the node; the root has depth 0. ``parent_conv_id`` is the ``conv_id`` of the node
      one turn shorter, null for the root.
    * ``n_convs``, the conversations that start with it, ``n_children``, the nodes one turn longer, and
      ``n_leaves``, the nodes without children from here on.
    * ``saved_tokens``: bytes of text that need no second pass if every node from here on is read once, each
      node's last text times its conversations but one.
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending, joined by commas.

    Without any conversation there are no rows.
    """
    named = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id"))
    ids = named.where("conv_id is not null").distinct()
    pieces = _pieces(turns, ids)
    kinds = "p1 long, p2 long, q1 long, q2 long, depth long, size long, n_convs long, conv_id long"
    counted = pieces.select("conv_id", "steps", "b1", "b2").mapInArrow(_trie_counts, kinds)
    nodes = staged(
        counted.groupBy(*_PREFIX, "depth").agg(
            F.min("q1").alias("q1"), F.min("q2").alias("q2"), F.min("size").alias("size"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
        )
    )
    below = nodes.where("depth > 0").groupBy(F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staged(nodes.join(below, _PREFIX, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    # A node's measures belong to its smallest conversation, which runs through all nodes above it too.
    saved, leaf = (F.col("n_convs") - 1) * F.col("size"), (F.col("n_children") == 0).cast("long")
    marks = nodes.withColumn("piece", F.floor(F.col("depth") / PIECE_TURNS)).groupBy("conv_id", "piece").agg(
        F.collect_list(F.struct("depth", saved.alias("saved"), leaf.alias("leaf"))).alias("marks"), F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves")
    )
    after = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    none = F.array().cast("array<struct<depth: long, saved: long, leaf: long>>")
    marked = pieces.join(marks, ["conv_id", "piece"], "left").select(
        "steps",
        "b1",
        "b2",
        F.coalesce("marks", none).alias("marks"),
        *[F.coalesce(F.sum(c).over(after), F.lit(0)).cast("long").alias(f"later_{c}") for c in ("saved", "leaves")],
    )
    marked = marked.where("size(marks) + later_saved + later_leaves > 0")  # copies of smaller conversations add nothing
    sums = marked.mapInArrow(_subtree_parts, "p1 long, p2 long, saved_tokens long, n_leaves long")
    sums = sums.groupBy(*_PREFIX).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    whole = lambda b, h: F.aggregate("steps", F.col(b), lambda x, s: x.bitwiseXOR(s[h]))
    last = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    ends = pieces.withColumn("from_last", F.row_number().over(last)).where("from_last = 1")
    ends = ends.select(whole("b1", "h1").alias("p1"), whole("b2", "h2").alias("p2"), "conv_id")
    ends = ends.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "conv_id").mapInArrow(_end_digests, "p1 long, p2 long, ends_sha256 string")

    parents = nodes.select(F.struct("p1", "p2").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    whole_nodes = nodes.join(sums, _PREFIX).join(ends, _PREFIX, "left")
    above = F.when(F.col("depth") > 0, F.struct(F.col("q1").alias("p1"), F.col("q2").alias("p2")))
    return _with_parents(whole_nodes.withColumn("above", above), parents).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _with_parents(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Each node beside its parent's smallest conversation. A node may have very many children."""
    text = lambda c: F.concat_ws(":", c["p1"].cast("string"), c["p2"].cast("string"))
    keyed = nodes.withColumn("above", F.when(F.col("above").isNotNull(), text(F.col("above"))))
    return lookup_join(keyed, parents.withColumn("above", text(F.col("above"))), "above")

"""Connected components of a link table, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each value named in a link, as ``node``, with the smallest value it reaches, as ``component``.

    Links have no direction; those with a NULL end are left out, repeats and loops change nothing.

    Every round contracts the graph: each node merges into whichever of itself and its neighbours
    comes first in a pseudo-random order, and links are renamed to the merged nodes. So a long chain
    shrinks by a constant share per round instead of by one link. The order changes every second round:
    after the first round under an order, all that still surrounds a hub meets the node that the hub
    merged into, and joins it in the second. A node's final name is found by following its merges,
    and only then the smallest value under each name. The loop ends when no link is left.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("a"), F.col(b).alias("b"))
    loops = ends.where(F.col("a") == F.col("b")).select(F.col("a").alias("node")).distinct()
    left = staged(ends.where(F.col("a") != F.col("b")).distinct())
    merges: list[DataFrame] = []
    while not left.isEmpty():
        order = lambda c, turn=len(merges) // 2: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("v"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b")).alias("m"))
        merge = staged(first.select(F.col("a").alias("node"), F.least("m", order("a"))["v"].alias("into")))
        merges.append(merge)
        renamed = left.join(merge.toDF("a", "c"), "a").join(merge.toDF("b", "d"), "b")
        left = staged(
            renamed.where(F.col("c") != F.col("d"))
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
            .distinct()
        )
    if not merges:
        return loops.select("node", F.col("node").alias("component"))
    # Only the first round's table names every node; each later one renames what is left.
    names = reduce(
        lambda known, merge: known.join(merge.toDF("into", "next"), "into", "left").select(
            "node", F.coalesce("next", "into").alias("into")
        ),
        merges[1:],
        merges[0],
    )
    names = staged(names)
    smallest = names.groupBy("into").agg(F.min("node").alias("component"))
    linked = names.join(smallest, "into").select("node", "component")
    alone = loops.join(linked, "node", "left_anti").select("node", F.col("node").alias("component"))
    return linked.unionByName(alone)

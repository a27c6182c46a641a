"""Mixing of document sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..operators.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 2048  # parts of a source's random order for each factor e of the key; only the part where its budget ends is sorted by row


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def key_block(key: Column) -> Column:
    """The block of an exponential key divided by a quality.

    Quality only shifts the key's logarithm, and that is never denser than 1 / e. So whatever the qualities in a
    source, a block of equal width in the logarithm is expected to hold less than one in 5,000 of its documents.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * BLOCKS).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Each source's target: its weight's share of all words, at most ``most`` times its own size.

    ``sizes`` has one row per source: ``source`` and ``source_size``. In code point order, nulls last,
    sources take the ``weights`` in turn. What a target would exceed its limit by is shared among the
    others by weight. With sources in order of limit per weight, those up to some place are at their limit and
    all later ones get an equal amount per weight; the right place is the first that leaves no later
    source above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    rows = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).cast("double").alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    fits = F.when(level * F.col("weight") <= F.col("limit"), level)
    return (
        rows.withColumn("fits", fits)
        .withColumn("level", F.coalesce(F.max("fits").over(everything), F.lit(0.0)))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality: Column | None = None,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters a mix in which every source has its target number of words.

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target`` (of the source, see
    ``source_targets``), ``copies`` and ``taken`` (words, repeats counted).

    A target of several times the source's size takes that many whole copies of the source first. The rest
    is a sample: every document draws an exponential key, divided by its ``quality`` (a positive number, 1 by
    default), and documents enter by ascending key until the next one would exceed the budget. One more document then enters
    if it brings the source nearer to its target, the one that does so best. So a better document is
    likelier to enter, a source misses its target by less than one document, and no document is cut. Keys depend on the seed and the id alone, so reruns agree.

    The order within a source is only followed row by row in the short stretch where the budget ends: the
    words of each stretch are summed first. A source of any size is thus never sorted in one task.

    A null or empty text has size 0 and adds no words. Null is a source of its own. Rows that
    repeat an id draw the same key and are ordered by size. An empty table gives no rows.
    """
    good = F.coalesce(quality, F.lit(1.0)) if quality is not None else F.lit(1.0)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(float(1 << 53))
    rows = staged(
        documents.select(
            F.col(id_col).alias("doc_id"),
            n_words(F.col(text_col)).alias("size"),
            F.col(source_col).alias("source"),
            (-F.log(draw) / F.greatest(good.cast("double"), F.lit(1e-6))).alias("key"),
        ).withColumn("block", key_block(F.col("key")))
    )
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    shares = targets.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    ).withColumn("budget", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))

    # The stretch of each source in which its running sum passes the budget, and the words before it.
    same_source = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    cut = (
        begins.join(F.broadcast(shares.withColumnRenamed("source", "of")), same_source)
        .where(F.col("before") <= F.col("budget"))
        .groupBy("source", "source_size", "target", "whole", "budget")
        .agg(F.max(F.struct("block", "before")).alias("last"))
        .select(F.col("source").alias("of"), "source_size", "target", "whole", "budget", "last.block", "last.before")
        .withColumnRenamed("block", "last")
    )
    placed = rows.join(bounded_broadcast(staged(cut)), same_source).drop("of")
    along = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where(F.col("block") == F.col("last")).withColumn(
        "more", F.col("before") + F.sum("size").over(along) <= F.col("budget")
    )
    clear = placed.where(F.col("block") != F.col("last")).withColumn("more", F.col("block") < F.col("last"))
    chosen = staged(clear.unionByName(edge))

    # One more document of each source, the one that comes nearest to the words still missing.
    gaps = chosen.groupBy("source").agg(F.max("budget").alias("budget"), F.sum(F.when(F.col("more"), F.col("size"))).alias("got"))
    gap = F.col("budget") - F.coalesce("got", F.lit(0))
    gaps = bounded_broadcast(gaps.select(F.col("source").alias("of"), gap.alias("gap")))
    misses = F.abs(F.col("size") - F.col("gap"))
    order = F.struct(misses.alias("misses"), "key", "doc_id")
    last = (
        chosen.where(~F.col("more")).join(gaps, same_source).where(misses < F.col("gap")).groupBy("of").agg(F.min(order)["doc_id"].alias("extra"))
    )
    found = chosen.join(bounded_broadcast(last), same_source, "left")
    more = F.col("more") | F.coalesce(F.col("doc_id") == F.col("extra"), F.lit(False))
    copies = (F.col("whole") + more.cast("long")).cast("long")
    return found.select(
        "doc_id", "size", "source", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )

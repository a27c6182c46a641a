"""Ordered scans inside groups without gathering a group into one task.

``row_number()``, ``lag()`` or a running sum ``OVER (PARTITION BY g ORDER BY o)`` send every row
of a group to one task, which stalls a job when one device or order holds a large share of the
rows. The helpers here get the same values from a range-partitioned sort instead:

1. the rows are range-partitioned and sorted on (group, order), so a hot group is split across
   several partitions ("blocks"), each holding a contiguous run of the group's rows;
2. inside a block, values come from the sort position or from a window over (group, block),
   which is never larger than one partition;
3. what a block needs from earlier blocks of its group (row counts, sums, the last value) comes
   from a small table with one row per (group, block), scanned per group over block ids.

Rows must be unique on the group and order columns, so that the order is total. The tagged
rows are checkpointed (to the session's reliable checkpoint folder) before they are used twice:
range bounds are sampled from the input, so recomputing the tagging could assign other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _blocks(df: DataFrame, group: Sequence[str], order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows tagged with their block id ``_pid`` and sorted position ``_pos``."""
    n = partitions or _partitions(df)
    sort_cols = [F.col(g).asc_nulls_last() for g in group] + list(order)
    # An explicit partition count keeps adaptive execution from merging the range partitions,
    # so every use of the tagged rows sees the same block ids.
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def _join_blocks(tagged: DataFrame, spans: DataFrame, group: Sequence[str]) -> DataFrame:
    renamed = [f"_g{i}" for i in range(len(group))]
    spans = spans.select(
        *[F.col(g).alias(r) for g, r in zip(group, renamed)],
        F.col("_pid").alias("_spid"),
        *[c for c in spans.columns if c not in (*group, "_pid")],
    )
    cond = F.col("_pid") == F.col("_spid")
    for g, r in zip(group, renamed):
        cond = cond & F.col(g).eqNullSafe(F.col(r))
    return tagged.join(spans, cond, "inner")


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` (NULL is one group) in ``order``."""
    group = list(group)
    tagged = _blocks(df, group, order, partitions)
    spans = tagged.groupBy(*group, "_pid").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    joined = _join_blocks(tagged, spans, group)
    number = (F.col("_pos") - F.col("_first") + F.lit(1) + F.col("_before")).cast("bigint")
    return joined.select(*df.columns, number.alias(name))


def lag_and_running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    lag_of: str,
    sum_of: Column | None = None,
    lag_name: str = "prev",
    sum_name: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add the previous row's ``lag_of`` and (optionally) the running sum of ``sum_of``.

    Both are taken within the group in ``order``; the first row of a group has a NULL ``prev``,
    and the running sum includes the current row.
    """
    group = list(group)
    base = df if sum_of is None else df.withColumn("_w", sum_of)
    tagged = _blocks(base, group, order, partitions)
    in_block = Window.partitionBy(*group, "_pid").orderBy("_pos")
    tagged = tagged.withColumn("_lag", F.lag(lag_of).over(in_block)).withColumn(
        "_isfirst", F.row_number().over(in_block) == F.lit(1)
    )
    if sum_of is not None:
        tagged = tagged.withColumn("_run", F.sum("_w").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    aggs = [F.max_by(F.col(lag_of), F.col("_pos")).alias("_last")]
    if sum_of is not None:
        aggs.append(F.sum("_w").alias("_bsum"))
    spans = tagged.groupBy(*group, "_pid").agg(*aggs)
    per_group = Window.partitionBy(*group).orderBy("_pid")
    spans = spans.withColumn("_prev_last", F.lag("_last").over(per_group))
    keep = ["_prev_last"]
    if sum_of is not None:
        spans = spans.withColumn(
            "_carry", F.coalesce(F.sum("_bsum").over(per_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        keep.append("_carry")
    spans = spans.select(*group, "_pid", *keep)
    joined = _join_blocks(tagged, spans, group)
    # Only the first row of a block lacks an in-block predecessor; it takes the last row of the
    # group's previous block.
    prev = F.when(F.col("_isfirst"), F.col("_prev_last")).otherwise(F.col("_lag"))
    out = [*df.columns, prev.alias(lag_name)]
    if sum_of is not None:
        out.append((F.col("_run") + F.col("_carry")).alias(sum_name))
    return joined.select(*out)


def session_numbers(
    df: DataFrame,
    group: Sequence[str],
    time_col: str,
    gap_seconds: int,
    name: str = "session_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ...: a new session starts at a group's first row and after every gap
    of more than ``gap_seconds`` between consecutive rows in time order.

    One block scan: inside a block, starts are known for every row but the first, whose start
    depends on the last row of the group's previous block; a table of one row per (group, block)
    settles those first rows and carries the session count across blocks.
    """
    group = list(group)
    t = F.col(time_col)
    # Times are compared themselves: a difference in whole seconds would cut off fractions of a gap.
    late = lambda before, now: now > before + F.make_dt_interval(secs=F.lit(gap_seconds))
    tagged = _blocks(df, group, [t.asc()], partitions)
    in_block = Window.partitionBy(*group, "_pid").orderBy("_pos")
    gap = late(F.lag(time_col).over(in_block), t)
    local = tagged.withColumn("_isfirst", F.row_number().over(in_block) == F.lit(1)).withColumn(
        "_start", F.when(F.col("_isfirst"), F.lit(0)).otherwise(gap.cast("int"))
    )
    local = local.withColumn("_run", F.sum("_start").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    spans = local.groupBy(*group, "_pid").agg(
        F.min(time_col).alias("_first_t"), F.max(time_col).alias("_last_t"), F.sum("_start").alias("_inner")
    )
    per_group = Window.partitionBy(*group).orderBy("_pid")
    prev_last = F.lag("_last_t").over(per_group)
    spans = spans.withColumn(
        "_first_start",
        (prev_last.isNull() | late(prev_last, F.col("_first_t"))).cast("int"),
    )
    spans = spans.withColumn(
        "_carry",
        F.coalesce(
            F.sum(F.col("_inner") + F.col("_first_start")).over(per_group.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*group, "_pid", "_first_start", "_carry")
    joined = _join_blocks(local, spans, group)
    number = (F.col("_carry") + F.col("_first_start") + F.col("_run")).cast("bigint")
    return joined.select(*df.columns, number.alias(name))


def carry_forward(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str = "carried",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row, within the group in order.

    This is the as-of lookup of a time line (the latest install before each booking) done as a
    block scan: inside a block a running ``last(ignorenulls)`` window, across blocks the last
    non-NULL value of the group's earlier blocks.
    """
    group = list(group)
    tagged = _blocks(df, group, order, partitions)
    in_block = Window.partitionBy(*group, "_pid").orderBy("_pos")
    local = tagged.withColumn(
        "_local", F.last(value, ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = local.groupBy(*group, "_pid").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("_pos"))).alias("_block_last")
    )
    per_group = Window.partitionBy(*group).orderBy("_pid")
    spans = spans.withColumn(
        "_carry", F.last("_block_last", ignorenulls=True).over(per_group.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*group, "_pid", "_carry")
    joined = _join_blocks(local, spans, group)
    return joined.select(*df.columns, F.coalesce(F.col("_local"), F.col("_carry")).alias(name))

"""Join building blocks that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows may be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned unmarked, so the join
    falls back to a shuffle join instead of flooding executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def full_outer_by_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_keys: DataFrame | None = None
) -> DataFrame:
    """Full outer equi-join on ``keys`` (NULL never equals NULL), keys coalesced.

    Written as ``left LEFT JOIN right`` plus the right rows whose key no left row has. A left
    outer join lets adaptive execution split a hot left key across tasks, which a full outer join
    cannot. ``left_keys`` may supply exactly the set of keys the left side holds, taken from a
    smaller table, so the anti join does not recompute the left side.
    """
    keys = list(keys)
    matched = left.join(right, on=keys, how="left")
    if left_keys is None:
        left_keys = left.select(*keys)
    right_only = right.join(left_keys.where(_all_set(keys)).distinct(), on=keys, how="left_anti")
    return matched.unionByName(right_only, allowMissingColumns=True)


def _all_set(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (for group keys in which NULL is a value)."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


# A key holding at least this many fact rows is joined by broadcast instead of by shuffle.
HOT_KEY_ROWS = 1_000_000
# At most this many hot keys are handled that way; their dimension rows are what is broadcast.
MAX_HOT_KEYS = 1_000


def hot_key_rows(df: DataFrame) -> int:
    """The session's hot-key threshold (``spark.funnelcast.hotKeyRows``)."""
    return int(df.sparkSession.conf.get("spark.funnelcast.hotKeyRows", str(HOT_KEY_ROWS)))


# Share of fact rows looked at to find hot keys (``spark.funnelcast.hotKeySampleFraction``).
HOT_KEY_SAMPLE = 0.01


def hot_keys(
    fact: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS, limit: int = MAX_HOT_KEYS, fraction: float | None = None
) -> list:
    """Keys of ``fact`` holding about ``min_rows`` rows or more, the heaviest first, at most ``limit``.

    Keys are counted on a fixed-seed sample of ``fraction`` of the rows: counting every key of a
    very large fact would shuffle nearly the whole key column, because partial aggregation barely
    reduces a high-cardinality key. The list only chooses how rows are joined, never which rows
    are joined, so a key missed or added by the sample changes the plan, not the result. Only the
    (at most ``limit``) keys reach the driver.
    """
    if fraction is None:
        fraction = float(fact.sparkSession.conf.get("spark.funnelcast.hotKeySampleFraction", str(HOT_KEY_SAMPLE)))
    rows = fact.where(F.col(key).isNotNull())
    if fraction < 1.0:
        rows = rows.sample(withReplacement=False, fraction=fraction, seed=17)
    cut = max(1, int(min_rows * fraction))
    heavy = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= cut)
        .orderBy(F.desc("_n"), F.asc(key))
        .limit(limit)
    )
    return [r[0] for r in heavy.collect()]


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    min_rows: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """``fact`` joined to ``dim`` (a few rows per key) on ``key``, with hot keys split off.

    A shuffle join sends all rows of one key to one task, so a key holding a large share of the
    fact (a test phone, a shared order id) would stall the stage. Keys with at least
    ``min_rows`` rows are found first; their fact rows join a broadcast of their dimension rows
    (at most ``MAX_HOT_KEYS`` rows, one per key) and stay spread over the fact's partitions,
    while all other rows take the ordinary shuffle join. Every row is joined either way.
    ``hot`` may pass keys found earlier (for joins repeated inside a loop). A streaming fact is
    joined plainly: each micro-batch is small, and counting keys would need a query of its own.
    """
    if fact.isStreaming:
        return fact.join(dim, on=key, how=how)
    if hot is None:
        hot = hot_keys(fact, key, hot_key_rows(fact) if min_rows is None else min_rows)
    if not hot:
        return fact.join(dim, on=key, how=how)
    is_hot = F.col(key).isin(*hot)
    # The dimension rows of the hot keys are few (a handful per key); their count is checked.
    hot_dim = bounded_broadcast(dim.where(is_hot), MAX_HOT_KEYS * 100)
    hot_part = fact.where(is_hot).join(hot_dim, on=key, how=how)
    rest = fact.where(~is_hot | F.col(key).isNull()).join(dim, on=key, how=how)
    return hot_part.unionByName(rest)

"""Exact rank-based quantiles per group, without collecting a group's values in one task.

Values are reduced to (group, value, count) first; a running count over the values in ascending
order (see ``sequencing``) then locates, for each quantile ``q``, the smallest value whose running
count reaches ``ceil(q * n)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import join_null_safe
from .sequencing import lag_and_running_sum


def ceil_share(n: Column, q: float) -> Column:
    """``ceil(q * n)`` computed on integers, so 0.9 × 30 gives 27 and not 28."""
    frac = Fraction(q).limit_denominator(10_000)
    return F.floor((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("bigint")


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """One row per group: ``n`` (non-NULL values) and, per name, the value at rank ``ceil(q n)``."""
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy(*group).agg(F.sum("_c").alias("n"))
    cum = lag_and_running_sum(
        counts, group, [F.col(value).asc()], lag_of=value, sum_of=F.col("_c"), sum_name="_cum"
    )
    joined = join_null_safe(cum, totals, group)
    picks = [
        F.min(F.when(F.col("_cum") >= ceil_share(F.col("n"), q), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return joined.groupBy(*group).agg(F.first("n").alias("n"), *picks)

"""Blending facts of different grain and dividing the measures the joins repeat.

Order-level revenue rows, daily installs and app bookings, traffic and spend are aligned by three
full outer matches. A right-side measure then repeats on every left row of its key, and each copy
is divided by the number of copies (rows with the same key and value), rounded to cents.

Two forms are provided:

* the row-level form (``blend_facts``, ``allocate_fanout``), one row per joined row, for audits;
* the weighted form used by the report, where revenue rows are first summed per
  (date, category, source, platform) with their row count as a weight ``w``. A share that ``w``
  identical rows would each receive is added ``w`` times, so the rolled-up result is the same,
  rounding drift included, while the joins and windows only see daily aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import bounded_broadcast, full_outer_by_left_join

K3 = ["date", "source", "ad_category"]
K4 = ["date", "spheres", "source", "ad_category"]
# Measures that a join repeats, with the key that bounds their copies.
SHARED_MEASURES: dict[str, list[str]] = {
    "clicks": K3,
    "ad_clicks": K3,
    "installs": K3,
    "cost": K3,
    "am_bookings": K4,
}
CRM_MEASURES = ["closed", "cancel", "closed_total", "cancel_total", "total", "commission"]
# Daily fact tables (one row per day and dimension values) up to this many rows are broadcast to
# the order-level rows they are joined to; larger ones are shuffle-joined.
DAILY_FACT_BROADCAST_ROWS = 1_000_000

BLEND_COLUMNS = [
    "date",
    "source",
    "ad_category",
    "spheres",
    "ym_bookings",
    "am_bookings",
    "installs",
    "clicks",
    "ad_clicks",
    "cost",
    *CRM_MEASURES,
]


def revenue_side(conversion_revenue: DataFrame) -> DataFrame:
    return conversion_revenue.withColumnRenamed("bookings", "ym_bookings")


def bookings_side(installs_and_bookings: DataFrame) -> DataFrame:
    return installs_and_bookings.withColumnRenamed("sphere", "spheres").withColumnRenamed("bookings", "am_bookings")


def blend_facts(
    conversion_revenue: DataFrame,
    installs_and_bookings: DataFrame,
    traffic: DataFrame,
    spend: DataFrame,
    revenue_keys: DataFrame,
) -> DataFrame:
    """One row per joined row of revenue ⟗ installs/bookings (K4) ⟗ traffic (K3) ⟗ spend (K3).

    The daily fact tables are broadcast to the order-level rows when their size allows (pass
    materialised tables, or the size check recomputes them). ``revenue_keys`` holds exactly the K4 keys of the revenue rows, taken from an aggregate; the
    key set after each step is the union of the key sets joined so far, so the right-only rows
    of every step are found against small key tables and the revenue rows flow through each step
    once, as the preserved side of a left join.
    """
    r = revenue_side(conversion_revenue)
    b = bookings_side(installs_and_bookings)
    t = traffic.select(*K3, "clicks")
    s = spend.select(*K3, "ad_clicks", "cost")
    r_keys = revenue_keys.select(*K4)
    n = DAILY_FACT_BROADCAST_ROWS
    step1 = full_outer_by_left_join(r, bounded_broadcast(b, n), K4, left_keys=r_keys)
    keys1 = r_keys.select(*K3).unionByName(b.select(*K3))
    step2 = full_outer_by_left_join(step1, bounded_broadcast(t, n), K3, left_keys=keys1)
    keys2 = keys1.unionByName(t.select(*K3))
    step3 = full_outer_by_left_join(step2, bounded_broadcast(s, n), K3, left_keys=keys2)
    return step3.select(*BLEND_COLUMNS)


def _decimal(c: Column) -> Column:
    # Narrow enough that the quotient keeps at least 17 decimals, so rounding to cents is exact.
    return c.cast("decimal(20,2)")


def share(value: Column, copies: Column) -> Column:
    """``value / copies`` rounded half away from zero to cents; NULL stays NULL."""
    return F.round(_decimal(value) / copies.cast("decimal(20,0)"), 2).cast("decimal(38,2)")


def with_copy_counts(df: DataFrame, weight: str) -> DataFrame:
    """Add ``n_<m>``: total weight of rows sharing the key and value of each repeated measure.

    The table is partitioned once on the common key prefix; every window below reuses it.
    """
    out = df.repartition(*K3)
    for m, key in SHARED_MEASURES.items():
        out = out.withColumn(f"n_{m}", F.sum(weight).over(Window.partitionBy(*key, m)))
    return out


def allocate_fanout(blended: DataFrame, weighted_blended: DataFrame) -> DataFrame:
    """Divide each repeated measure of the row-level blend by its number of copies.

    The copy counts come from the weighted blend of the same facts (a daily-aggregate table):
    its weights add up to the row counts, so no window ever gathers the rows of one hot key.
    """
    keys = [*K4, *SHARED_MEASURES]
    counts = (
        with_copy_counts(weighted_blended, "w")
        .groupBy(*keys)
        .agg(*[F.first(f"n_{m}").alias(f"n_{m}") for m in SHARED_MEASURES])
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(f"n_{m}") for m in SHARED_MEASURES])
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    joined = blended.join(counts, cond, "left")
    return joined.select(
        "date",
        "source",
        "ad_category",
        "spheres",
        "ym_bookings",
        share(F.col("am_bookings"), F.col("n_am_bookings")).alias("am_bookings"),
        share(F.col("installs"), F.col("n_installs")).alias("installs"),
        share(F.col("clicks"), F.col("n_clicks")).alias("clicks"),
        share(F.col("ad_clicks"), F.col("n_ad_clicks")).alias("ad_clicks"),
        share(F.col("cost"), F.col("n_cost")).alias("cost"),
        *CRM_MEASURES,
    )


# ---------------------------------------------------------------------------------------------
# Weighted form


def weighted_revenue(conversion_keys: DataFrame, deduped: DataFrame) -> DataFrame:
    """Revenue per K4 with the number of conversion-revenue rows it stands for.

    ``conversion_keys`` holds conversions already summed per (id, date, source, ad_category,
    sphere) with ``c`` = number of conversion rows and ``yb`` = their summed web bookings. Each
    of the ``k`` CRM rows of the id contributes ``c`` rows (fan-out is kept, as in the row form).
    """
    crm = deduped.select("id", F.col("sphere").alias("crm_sphere"), *CRM_MEASURES)
    joined = conversion_keys.join(crm, on="id", how="left")
    c = F.col("c")
    sums = [F.sum(F.coalesce(F.col(m), F.lit(0)) * c).alias(m) for m in CRM_MEASURES]
    return (
        joined.groupBy(
            "date",
            F.coalesce(F.col("sphere"), F.col("crm_sphere")).alias("spheres"),
            "source",
            "ad_category",
        )
        .agg(
            F.sum("yb").alias("ym_bookings"),
            *sums,
            F.sum(c).alias("w"),
        )
    )


def weighted_blend(
    revenue: DataFrame, installs_and_bookings: DataFrame, traffic: DataFrame, spend: DataFrame
) -> DataFrame:
    """Blend of the weighted revenue with the daily facts; rows from a right side weigh 1."""
    b = bookings_side(installs_and_bookings)
    step1 = revenue.join(b, on=K4, how="full")
    step2 = step1.join(traffic.select(*K3, "clicks"), on=K3, how="full")
    step3 = step2.join(spend.select(*K3, "ad_clicks", "cost"), on=K3, how="full")
    return step3.withColumn("w", F.coalesce(F.col("w"), F.lit(1)))


def weighted_allocation(blended: DataFrame) -> DataFrame:
    """Each row's total share of every repeated measure: ``w × round(x / n, 2)``."""
    counted = with_copy_counts(blended, "w")
    w = F.col("w")
    return counted.select(
        *K4,
        "ym_bookings",
        *CRM_MEASURES,
        *[(share(F.col(m), F.col(f"n_{m}")) * w).alias(m) for m in SHARED_MEASURES],
    )

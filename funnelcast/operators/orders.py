"""CRM orders: venue category, commission, per-status counts and values, and deduplication.

The category lookup is a small fixed table; it is broadcast after its size is checked, so CRM
rows are never shuffled by category (a handful of keys would put whole categories on one task).
Deduplication is an aggregation (minimum of a sort-key struct), not a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.dates import day, ts_on_or_after
from .joins import bounded_broadcast, lookup_join

SPHERE_LOOKUP_MAX_ROWS = 10_000

MEASURES = ["closed", "cancel", "closed_total", "cancel_total", "total", "commission"]


def sphere_lookup(spheres: DataFrame) -> DataFrame:
    """Category id → name and commission rate, marked for broadcast when provably small."""
    lookup = spheres.select(
        F.col("sphere_uuid").alias("basesphere"),
        F.col("sphere_name").alias("lookup_sphere"),
        F.col("commission_rate").alias("lookup_rate"),
    )
    return bounded_broadcast(lookup, SPHERE_LOOKUP_MAX_ROWS)


def priced_crm_rows(
    crm_orders: DataFrame, spheres: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, also: tuple[str, ...] = ()
) -> DataFrame:
    """CRM rows with their category name and per-row commission (any date), and the columns ``also`` names."""
    rated = crm_orders.join(sphere_lookup(spheres), on="basesphere", how="left")
    commission = (
        F.when(
            (F.col("status") == F.lit(cfg.closed_status)) & F.col("lookup_rate").isNotNull(),
            F.col("total") * F.col("lookup_rate"),
        )
        .otherwise(F.lit(0))
        .cast("decimal(38,5)")
    )
    return rated.select(
        "id",
        "date",
        "status",
        "sourcetype",
        "basesphere",
        "total",
        F.coalesce(F.col("lookup_sphere"), F.lit(cfg.no_sphere)).alias("sphere"),
        commission.alias("commission"),
        *also,
    )


def order_economics(crm_orders: DataFrame, spheres: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """CRM rows since the history start grouped per order, day, status and attributes.

    Exact repeats add up (two copies give ``closed = 2`` and twice the value) while the
    commission, being a group key, is that of one row.
    """
    rows = priced_crm_rows(crm_orders.where(ts_on_or_after("date", cfg.history_start)), spheres, cfg)
    is_closed = F.col("status") == F.lit(cfg.closed_status)
    is_cancel = F.col("status") == F.lit(cfg.cancelled_status)
    zero_money = F.lit(0).cast("decimal(38,2)")
    grouped = rows.groupBy(
        "id", day("date").alias("keydate"), "status", "sourcetype", "basesphere", "commission", "sphere"
    ).agg(F.count("id").alias("n_ids"), F.sum("total").alias("sum_total"))
    return grouped.select(
        "id",
        "keydate",
        "status",
        "sourcetype",
        "basesphere",
        "sphere",
        F.col("commission").cast("decimal(38,5)"),
        F.when(is_closed, F.col("n_ids")).otherwise(F.lit(0)).cast("bigint").alias("closed"),
        F.when(is_cancel, F.col("n_ids")).otherwise(F.lit(0)).cast("bigint").alias("cancel"),
        F.when(is_closed, F.col("sum_total").cast("decimal(38,2)")).otherwise(zero_money).alias("closed_total"),
        F.when(is_cancel, F.col("sum_total").cast("decimal(38,2)")).otherwise(zero_money).alias("cancel_total"),
        F.col("sum_total").cast("decimal(38,2)").alias("total"),
    )


def dedupe_orders(economics: DataFrame) -> DataFrame:
    """One row per (id, day, status): the lowest by sourcetype, basesphere, commission, NULLs last."""
    pick = F.struct(
        F.col("sourcetype").isNull().alias("st_null"),
        F.col("sourcetype").alias("st"),
        F.col("basesphere").isNull().alias("bs_null"),
        F.col("basesphere").alias("bs"),
        F.col("commission").isNull().alias("cm_null"),
        F.col("commission").alias("cm"),
        *[F.col(c) for c in ["sphere", "closed", "cancel", "closed_total", "cancel_total", "total"]],
    )
    return (
        economics.groupBy("id", "keydate", "status")
        .agg(F.min(pick).alias("p"))
        .select(
            "id",
            "keydate",
            "status",
            F.col("p.sphere").alias("sphere"),
            F.col("p.cm").alias("commission"),
            F.col("p.closed").alias("closed"),
            F.col("p.cancel").alias("cancel"),
            F.col("p.closed_total").alias("closed_total"),
            F.col("p.cancel_total").alias("cancel_total"),
            F.col("p.total").alias("total"),
        )
    )


def conversion_revenue(unified: DataFrame, deduped: DataFrame, hot: list | None = None) -> DataFrame:
    """Each conversion with the CRM measures of its order id; fan-out is kept, not corrected.

    The event's category wins over the CRM's. An order id that very many conversions share (test
    bookings reuse ids) is joined by broadcast of its CRM rows instead of by shuffle. ``hot`` may name
    such ids; otherwise they are looked for in ``unified``, which computes it once more.
    """
    crm = deduped.select("id", F.col("sphere").alias("crm_sphere"), *MEASURES)
    return lookup_join(unified, crm, "id", how="left", hot=hot).select(
        "id",
        "date",
        "source",
        "ad_category",
        F.coalesce(F.col("sphere"), F.col("crm_sphere")).alias("spheres"),
        "bookings",
        "closed",
        "cancel",
        "closed_total",
        "cancel_total",
        "total",
        "commission",
    )

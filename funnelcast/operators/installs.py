"""Install history: collapsed install rows, install numbering, daily installs and first installs.

The first install of a device is found with one aggregation (the minimum of a sort-key struct),
so even a device that installs thousands of times is reduced map-side and never needs a window
over all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import rules
from ..functions.dates import day, ts_on_or_after
from .sequencing import number_within

INSTALL_KEY = ["device_id", "install_timestamp", "install_datetime", "tracker_name"]


def install_order_key() -> Column:
    """Sort key of an install: timestamp, then datetime, then tracker name, NULLs last in each."""
    return F.struct(
        F.col("install_timestamp").isNull().alias("ts_null"),
        F.col("install_timestamp").alias("ts"),
        F.col("install_datetime").isNull().alias("dt_null"),
        F.col("install_datetime").alias("dt"),
        F.col("tracker_name").isNull().alias("tr_null"),
        F.col("tracker_name").alias("tr"),
    )


def installs_since_history(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return installs.where(ts_on_or_after("install_datetime", cfg.history_start))


def collapsed_installs(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Installs since the history start, identical rows collapsed; ``installs`` counts timestamps."""
    return (
        installs_since_history(installs, cfg)
        .groupBy(*INSTALL_KEY)
        .agg(F.count("install_timestamp").alias("installs"))
    )


def install_sequence(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Collapsed installs, classified and numbered 1, 2, ... per device in install order."""
    collapsed = collapsed_installs(installs, cfg).withColumn(
        "source", rules.install_source("tracker_name", cfg)
    ).withColumn("ad_category", rules.tracker_platform("tracker_name", cfg))
    numbered = number_within(
        collapsed,
        group=["device_id"],
        order=[
            F.col("install_timestamp").asc_nulls_last(),
            F.col("install_datetime").asc_nulls_last(),
            F.col("tracker_name").asc_nulls_last(),
        ],
        name="number",
    )
    return numbered.select(
        "device_id",
        "install_timestamp",
        "install_datetime",
        "tracker_name",
        "source",
        "ad_category",
        "installs",
        F.col("number").cast("int").alias("number"),
    )


def daily_installs(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Installs per day, install source and platform from the report start, reinstalls included.

    Summing the collapsed groups' timestamp counts equals counting the raw rows' timestamps, and
    a (day, source, platform) group exists exactly when some raw row falls in it, so the raw rows
    are aggregated directly: first per day and tracker name, then per classified source.
    """
    start = max(cfg.report_start, cfg.history_start)
    per_name = (
        installs.where(ts_on_or_after("install_datetime", start))
        .groupBy(day("install_datetime").alias("date"), "tracker_name")
        .agg(F.count("install_timestamp").alias("installs"))
    )
    return (
        per_name.select(
            "date",
            rules.install_source("tracker_name", cfg).alias("source"),
            rules.tracker_platform("tracker_name", cfg).alias("ad_category"),
            "installs",
        )
        .groupBy("date", "source", "ad_category")
        .agg(F.sum("installs").cast("bigint").alias("installs"))
    )


def first_installs(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per non-NULL device: its earliest install since the history start, classified.

    Columns: device_id, install_timestamp, install_datetime, tracker_name, source, ad_category,
    distinct_installs (distinct install rows of the device), last_install_datetime.
    """
    per_device = (
        installs_since_history(installs, cfg)
        .where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.min(install_order_key()).alias("k"),
            F.max("install_datetime").alias("last_install_datetime"),
        )
    )
    return per_device.select(
        "device_id",
        F.col("k.ts").alias("install_timestamp"),
        F.col("k.dt").alias("install_datetime"),
        F.col("k.tr").alias("tracker_name"),
        rules.install_source(F.col("k.tr"), cfg).alias("source"),
        rules.tracker_platform(F.col("k.tr"), cfg).alias("ad_category"),
        "last_install_datetime",
    )


def first_install_table(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Device table of first installs with the number of distinct install rows per device."""
    distinct_rows = (
        installs_since_history(installs, cfg)
        .where(F.col("device_id").isNotNull())
        .select("device_id", "install_timestamp", "install_datetime", "tracker_name")
        .distinct()
    )
    return (
        distinct_rows.groupBy("device_id")
        .agg(
            F.min(install_order_key()).alias("k"),
            F.count(F.lit(1)).alias("distinct_installs"),
            F.max("install_datetime").alias("last_install_datetime"),
        )
        .select(
            "device_id",
            F.col("k.ts").alias("install_timestamp"),
            F.col("k.dt").alias("install_datetime"),
            F.col("k.tr").alias("tracker_name"),
            F.col("distinct_installs").cast("bigint"),
            "last_install_datetime",
        )
    )

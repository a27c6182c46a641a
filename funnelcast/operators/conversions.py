"""Conversions: web sessions that end in an order, and app bookings stacked with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import rules
from ..functions.dates import day


def web_conversions(web_sessions: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Session rows with an order id from the report start, counted per id, device, tag and day."""
    return (
        web_sessions.where((F.col("date") >= F.lit(cfg.report_start)) & F.col("id").isNotNull())
        .groupBy("id", "date", "device_category", "utm_source", "traffic_source")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .select(
            "id",
            "date",
            "device_category",
            "utm_source",
            "traffic_source",
            rules.web_conversion_source("utm_source", "traffic_source", cfg).alias("source"),
            F.lit(cfg.platform_web).alias("ad_category"),
            F.col("bookings").cast("bigint"),
        )
    )


def app_conversion_rows(attributed_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attributed booking events with a valid id and a usable attribution, in the unified schema."""
    from .attribution import valid_id

    return attributed_events.where(
        (F.col("event_name") == F.lit(cfg.conversion_event)) & valid_id(cfg) & (F.col("first_t") != F.lit("none"))
    ).select(
        "id",
        "sphere",
        "event_name",
        "event_datetime",
        F.lit(cfg.platform_mobile).alias("device_category"),
        "source",
        "ad_category",
        F.lit(None).cast("string").alias("traffic_source"),
        "first_t",
        day("event_datetime").alias("date"),
        F.lit(None).cast("bigint").alias("bookings"),
    )


def web_conversion_rows(web_conv: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return web_conv.select(
        "id",
        F.lit(None).cast("string").alias("sphere"),
        F.lit(None).cast("string").alias("event_name"),
        F.lit(None).cast("timestamp_ntz").alias("event_datetime"),
        "device_category",
        "source",
        "ad_category",
        "traffic_source",
        F.lit(cfg.web_conversion_status).alias("first_t"),
        "date",
        "bookings",
    )


def unify_conversions(
    attributed_events: DataFrame, web_conv: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """App and web conversions in one schema; nothing is merged."""
    return app_conversion_rows(attributed_events, cfg).unionByName(web_conversion_rows(web_conv, cfg))

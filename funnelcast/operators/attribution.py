"""App events: payload fields, booking counts and first-install attribution.

Attribution joins events to a device table that holds one row per device, the device's first
install. The events side is the large, possibly skewed one (a test phone can hold a big share of
all rows): devices with very many events are found first and joined by broadcast of their few
device rows (``joins.lookup_join``), and the booking paths are reduced per device, day and
category before they join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import payload
from ..functions.dates import day, ts_on_or_after
from .joins import lookup_join


def extract_event_fields(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events from the report start with the order id and venue category pulled from the payload.

    Repeated events are kept: each row is one output row.
    """
    return app_events.where(ts_on_or_after("event_datetime", cfg.report_start)).select(
        "device_id",
        "event_name",
        "event_datetime",
        "event_timestamp",
        payload.order_id("event_json").alias("id"),
        payload.sphere("event_json").alias("sphere"),
    )


def conversion_events(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Extracted fields of the booking event only (the name must match exactly)."""
    return extract_event_fields(
        app_events.where(F.col("event_name") == F.lit(cfg.conversion_event)), cfg
    )


def valid_id(cfg: FunnelConfig = DEFAULT_CONFIG):
    return payload.is_valid_id("id", cfg.max_invalid_id_length)


def app_bookings(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Booking events per event time, day, category and device; valid ids are counted."""
    return (
        conversion_events(app_events, cfg)
        .groupBy("event_datetime", day("event_datetime").alias("date"), "sphere", "device_id")
        .agg(F.count_if(valid_id(cfg)).cast("bigint").alias("bookings"))
        .select(
            "event_datetime",
            "date",
            "sphere",
            "device_id",
            F.lit(cfg.platform_mobile).alias("device_category"),
            "bookings",
        )
    )


def _device_attribution(first_installs: DataFrame) -> DataFrame:
    return first_installs.select(
        "device_id",
        "source",
        "ad_category",
        F.col("install_timestamp").alias("first_install_timestamp"),
        F.lit(True).alias("has_install"),
    )


def attributed_bookings(
    app_bookings_df: DataFrame, first_installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bookings per day, source, platform and category, credited to the device's first install.

    Bookings are summed per device, day and category before the join; the source and platform
    depend on the device only, so this gives the same sums while sending at most one row per
    device-day-category through the join.
    """
    per_device = app_bookings_df.groupBy("device_id", "date", "sphere").agg(
        F.sum("bookings").alias("bookings")
    )
    return (
        per_device.join(_device_attribution(first_installs), on="device_id", how="left")
        .groupBy("date", "source", "ad_category", "sphere")
        .agg(F.sum("bookings").cast("bigint").alias("bookings"))
    )


def first_touch_status(event_ts: str = "event_timestamp", install_ts: str = "first_install_timestamp"):
    """Attribution status of an event against its device's first install."""
    e, i = F.col(event_ts), F.col(install_ts)
    return (
        F.when(F.col("has_install").isNull(), F.lit("not_match"))
        .when(e.isNull() | i.isNull(), F.lit("none"))
        .when(e >= i, F.lit("first"))
        .otherwise(F.lit("date incorrect"))
    )


def attribute_events(
    events_fields: DataFrame, first_installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every extracted event with its device's first-install source, platform and status."""
    return attribute_events_with_install(events_fields, first_installs, cfg).drop("first_install_timestamp")


def attribute_events_with_install(
    events_fields: DataFrame, first_installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``attribute_events`` plus the first install's timestamp (for install-to-booking lags)."""
    attributed = lookup_join(events_fields, _device_attribution(first_installs), "device_id", how="left")
    return attributed.select(
        "device_id",
        "event_datetime",
        "event_timestamp",
        "event_name",
        "id",
        "sphere",
        "source",
        "ad_category",
        first_touch_status().alias("first_t"),
        "first_install_timestamp",
    )


def installs_and_bookings(attributed: DataFrame, daily_installs_df: DataFrame) -> DataFrame:
    """Attributed bookings aligned with the same day's installs of the same source and platform.

    Installs repeat on every category row of their day; an installs row without bookings gives
    one row with a NULL category and 0 bookings.
    """
    return attributed.join(daily_installs_df, on=["date", "source", "ad_category"], how="full").select(
        "date",
        "sphere",
        "source",
        "ad_category",
        "installs",
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
    )


def valid_conversions(conv_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return conv_events.where(valid_id(cfg))


def first_vs_last_touch(
    conv_events: DataFrame, installs: DataFrame, first_installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Valid bookings per day by first-touch source against last-touch source.

    The first touch is the device's first install (as in the report); the last touch is its
    latest install at or before the booking, by install time and then the greatest tracker name
    among installs at the same instant. Both look at installs since the history start; a booking
    before any install has a NULL last touch. Bookings are reduced per device and instant, and the
    as-of lookup is a block scan over each device's merged time line of installs and bookings.
    """
    from ..functions import rules
    from ..functions.dates import ts_on_or_after
    from .sequencing import carry_forward

    bookings = (
        conv_events.where(valid_id(cfg) & F.col("device_id").isNotNull())
        .groupBy("device_id", F.col("event_datetime").alias("t"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("device_id", "t", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("tracker_name"), "n",
                F.lit(None).cast("struct<source:string>").alias("touch"))
    )
    touches = (
        installs.where(F.col("device_id").isNotNull() & ts_on_or_after("install_datetime", cfg.history_start))
        .select("device_id", F.col("install_datetime").alias("t"), "tracker_name")
        .distinct()
        .select(
            "device_id", "t", F.lit(0).alias("kind"), "tracker_name", F.lit(None).cast("bigint").alias("n"),
            F.struct(rules.install_source("tracker_name", cfg).alias("source")).alias("touch"),
        )
    )
    timeline = touches.unionByName(bookings)
    carried = carry_forward(
        timeline,
        ["device_id"],
        [F.col("t").asc(), F.col("kind").asc(), F.col("tracker_name").asc_nulls_first()],
        "touch",
        name="last_touch",
    ).where(F.col("kind") == 1)
    firsts = first_installs.select("device_id", F.col("source").alias("first_source"))
    joined = lookup_join(carried, firsts, "device_id", how="left")
    return joined.groupBy(
        day("t").alias("date"), "first_source", F.col("last_touch.source").alias("last_source")
    ).agg(F.sum("n").cast("bigint").alias("bookings"), F.count_distinct("device_id").cast("bigint").alias("devices"))

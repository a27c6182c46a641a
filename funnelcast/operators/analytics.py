"""Behavioural analytics over the event feed and the report: sessions, in-app funnel, cohorts,
shared-order device groups, approximate sketches, and spend response.

Per-device sequences (sessions) use the block scans of ``sequencing``, so a test phone holding a
large share of all events is spread over many tasks. Device groups come from iterative
label propagation with reliable checkpoints between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import payload
from ..functions.dates import day, first_of_month, monday_of_week
from .components import connected_components
from .joins import lookup_join
from .sequencing import session_numbers

SESSION_GAP_SECONDS = 1800
VENUE_SCREEN_EVENT = "Открыт экран площадки"
BOOKING_START_EVENT = "Начало бронирования"


def is_valid_booking_event(cfg: FunnelConfig = DEFAULT_CONFIG):
    return (F.col("event_name") == F.lit(cfg.conversion_event)) & payload.is_valid_id(
        payload.order_id("event_json"), cfg.max_invalid_id_length
    )


def app_sessions(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per day of session start: a gap over ``gap_seconds`` starts a new session.

    Rows are first reduced per (device, event time); sessions are then numbered inside each
    device with one block scan (``sequencing.session_numbers``).
    """
    moments = (
        app_events.where(F.col("device_id").isNotNull())
        .groupBy("device_id", "event_datetime")
        .agg(F.count(F.lit(1)).alias("n"), F.max(is_valid_booking_event(cfg)).alias("b"))
    )
    numbered = session_numbers(moments, ["device_id"], "event_datetime", gap_seconds)
    sessions = numbered.groupBy("device_id", "session_no").agg(
        F.min("event_datetime").alias("start_t"), F.sum("n").alias("events"), F.max("b").alias("booking")
    )
    per_device = sessions.groupBy(day("start_t").alias("date"), "device_id").agg(
        F.count(F.lit(1)).alias("s"), F.sum("events").alias("e"), F.count_if("booking").alias("bs")
    )
    return per_device.groupBy("date").agg(
        F.sum("s").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).cast("bigint").alias("devices"),
        F.sum("e").cast("bigint").alias("events"),
        F.sum("bs").cast("bigint").alias("booking_sessions"),
    )


def app_step_funnel(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily device-days reaching venue screen → booking start → valid completed booking."""
    ev = app_events.where(F.col("device_id").isNotNull()).select(
        "device_id", "event_name", "event_datetime", day("event_datetime").alias("date"), "event_json"
    )
    step1 = (
        ev.where(F.col("event_name") == F.lit(VENUE_SCREEN_EVENT))
        .groupBy("device_id", "date")
        .agg(F.min("event_datetime").alias("t1"))
    )
    device_day = F.concat_ws("|", F.col("device_id"), F.col("date").cast("string"))
    starts = (
        ev.where(F.col("event_name") == F.lit(BOOKING_START_EVENT))
        .select("device_id", "date", "event_datetime")
        .distinct()
        .withColumn("_dd", device_day)
    )
    firsts = step1.select(device_day.alias("_dd"), "t1")
    # A device-day with very many booking starts (a test phone) is joined by broadcast.
    step2 = (
        lookup_join(starts, firsts, "_dd", how="inner")
        .where(F.col("event_datetime") >= F.col("t1"))
        .groupBy("device_id", "date")
        .agg(F.min("event_datetime").alias("t2"))
    )
    bookings = ev.where(is_valid_booking_event(cfg)).groupBy("device_id", "date").agg(
        F.max("event_datetime").alias("tb")
    )
    step3 = step2.join(bookings, on=["device_id", "date"], how="inner").where(F.col("tb") >= F.col("t2"))
    counts = (
        step1.select("device_id", "date", F.lit(1).alias("s1"))
        .join(step2.select("device_id", "date", F.lit(1).alias("s2")), on=["device_id", "date"], how="left")
        .join(step3.select("device_id", "date", F.lit(1).alias("s3")), on=["device_id", "date"], how="left")
    )
    return counts.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("step1"),
        F.count("s2").cast("bigint").alias("step2"),
        F.count("s3").cast("bigint").alias("step3"),
    )


def install_cohort_retention(first_install_table: DataFrame, app_events: DataFrame) -> DataFrame:
    """Weekly install cohorts and their devices active in each later week."""
    cohorts = first_install_table.select("device_id", monday_of_week("install_datetime").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_devices"))
    active = (
        app_events.where(F.col("device_id").isNotNull())
        .select("device_id", monday_of_week("event_datetime").alias("week"))
        .distinct()
    )
    offsets = (
        active.join(cohorts, on="device_id", how="inner")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .where(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_devices"))
    )
    return offsets.join(sizes, on="cohort_week", how="inner").select(
        "cohort_week", "week_offset", "cohort_devices", "active_devices"
    )


def shared_order_device_components(links: DataFrame) -> DataFrame:
    """Connected device groups, linking devices whose valid bookings name the same order id.

    ``links`` holds (device_id, id) pairs. Devices and orders are the nodes of one graph, so no pair of
    devices is ever built. Device nodes sort before order nodes, which makes the smallest value of a
    group its smallest device id.
    """
    nodes = links.select(F.concat(F.lit("d"), "device_id").alias("device"), F.concat(F.lit("o"), "id").alias("order"))
    groups = connected_components(nodes, "device", "order").where(F.col("node").startswith("d"))
    labels = groups.select(F.expr("substring(node, 2)").alias("device_id"), F.expr("substring(component, 2)").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes.where(F.col("component_size") >= 2), on="component_id").select("device_id", "component_id", "component_size")


def approx_daily_distinct_devices(app_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (relative standard deviation ``rsd``)."""
    return (
        app_events.where(F.col("device_id").isNotNull())
        .groupBy(day("event_datetime").alias("date"))
        .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_estimate"))
    )


APPROX_ACCURACY = 10_000  # rank error at most 1 / APPROX_ACCURACY of the group size


def approx_order_value_quantiles(priced_rows: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median, p90 and p99 of closed order value per category (distinct rows)."""
    closed = priced_rows.where((F.col("status") == F.lit(cfg.closed_status)) & F.col("total").isNotNull())
    distinct = closed.select("id", "date", "status", "sourcetype", "basesphere", "total", "sphere").distinct()
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    return (
        distinct.groupBy("sphere")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q"))
        .select(
            "sphere",
            "orders",
            F.col("q")[0].cast("decimal(18,2)").alias("p50_total"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90_total"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99_total"),
        )
    )


def approx_booking_lag_quantiles(lags: DataFrame) -> DataFrame:
    """Approximate median and p90 of install-to-booking lag per install source."""
    q = F.percentile_approx("lag", [0.5, 0.9], APPROX_ACCURACY)
    return (
        lags.groupBy("source")
        .agg(F.count(F.lit(1)).cast("bigint").alias("conversions"), q.alias("q"))
        .select("source", "conversions", F.col("q")[0].cast("bigint").alias("median_lag"), F.col("q")[1].cast("bigint").alias("p90_lag"))
    )


def approx_top_trackers(tracker_clicks: DataFrame, share: float = 0.05) -> DataFrame:
    """Per month, tracker names with more than ``share`` of the month's clicks that name a tracker.

    Counts are exact per (month, name), combined map-side; the number of distinct names per
    month is small, so the heavy-hitter cut needs no sketch and its error is zero.
    """
    clicks = tracker_clicks.where(F.col("click_datetime").isNotNull() & F.col("tracker_name").isNotNull()).select(
        first_of_month("click_datetime").alias("month"), "tracker_name"
    )
    per_name = clicks.groupBy("month", "tracker_name").agg(F.count(F.lit(1)).alias("clicks"))
    month_rows = per_name.groupBy("month").agg(F.sum("clicks").alias("month_rows"))
    return (
        per_name.join(month_rows, on="month")
        .where(F.col("clicks") > F.col("month_rows") * F.lit(share))
        .select("month", "tracker_name", F.col("clicks").cast("bigint").alias("clicks_estimate"))
    )


def spend_response_model(report: DataFrame, min_days: int = 10) -> DataFrame:
    """Per source: least-squares line of daily bookings on daily cost, with R²."""
    daily = report.groupBy("date", "source").agg(
        F.sum("cost").cast("double").alias("x"), F.sum("bookings").cast("double").alias("y")
    )
    stats = daily.groupBy("source").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("x") > 0).alias("paid_days"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    fit = stats.where((F.col("paid_days") >= min_days) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    return fit.select(
        "source",
        F.col("days").cast("bigint"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(F.col("vy") > 0, (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def booking_forecast(
    report: DataFrame,
    planned_spend: DataFrame,
    horizon_days: int = 14,
    history_weeks: int = 4,
    min_paid_days: int = 10,
) -> DataFrame:
    """Daily bookings per source label and platform for the ``horizon_days`` after the report.

    ``planned_spend`` holds daily cost per (date, source label, platform) for days after the
    report (booked or planned spend). For each channel and weekday the baseline is the mean of
    the last ``history_weeks`` weeks (days without a report row count as 0) for bookings and
    cost; the response is the least-squares slope of daily bookings on daily cost over the whole
    report, used when the channel has ``min_paid_days`` days with cost and its cost varies.
    forecast = max(0, baseline bookings + slope × (planned cost − baseline cost)); without
    planned spend for a day, the planned cost is the baseline cost. Channels with rows in those weeks or
    with planned spend get a forecast.
    """
    keys = ["source", "ad_category"]
    daily = report.groupBy("date", *keys).agg(
        F.sum("bookings").cast("double").alias("y"), F.sum("cost").cast("double").alias("x")
    )
    last_day = report.select(F.max("date")).scalar()
    recent = daily.where(F.col("date") > F.date_sub(last_day, 7 * history_weeks))
    baseline = recent.groupBy(*keys, F.dayofweek("date").alias("dow")).agg(
        (F.sum("y") / F.lit(history_weeks)).alias("base_bookings"),
        (F.sum("x") / F.lit(history_weeks)).alias("base_cost"),
    )
    fit = daily.groupBy(*keys).agg(
        F.count_if(F.col("x") > 0).alias("paid_days"),
        F.var_pop("x").alias("vx"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    slope = fit.select(
        *keys,
        F.when((F.col("paid_days") >= min_paid_days) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
        .otherwise(F.lit(0.0))
        .alias("slope"),
    )
    ahead = planned_spend.where(F.col("date") > last_day).where(F.col("date") <= F.date_add(last_day, horizon_days))
    channels = recent.select(*keys).union(ahead.select(*keys)).distinct()
    future = channels.select(
        *keys, F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon_days))).alias("date")
    ).withColumn("dow", F.dayofweek("date"))
    plan = planned_spend.groupBy("date", *keys).agg(F.sum("cost").cast("double").alias("planned"))
    joined = (
        future.join(baseline, on=[*keys, "dow"], how="left")
        .join(slope, on=keys, how="left")
        .join(plan, on=["date", *keys], how="left")
    )
    base_b = F.coalesce(F.col("base_bookings"), F.lit(0.0))
    base_c = F.coalesce(F.col("base_cost"), F.lit(0.0))
    planned = F.coalesce(F.col("planned"), base_c)
    forecast = base_b + F.coalesce(F.col("slope"), F.lit(0.0)) * (planned - base_c)
    return joined.select(
        "date",
        *keys,
        planned.alias("planned_cost"),
        base_c.alias("baseline_cost"),
        base_b.alias("baseline_bookings"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_bookings"),
    )


def booking_links(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (device, order id) pairs of valid booking events from the report start."""
    from .attribution import conversion_events, valid_id

    return (
        conversion_events(app_events, cfg)
        .where(valid_id(cfg) & F.col("device_id").isNotNull())
        .select("device_id", "id")
        .distinct()
    )


"""Audits of the raw feeds and of the report's known distortions.

Each audit is a set of aggregations over the feeds or the report steps. Wherever a count of
distinct rows or events is needed it is computed as a chain of group-bys (distinct rows first,
then counts), which Spark combines map-side, instead of a COUNT(DISTINCT ...) per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import payload, rules
from ..functions.dates import day, first_of_month, ts_on_or_after
from .installs import collapsed_installs, install_order_key
from .joins import join_null_safe
from .quantiles import exact_quantiles
from .sequencing import lag_and_running_sum


def _tracker_rows(installs: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct non-NULL tracker names with their install and click row counts (0 if absent)."""
    i = installs.where(F.col("tracker_name").isNotNull()).groupBy("tracker_name").agg(
        F.count(F.lit(1)).alias("install_rows")
    )
    c = clicks.where(F.col("tracker_name").isNotNull()).groupBy("tracker_name").agg(
        F.count(F.lit(1)).alias("click_rows")
    )
    return i.join(c, on="tracker_name", how="full").select(
        "tracker_name",
        F.coalesce(F.col("install_rows"), F.lit(0)).cast("bigint").alias("install_rows"),
        F.coalesce(F.col("click_rows"), F.lit(0)).cast("bigint").alias("click_rows"),
    )


def classifier_disagreements(installs: DataFrame, clicks: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracker names that the install and the click rules put under different sources."""
    names = _tracker_rows(installs, clicks).select(
        "tracker_name",
        rules.install_source("tracker_name", cfg).alias("install_source"),
        rules.click_source("tracker_name", cfg).alias("click_source"),
        "install_rows",
        "click_rows",
    )
    return names.where(~F.col("install_source").eqNullSafe(F.col("click_source")))


def unclassified_trackers(installs: DataFrame, clicks: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracker names that no install rule and no click rule recognises."""
    t = F.col("tracker_name")
    known = rules.any_rule_holds(t, cfg.install_source_rules) | rules.any_rule_holds(t, cfg.click_source_rules)
    return _tracker_rows(installs, clicks).where(~known).select("tracker_name", "install_rows", "click_rows")


def source_labels(
    installs: DataFrame,
    clicks: DataFrame,
    web_sessions: DataFrame,
    ad_spend: DataFrame,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Every source code the report can show, with its display label and paid flag."""
    inst = installs.select("tracker_name").distinct().select(rules.install_source("tracker_name", cfg).alias("c"))
    clk = clicks.select("tracker_name").distinct().select(rules.click_source("tracker_name", cfg).alias("c"))
    tags = web_sessions.select("utm_source", "traffic_source").distinct()
    web_c = tags.select(rules.web_conversion_source("utm_source", "traffic_source", cfg).alias("c"))
    web_v = tags.select(rules.web_visit_source("utm_source", "traffic_source", cfg).alias("c"))
    spend = ad_spend.select(F.col("source").alias("c"))
    codes = inst.unionByName(clk).unionByName(web_c).unionByName(web_v).unionByName(spend)
    return (
        codes.where(F.col("c").isNotNull())
        .distinct()
        .select(
            F.col("c").alias("source_code"),
            rules.source_label(F.col("c"), cfg).alias("label"),
            rules.paid_flag(F.col("c"), cfg).alias("ad_no_ad"),
        )
    )


def valid_booking(cfg: FunnelConfig = DEFAULT_CONFIG):
    """The event is the booking event and carries a valid order id (column ``id``)."""
    return (F.col("event_name") == F.lit(cfg.conversion_event)) & payload.is_valid_id("id", cfg.max_invalid_id_length)


def attribution_status_summary(attributed_conversions: DataFrame) -> DataFrame:
    """Daily valid booking events per attribution status, with distinct devices.

    ``attributed_conversions`` are attributed events already limited to valid bookings.
    """
    per_device = attributed_conversions.groupBy(day("event_datetime").alias("date"), "first_t", "device_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_device.groupBy("date", "first_t").agg(
        F.sum("n").cast("bigint").alias("conversions"),
        F.count("device_id").cast("bigint").alias("devices"),
    )


def _device_install_summary(installs: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """Per non-NULL device: first and last collapsed install, collapsed rows and installs."""
    collapsed = collapsed_installs(installs, cfg).where(F.col("device_id").isNotNull())
    return collapsed.groupBy("device_id").agg(
        F.min(install_order_key()).alias("first"),
        F.max(install_order_key()).alias("last"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("installs").alias("installs"),
    )


def reinstall_summary(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per first-install source: devices, devices that installed again, and installs."""
    per_device = _device_install_summary(installs, cfg)
    return per_device.groupBy(rules.install_source(F.col("first.tr"), cfg).alias("source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"),
        F.count_if(F.col("rows") >= 2).cast("bigint").alias("reinstalled_devices"),
        F.sum("installs").cast("bigint").alias("installs"),
    )


def first_vs_last_install_source(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """For devices with two or more install rows: first source against last source."""
    per_device = _device_install_summary(installs, cfg).where(F.col("rows") >= 2)
    return per_device.groupBy(
        rules.install_source(F.col("first.tr"), cfg).alias("first_source"),
        rules.install_source(F.col("last.tr"), cfg).alias("last_source"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("devices"))


def booking_lags(attributed_conversions: DataFrame) -> DataFrame:
    """Seconds from the first install to each valid booking attributed as ``first``.

    ``attributed_conversions`` carry ``first_install_timestamp`` from the attribution join.
    """
    return attributed_conversions.where(F.col("first_t") == F.lit("first")).select(
        "source", (F.col("event_timestamp") - F.col("first_install_timestamp")).alias("lag")
    )


def install_to_booking_lag(lags: DataFrame) -> DataFrame:
    """Per install source: conversions and exact median, 90th percentile and maximum lag."""
    q = exact_quantiles(lags, ["source"], "lag", {"median_lag": 0.5, "p90_lag": 0.9})
    mx = lags.groupBy("source").agg(F.max("lag").alias("max_lag"))
    return join_null_safe(q, mx, ["source"]).select(
        "source",
        F.col("n").cast("bigint").alias("conversions"),
        F.col("median_lag").cast("bigint"),
        F.col("p90_lag").cast("bigint"),
        F.col("max_lag").cast("bigint"),
    )


def crm_conflicts(crm_orders: DataFrame) -> DataFrame:
    """CRM (id, day, status) combinations held by two or more rows."""
    rows = crm_orders.where(F.col("id").isNotNull())
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("id", day("date").alias("keydate"), "status")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.count_distinct("total").cast("bigint").alias("totals"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .where(F.col("rows") >= 2)
    )


def tracked_order_ids(app_events: DataFrame, web_sessions: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order ids named by valid app booking events or by web sessions, from the report start."""
    from .attribution import conversion_events

    app = conversion_events(app_events, cfg).where(valid_booking(cfg)).select("id")
    web = web_sessions.where((F.col("date") >= F.lit(cfg.report_start)) & F.col("id").isNotNull()).select("id")
    return app.unionByName(web).distinct()


def untracked_orders(crm_orders: DataFrame, tracked_ids: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """CRM orders since the history start that no tracked conversion names."""
    closed = F.col("status") == F.lit(cfg.closed_status)
    per_id = (
        crm_orders.where(F.col("id").isNotNull() & ts_on_or_after("date", cfg.history_start))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.min(day("date")).alias("first_day"),
            F.max(closed).alias("closed"),
            F.coalesce(F.sum(F.when(closed, F.col("total"))), F.lit(0)).cast("decimal(38,2)").alias("closed_total"),
        )
    )
    return per_id.join(tracked_ids, on="id", how="left_anti")


def conversions_without_order(unified: DataFrame, crm_orders: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily tracked conversions whose order id has no CRM row at all, per channel."""
    crm_ids = crm_orders.where(F.col("id").isNotNull()).select("id").distinct()
    is_web = F.col("first_t") == F.lit(cfg.web_conversion_status)
    # Conversions are reduced per day, channel and id before the anti join, so an id that many
    # conversions share reaches it as a few rows.
    per_id = unified.groupBy(
        "date", F.when(is_web, F.lit("web")).otherwise(F.lit("app")).alias("channel"), "id"
    ).agg(F.sum(F.when(is_web, F.col("bookings")).otherwise(F.lit(1))).alias("n"))
    per_id = per_id.join(crm_ids, on="id", how="left_anti")
    return per_id.groupBy("date", "channel").agg(
        F.sum("n").cast("bigint").alias("conversions"),
        F.count("id").cast("bigint").alias("distinct_ids"),
    )


def commission_by_sphere_month(deduped: DataFrame) -> DataFrame:
    """Monthly orders, counts, values and commission per venue category."""
    per_id = deduped.groupBy(first_of_month("keydate").alias("month"), "sphere", "id").agg(
        *[F.sum(c).alias(c) for c in ["closed", "cancel", "closed_total", "cancel_total", "total", "commission"]]
    )

    def s0(c, t):
        return F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)

    return per_id.groupBy("month", "sphere").agg(
        F.count("id").cast("bigint").alias("orders"),
        s0("closed", "bigint"),
        s0("cancel", "bigint"),
        s0("closed_total", "decimal(38,2)"),
        s0("cancel_total", "decimal(38,2)"),
        s0("total", "decimal(38,2)"),
        s0("commission", "decimal(38,5)"),
    )


def rounding_drift_audit(
    daily_traffic: DataFrame,
    daily_installs: DataFrame,
    attributed_bookings: DataFrame,
    web_conversions: DataFrame,
    daily_ad_spend: DataFrame,
    report: DataFrame,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per funnel measure: total in the daily facts, total in the report, and the drift."""
    before = F.col("date") < F.lit(cfg.resolved_as_of())

    def total(measure: str, *parts: tuple[DataFrame, str]) -> DataFrame:
        sums = [df.where(before).agg(F.coalesce(F.sum(col), F.lit(0)).alias("v")) for df, col in parts]
        acc = sums[0]
        for extra in sums[1:]:
            acc = acc.unionByName(extra)
        return acc.agg(F.sum("v").cast("decimal(38,2)").alias("input_total")).withColumn("measure", F.lit(measure))

    inputs = (
        total("clicks", (daily_traffic, "clicks"))
        .unionByName(total("ad_clicks", (daily_ad_spend, "ad_clicks")))
        .unionByName(total("installs", (daily_installs, "installs")))
        .unionByName(total("bookings", (attributed_bookings, "bookings"), (web_conversions, "bookings")))
        .unionByName(total("cost", (daily_ad_spend, "cost")))
    )
    measures = ["clicks", "ad_clicks", "installs", "bookings", "cost"]
    reported = report.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(38,2)").alias(m) for m in measures])
    stack = ", ".join(f"'{m}', `{m}`" for m in measures)
    reported = reported.selectExpr(f"stack({len(measures)}, {stack}) AS (measure, report_total)")
    return inputs.join(reported, on="measure", how="inner").select(
        "measure",
        "input_total",
        F.col("report_total").cast("decimal(38,2)"),
        (F.col("report_total") - F.col("input_total")).cast("decimal(38,2)").alias("drift"),
    )


def channel_efficiency(report: DataFrame) -> DataFrame:
    """Per source label, paid flag and platform: totals and cost ratios."""
    sums = report.groupBy("source", "ad_no_ad", "ad_category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["cost", "clicks", "installs", "bookings", "closed", "closed_total", "commission"]]
    )

    def ratio(num: str, den: str):
        return F.when(F.col(den) == 0, F.lit(None)).otherwise(F.col(num).cast("double") / F.col(den).cast("double"))

    return sums.select(
        "source",
        "ad_no_ad",
        "ad_category",
        "cost",
        "clicks",
        "installs",
        "bookings",
        "closed",
        "closed_total",
        "commission",
        ratio("cost", "bookings").alias("cost_per_booking"),
        ratio("cost", "installs").alias("cost_per_install"),
        ratio("commission", "cost").alias("commission_per_cost"),
    )


def payload_parse_audit(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How booking events fare when the order id is pulled from the payload."""
    ev = app_events.where(
        ts_on_or_after("event_datetime", cfg.report_start) & (F.col("event_name") == F.lit(cfg.conversion_event))
    ).select("device_id", "event_json", payload.order_id("event_json").alias("id"), payload.sphere("event_json").alias("sphere"))
    outcome = (
        F.when(F.col("event_json").isNull(), F.lit("no payload"))
        .when(F.col("id").isNull(), F.lit("no id"))
        .when(F.length("id") <= F.lit(cfg.max_invalid_id_length), F.lit("short id"))
        .otherwise(F.lit("valid"))
    )
    per_device = ev.groupBy(outcome.alias("outcome"), "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("sphere").alias("s")
    )
    return per_device.groupBy("outcome").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum("s").cast("bigint").alias("with_sphere"),
        F.count("device_id").cast("bigint").alias("distinct_devices"),
    )


EVENT_IDENTITY = ["device_id", "event_name", "event_json", "event_datetime", "event_timestamp"]


def duplicate_event_audit(app_events: DataFrame) -> DataFrame:
    """Per event day: rows, distinct rows, distinct events, exact repeats and re-deliveries.

    Payloads are compared by digest, so none of them is shuffled.
    """
    digested = app_events.withColumn("event_json", F.sha2("event_json", 256))
    distinct_rows = digested.groupBy(*digested.columns).agg(F.count(F.lit(1)).alias("n"))
    events = distinct_rows.groupBy(*EVENT_IDENTITY).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("dr"))
    per_day = events.groupBy(day("event_datetime").alias("date")).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("dr").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_events"),
    )
    return per_day.select(
        "date",
        "rows",
        "distinct_rows",
        "distinct_events",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("distinct_events")).alias("redelivered"),
    )


def event_delay_seconds():
    return F.timestamp_diff("SECOND", F.col("event_datetime"), F.col("event_receive_datetime"))


def late_event_arrivals(app_events: DataFrame) -> DataFrame:
    """Per event day: events, late (over an hour), very late (over a week), longest delay."""
    delay = event_delay_seconds()
    return app_events.groupBy(day("event_datetime").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(delay > 3600).cast("bigint").alias("late"),
        F.count_if(delay > 604800).cast("bigint").alias("very_late"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def conversion_name_lookalikes(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Event names resembling the booking event without equal to it."""
    name = F.col("event_name")
    looks = F.lower(name).contains(cfg.conversion_event.lower()) & (name != F.lit(cfg.conversion_event))
    ev = app_events.where(looks).select("event_name", "device_id", payload.order_id("event_json").alias("id"))
    per_device = ev.groupBy("event_name", "device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(payload.is_valid_id("id", cfg.max_invalid_id_length)).alias("v"),
    )
    return per_device.groupBy("event_name").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("device_id").cast("bigint").alias("devices"),
        F.sum("v").cast("bigint").alias("valid_ids"),
    )


def spend_duplicates(ad_spend: DataFrame) -> DataFrame:
    """Spend rows loaded two or more times, with the cost counted twice."""
    return (
        ad_spend.groupBy("date", "source", "campaign", "clicks", "cost")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
        .withColumn("extra_cost", (F.col("cost") * (F.col("copies") - 1)).cast("decimal(38,2)"))
    )


def top_event_devices(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, top: int = 20) -> DataFrame:
    """The ``top`` devices by event rows, with their share of all rows and booking events."""
    total_rows = app_events.select(F.count(F.lit(1))).scalar()
    per_device = (
        app_events.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_name") == F.lit(cfg.conversion_event)).alias("conversion_events"),
        )
    )
    # A top-k report: the limit is the feature, and each task keeps only its own top rows.
    leaders = per_device.orderBy(F.desc("events"), F.asc("device_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("device_id")))
    return leaders.select(
        rank.cast("int").alias("rank"),
        "device_id",
        F.col("events").cast("bigint"),
        (F.col("events").cast("double") / total_rows.cast("double")).alias("share"),
        F.col("conversion_events").cast("bigint"),
    )


def shared_order_ids(booking_rows: DataFrame) -> DataFrame:
    """Order ids named by two or more valid booking rows."""
    per_device = booking_rows.groupBy("id", "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_datetime").alias("f"), F.max("event_datetime").alias("l")
    )
    return (
        per_device.groupBy("id")
        .agg(
            F.sum("n").cast("bigint").alias("events"),
            F.count("device_id").cast("bigint").alias("devices"),
            F.min("f").alias("first_event"),
            F.max("l").alias("last_event"),
        )
        .where(F.col("events") >= 2)
    )


def daily_event_volume(app_events: DataFrame) -> DataFrame:
    """Per day and event name: rows, devices, NULL payloads, NULL timestamps."""
    per_device = app_events.groupBy(day("event_datetime").alias("date"), "event_name", "device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_json").isNull()).alias("nj"),
        F.count_if(F.col("event_timestamp").isNull()).alias("nt"),
    )
    return per_device.groupBy("date", "event_name").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("device_id").cast("bigint").alias("devices"),
        F.sum("nj").cast("bigint").alias("null_payloads"),
        F.sum("nt").cast("bigint").alias("null_timestamps"),
    )


def crm_status_transitions(crm_orders: DataFrame) -> DataFrame:
    """Counts of each status following another within an order, in time order.

    Distinct rows of each order are ordered by date, status, total, sourcetype and basesphere
    (NULLs last); the previous row's status comes from a block scan, so an order with very many
    rows is still spread over tasks.
    """
    # The status is wrapped in a struct so that only an order's first row has no predecessor.
    rows = crm_orders.where(F.col("id").isNotNull()).distinct().withColumn("_s", F.struct("status"))
    with_prev = lag_and_running_sum(
        rows,
        ["id"],
        [F.col(c).asc_nulls_last() for c in ["date", "status", "total", "sourcetype", "basesphere"]],
        lag_of="_s",
        lag_name="_prev",
    )
    pairs = with_prev.where(F.col("_prev").isNotNull()).select(
        "id", F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status")
    )
    per_id = pairs.groupBy("from_status", "to_status", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("bigint").alias("transitions"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )


def daily_distinct_devices(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day: distinct devices, and distinct devices with a valid booking."""
    ev = app_events.select(
        day("event_datetime").alias("date"),
        "device_id",
        ((F.col("event_name") == F.lit(cfg.conversion_event)) & payload.is_valid_id(payload.order_id("event_json"), cfg.max_invalid_id_length)).alias("b"),
    )
    per_device = ev.where(F.col("device_id").isNotNull()).groupBy("date", "device_id").agg(F.max("b").alias("b"))
    days = ev.select("date").distinct()
    counts = per_device.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"),
        F.count_if("b").cast("bigint").alias("booking_devices"),
    )
    return days.join(counts, on="date", how="left").select(
        "date",
        F.coalesce(F.col("devices"), F.lit(0)).cast("bigint").alias("devices"),
        F.coalesce(F.col("booking_devices"), F.lit(0)).cast("bigint").alias("booking_devices"),
    )


def cancellation_rate_by_source(revenue_by_key: DataFrame) -> DataFrame:
    """Closed and cancelled orders and the cancellation share per source and platform.

    ``revenue_by_key`` holds conversion-revenue measures already weighted by fan-out.
    """
    sums = revenue_by_key.groupBy("source", "ad_category").agg(
        F.coalesce(F.sum("closed"), F.lit(0)).cast("bigint").alias("closed"),
        F.coalesce(F.sum("cancel"), F.lit(0)).cast("bigint").alias("cancel"),
        F.coalesce(F.sum("closed_total"), F.lit(0)).cast("decimal(38,2)").alias("closed_total"),
        F.coalesce(F.sum("cancel_total"), F.lit(0)).cast("decimal(38,2)").alias("cancel_total"),
    )
    both = F.col("closed") + F.col("cancel")
    return sums.withColumn(
        "cancel_share", F.when(both == 0, F.lit(None)).otherwise(F.col("cancel").cast("double") / both.cast("double"))
    )


def sphere_mismatch_audit(app_conversions: DataFrame, deduped: DataFrame) -> DataFrame:
    """Category named in app booking payloads against the CRM's category of the same order."""
    per_key = app_conversions.groupBy("id", F.col("sphere").alias("payload_sphere")).agg(F.count(F.lit(1)).alias("c"))
    crm = deduped.select("id", F.col("sphere").alias("crm_sphere"))
    pairs = per_key.join(crm, on="id", how="inner")
    per_id = pairs.groupBy("payload_sphere", "crm_sphere", "id").agg(F.sum("c").alias("n"))
    return per_id.groupBy("payload_sphere", "crm_sphere").agg(
        F.sum("n").cast("bigint").alias("pairs"), F.count(F.lit(1)).cast("bigint").alias("ids")
    )


def booking_restatement(booking_rows: DataFrame) -> DataFrame:
    """Per event day: valid bookings known by the end of the next day against the final count."""
    d = day("event_datetime")
    cutoff = F.date_add(d, 2).cast("timestamp_ntz")
    per_day = booking_rows.groupBy(d.alias("date")).agg(
        F.count_if(F.col("event_receive_datetime") < cutoff).cast("bigint").alias("known_next_day"),
        F.count(F.lit(1)).cast("bigint").alias("final"),
    )
    return per_day.withColumn("restated", F.col("final") - F.col("known_next_day"))


def order_fanout_audit(unified: DataFrame, deduped: DataFrame) -> DataFrame:
    """Order ids whose conversion rows meet several CRM rows."""
    conv = unified.groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    crm = deduped.groupBy("id").agg(F.count(F.lit(1)).alias("k"), F.sum("total").alias("order_total"))
    return (
        conv.join(crm, on="id", how="inner")
        .where(F.col("c") * F.col("k") >= 2)
        .select(
            "id",
            F.col("c").cast("bigint").alias("conversion_rows"),
            F.col("k").cast("bigint").alias("crm_rows"),
            (F.col("c") * F.col("k")).cast("bigint").alias("output_rows"),
            (F.col("order_total") * F.col("c")).cast("decimal(38,2)").alias("reported_total"),
            F.col("order_total").cast("decimal(38,2)").alias("order_total"),
        )
    )


def null_and_range_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, distinct values, smallest and largest value as text.

    Distinct values are counted from a long (column, value-as-text) table grouped twice, so a
    wide table costs one shuffle of distinct values instead of one expansion per column. Values
    longer than a digest are represented by theirs.
    """
    short = F.when(F.length("v") > 64, F.sha2("v", 256)).otherwise(F.col("v")).alias("v")
    out = None
    for tname, df in tables.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
            *[F.min(F.col(c)).cast("string").alias(f"mn_{i}") for i, c in enumerate(cols)],
            *[F.max(F.col(c)).cast("string").alias(f"mx_{i}") for i, c in enumerate(cols)],
        )
        stack = ", ".join(f"'{c}', `nn_{i}`, `mn_{i}`, `mx_{i}`" for i, c in enumerate(cols))
        stats = wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) AS (column_name, nn, min_value, max_value)")
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
        long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, v)").where(F.col("v").isNotNull())
        distinct = long.select("column_name", short).distinct().groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_values")
        )
        one = stats.join(distinct, on="column_name", how="left").select(
            F.lit(tname).alias("table_name"),
            "column_name",
            F.col("_rows").cast("bigint").alias("rows"),
            (F.col("_rows") - F.col("nn")).cast("bigint").alias("nulls"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
            "min_value",
            "max_value",
        )
        out = one if out is None else out.unionByName(one)
    return out


def booking_rows_any_date(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid booking events of any date, with the extracted id."""
    return app_events.where(F.col("event_name") == F.lit(cfg.conversion_event)).select(
        "device_id",
        "event_name",
        "event_datetime",
        "event_timestamp",
        "event_receive_datetime",
        payload.order_id("event_json").alias("id"),
    ).where(payload.is_valid_id("id", cfg.max_invalid_id_length))


def weekly_channel_report(report: DataFrame) -> DataFrame:
    """The daily report rolled up to Monday-started weeks per source label, paid flag and platform.

    Adds cost per booking and the change in bookings against the previous calendar week of the
    same channel (a missing week counts as 0 bookings).
    """
    from ..functions.dates import monday_of_week

    keys = ["source", "ad_no_ad", "ad_category"]
    measures = ["clicks", "ad_clicks", "installs", "bookings", "cost", "closed", "closed_total", "commission"]
    weekly = report.groupBy(monday_of_week("date").alias("week"), *keys).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures]
    )
    prev = weekly.select(
        *[F.col(k).alias(f"p_{k}") for k in keys],
        F.date_add("week", 7).alias("p_week"),
        F.col("bookings").alias("bookings_prev_week"),
    )
    cond = F.col("week") == F.col("p_week")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"p_{k}"))
    joined = weekly.join(prev, cond, "left")
    return joined.select(
        "week",
        *keys,
        *measures,
        F.when(F.col("bookings") == 0, F.lit(None))
        .otherwise(F.col("cost").cast("double") / F.col("bookings").cast("double"))
        .alias("cost_per_booking"),
        F.coalesce(F.col("bookings_prev_week"), F.lit(0)).cast("bigint").alias("bookings_prev_week"),
        (F.col("bookings") - F.coalesce(F.col("bookings_prev_week"), F.lit(0))).cast("bigint").alias("bookings_change"),
    )


def spend_without_traffic(spend: DataFrame, *fact_keys: DataFrame) -> DataFrame:
    """Daily spend whose (day, source, platform) meets no traffic, install, booking or revenue.

    Such spend lands on report rows of its own; it usually means an ad cabinet's source code or
    campaign platform never matches a tracker or UTM rule.
    """
    k3 = ["date", "source", "ad_category"]
    keys = None
    for df in fact_keys:
        part = df.select(*k3).where(F.col("date").isNotNull() & F.col("source").isNotNull() & F.col("ad_category").isNotNull())
        keys = part if keys is None else keys.unionByName(part)
    return spend.join(keys.distinct(), on=k3, how="left_anti").select(*k3, "ad_clicks", "cost")

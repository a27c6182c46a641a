"""Runnable audit jobs: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution, audits, conversions, orders
from ..operators.report import ReportFacts
from ..sources.tables import FunnelTables
from .funnel import _unified
from .settings import job_config


def _facts(spark: SparkSession, data_dir: str, report_window: bool = False) -> ReportFacts:
    return ReportFacts(FunnelTables(spark, data_dir), job_config(spark), report_window=report_window)


def _attributed_valid_bookings(f: ReportFacts) -> DataFrame:
    conv = attribution.valid_conversions(attribution.conversion_events(f.tables.app_events, f.cfg), f.cfg)
    return attribution.attribute_events(conv, f.first_installs(), f.cfg)


def classifier_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker names whose install source and click source differ."""
    t = FunnelTables(spark, data_dir)
    return audits.classifier_disagreements(t.installs, t.tracker_clicks, job_config(spark))


def unclassified_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker names no source rule recognises, with install and click volume."""
    t = FunnelTables(spark, data_dir)
    return audits.unclassified_trackers(t.installs, t.tracker_clicks, job_config(spark))


def source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source code the report can show, with its label and paid flag."""
    t = FunnelTables(spark, data_dir)
    return audits.source_labels(t.installs, t.tracker_clicks, t.web_sessions, t.ad_spend, job_config(spark))


def attribution_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily valid bookings per attribution status."""
    return audits.attribution_status_summary(_attributed_valid_bookings(_facts(spark, data_dir)))


def reinstall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, reinstalling devices and installs per first-install source."""
    return audits.reinstall_summary(FunnelTables(spark, data_dir).installs, job_config(spark))


def first_vs_last_install_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against last install source of reinstalling devices."""
    return audits.first_vs_last_install_source(FunnelTables(spark, data_dir).installs, job_config(spark))


def booking_lags(f: ReportFacts) -> DataFrame:
    conv = attribution.valid_conversions(attribution.conversion_events(f.tables.app_events, f.cfg), f.cfg)
    return audits.booking_lags(attribution.attribute_events_with_install(conv, f.first_installs(), f.cfg))


def install_to_booking_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, p90 and maximum seconds from first install to booking per source."""
    return audits.install_to_booking_lag(booking_lags(_facts(spark, data_dir)))


def crm_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM order-day-status combinations held by several rows."""
    return audits.crm_conflicts(FunnelTables(spark, data_dir).crm_orders)


def untracked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM orders no tracked conversion names."""
    t, cfg = FunnelTables(spark, data_dir), job_config(spark)
    return audits.untracked_orders(t.crm_orders, audits.tracked_order_ids(t.app_events, t.web_sessions, cfg), cfg)


def conversions_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversions whose order id the CRM does not know."""
    f = _facts(spark, data_dir)
    return audits.conversions_without_order(_unified(f), f.tables.crm_orders, f.cfg)


def commission_by_sphere_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, values and commission per venue category."""
    return audits.commission_by_sphere_month(_facts(spark, data_dir).dedupe_orders())


def rounding_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals against daily-fact totals per funnel measure."""
    f = _facts(spark, data_dir)
    report = _facts(spark, data_dir, report_window=True).funnel_report()
    return audits.rounding_drift_audit(
        f.daily_traffic(), f.daily_installs(), f.attributed_bookings(), f.web_conversions(), f.daily_ad_spend(), report, f.cfg
    )


def channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and cost ratios per source label, paid flag and platform."""
    return audits.channel_efficiency(_facts(spark, data_dir, report_window=True).funnel_report())


def payload_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of pulling the order id from booking payloads."""
    return audits.payload_parse_audit(FunnelTables(spark, data_dir).app_events, job_config(spark))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and re-deliveries per event day."""
    return audits.duplicate_event_audit(FunnelTables(spark, data_dir).app_events)


def late_event_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, late and very late arrivals per event day."""
    return audits.late_event_arrivals(FunnelTables(spark, data_dir).app_events)


def conversion_name_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names resembling the booking event."""
    return audits.conversion_name_lookalikes(FunnelTables(spark, data_dir).app_events, job_config(spark))


def spend_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rows loaded more than once."""
    return audits.spend_duplicates(FunnelTables(spark, data_dir).ad_spend)


def top_event_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty devices with the most event rows."""
    return audits.top_event_devices(FunnelTables(spark, data_dir).app_events, job_config(spark))


def shared_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids named by several valid booking rows."""
    t, cfg = FunnelTables(spark, data_dir), job_config(spark)
    rows = attribution.valid_conversions(attribution.conversion_events(t.app_events, cfg), cfg)
    return audits.shared_order_ids(rows)


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, devices, NULL payloads and timestamps per day and event name."""
    return audits.daily_event_volume(FunnelTables(spark, data_dir).app_events)


def crm_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-to-status transitions within CRM orders."""
    return audits.crm_status_transitions(FunnelTables(spark, data_dir).crm_orders)


def null_and_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values and value range of every column of the seven feeds."""
    t = FunnelTables(spark, data_dir)
    names = ["app_events", "installs", "tracker_clicks", "web_sessions", "ad_spend", "crm_orders", "spheres"]
    return audits.null_and_range_profile({n: t.table(n) for n in names})


def daily_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct devices per day, all and with a valid booking."""
    return audits.daily_distinct_devices(FunnelTables(spark, data_dir).app_events, job_config(spark))


def cancellation_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and cancelled orders and cancellation share per source and platform."""
    f = _facts(spark, data_dir)
    crm = f.dedupe_orders().select("id", *orders.MEASURES)
    keys = f.conversion_keys()
    c = F.col("c")
    weighted = keys.join(crm, on="id", how="left").select(
        "source",
        "ad_category",
        *[(F.col(m) * c).alias(m) for m in ["closed", "cancel", "closed_total", "cancel_total"]],
    )
    return audits.cancellation_rate_by_source(weighted)


def sphere_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload category against CRM category for the same order."""
    f = _facts(spark, data_dir)
    app = conversions.app_conversion_rows(_attributed_valid_bookings(f), f.cfg)
    return audits.sphere_mismatch_audit(app, f.dedupe_orders())


def booking_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bookings known by the end of the next day against the final count."""
    t = FunnelTables(spark, data_dir)
    return audits.booking_restatement(audits.booking_rows_any_date(t.app_events, job_config(spark)))


def order_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids whose conversions meet several CRM rows."""
    f = _facts(spark, data_dir)
    return audits.order_fanout_audit(_unified(f), f.dedupe_orders())


def weekly_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly funnel per source label, paid flag and platform, with week-over-week bookings."""
    return audits.weekly_channel_report(_facts(spark, data_dir, report_window=True).funnel_report())


def spend_without_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-window spend that no traffic, install, booking or revenue row shares a key with."""
    f = _facts(spark, data_dir, report_window=True)
    return audits.spend_without_traffic(
        f.daily_ad_spend().where(F.col("date").between(F.lit(f.cfg.report_start), F.date_sub(F.lit(f.cfg.resolved_as_of()), 1))),
        f.daily_traffic(),
        f.installs_and_bookings(),
        f.weighted_revenue(),
    )

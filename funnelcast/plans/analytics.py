"""Runnable analytics jobs: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, installs, orders
from ..operators.report import ReportFacts
from ..sources.tables import FunnelTables
from .audits import booking_lags
from .settings import job_config


def _facts(spark: SparkSession, data_dir: str, report_window: bool = False) -> ReportFacts:
    return ReportFacts(FunnelTables(spark, data_dir), job_config(spark), report_window=report_window)


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions (30-minute gap), devices, events and booking sessions per day."""
    return analytics.app_sessions(FunnelTables(spark, data_dir).app_events, job_config(spark))


def app_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days reaching venue screen, booking start and a completed booking."""
    return analytics.app_step_funnel(FunnelTables(spark, data_dir).app_events, job_config(spark))


def install_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly install cohorts and their active devices in later weeks."""
    t = FunnelTables(spark, data_dir)
    return analytics.install_cohort_retention(installs.first_install_table(t.installs, job_config(spark)), t.app_events)


def shared_order_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of devices linked by booking the same order id."""
    t = FunnelTables(spark, data_dir)
    return analytics.shared_order_device_components(analytics.booking_links(t.app_events, job_config(spark)))


def approx_daily_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per day."""
    return analytics.approx_daily_distinct_devices(FunnelTables(spark, data_dir).app_events)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of closed order value per venue category."""
    t, cfg = FunnelTables(spark, data_dir), job_config(spark)
    return analytics.approx_order_value_quantiles(orders.priced_crm_rows(t.crm_orders, t.spheres, cfg), cfg)


def approx_booking_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 of install-to-booking lag per source."""
    return analytics.approx_booking_lag_quantiles(booking_lags(_facts(spark, data_dir)))


def approx_top_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the tracker names drawing over 5% of clicks."""
    return analytics.approx_top_trackers(FunnelTables(spark, data_dir).tracker_clicks)


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, least-squares line of daily bookings on daily cost."""
    return analytics.spend_response_model(_facts(spark, data_dir, report_window=True).funnel_report())


def booking_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily booking forecast per source label and platform for the two weeks after the report,
    from the report's weekday baselines, its spend response and the spend booked for those days."""
    from pyspark.sql import functions as F

    from ..functions import rules
    from ..operators.traffic import daily_ad_spend

    f = _facts(spark, data_dir, report_window=True)
    spend = FunnelTables(spark, data_dir).ad_spend.where(F.col("date") >= F.lit(f.cfg.resolved_as_of()))
    # Spend on or after as_of is the plan; it is labelled like the report's sources.
    planned = daily_ad_spend(spend, replace(f.cfg, as_of=dt.date.max)).select(
        "date", rules.source_label("source", f.cfg).alias("source"), "ad_category", "cost"
    )
    return analytics.booking_forecast(f.funnel_report(), planned)


def first_vs_last_touch_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid app bookings per day by first-install source against last-install-before source."""
    from ..operators import attribution

    f = _facts(spark, data_dir)
    conv = attribution.conversion_events(f.tables.app_events, f.cfg)
    return attribution.first_vs_last_touch(conv, f.tables.installs, f.first_installs(), f.cfg)

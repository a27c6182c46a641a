"""Runnable streaming jobs: each streams the feeds of a data folder to completion (an
``availableNow`` trigger) into the job's state folder and returns the resulting table. A later run, also
of another application, goes on where the last one ended and reads only new files.

Feeds that are folders grow by new files, which never change. A feed that is one file is replaced as a whole;
each version of it is read from its start into a state of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import FunnelConfig
from ..operators.installs import first_installs
from ..sources.store import is_file, list_data_files
from ..sources.tables import FunnelTables, table_path
from ..streaming import bookings, jobs
from .settings import job_config, state_dir


def _state(spark: SparkSession, job: str, data_dir: str, feeds: list[str], cfg: FunnelConfig | None = None) -> str:
    paths = [table_path(data_dir, feed) for feed in feeds]
    versions = [list_data_files(spark, path) for path in paths if is_file(spark, path)]
    return state_dir(spark, job, data_dir, cfg, versions=repr(versions) if versions else "")


def streaming_daily_app_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks per source and platform kept by a stateful stream."""
    cfg = job_config(spark)
    return jobs.run_daily_app_clicks(spark, data_dir, _state(spark, "streaming_daily_app_clicks", data_dir, ["tracker_clicks"], cfg), cfg)


def streaming_app_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking counts per event time, day, category and device from partial counts."""
    cfg = job_config(spark)
    return jobs.run_app_bookings(spark, data_dir, _state(spark, "streaming_app_bookings", data_dir, ["app_events"], cfg), cfg)


def streaming_event_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events attributed to their device's first install by a stream-static join."""
    cfg = job_config(spark)
    fi = first_installs(FunnelTables(spark, data_dir).installs, cfg)
    return jobs.run_event_attribution(spark, data_dir, fi, _state(spark, "streaming_event_attribution", data_dir, ["app_events"], cfg), cfg)


def streaming_crm_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per CRM order kept by merging each micro-batch."""
    return jobs.run_crm_order_state(spark, data_dir, _state(spark, "streaming_crm_order_state", data_dir, ["crm_orders"]))


def streaming_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, late and very late arrivals per event day kept by a stateful stream."""
    return jobs.run_late_arrivals(spark, data_dir, _state(spark, "streaming_late_arrivals", data_dir, ["app_events"]))


def streaming_booking_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """App bookings matched with their CRM orders from two streams; those without one are still unconfirmed."""
    cfg = job_config(spark)
    out = _state(spark, "streaming_booking_confirmation", data_dir, ["app_events", "crm_orders"], cfg)
    return bookings.run_booking_confirmation(spark, data_dir, out, cfg)


def streaming_abandoned_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that guests began and did not finish within a day."""
    cfg = job_config(spark)
    return bookings.run_abandoned_bookings(spark, data_dir, _state(spark, "streaming_abandoned_bookings", data_dir, ["app_events"], cfg), cfg)

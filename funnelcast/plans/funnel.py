"""Runnable jobs of the funnel report and its steps: each takes a session and a data folder.

Every job reads the feeds of ``data_dir`` with their declared schemas and returns a lazy
DataFrame; parameters come from the session (see ``settings``). The report, the priced conversions and the
aligned bookings are also written, as a new version of their table that replaces the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution, blend, conversions, installs, orders, traffic
from ..operators.joins import hot_key_rows, hot_keys
from ..operators.report import ReportFacts
from ..sources.store import VersionedTable
from ..sources.tables import FunnelTables
from .settings import job_config, state_dir


def _facts(spark: SparkSession, data_dir: str, report_window: bool = False) -> ReportFacts:
    return ReportFacts(FunnelTables(spark, data_dir), job_config(spark), report_window=report_window)


def _tables(spark: SparkSession, data_dir: str) -> FunnelTables:
    return FunnelTables(spark, data_dir)


# -- the report -------------------------------------------------------------------------------


def _written(spark: SparkSession, data_dir: str, job: str, rows: DataFrame) -> DataFrame:
    """``rows`` as the new version of the job's table, read back; readers see it in place of the last one."""
    table = VersionedTable(spark, state_dir(spark, job, data_dir))
    return table.read(table.write(rows))


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily funnel per day, source label, paid flag, platform and category, before ``as_of``."""
    return _written(spark, data_dir, "funnel_report", _facts(spark, data_dir, report_window=True).funnel_report())


def funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated facts summed per report dimensions, sources still as codes, all days."""
    return _facts(spark, data_dir).funnel_rollup()


def label_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup with source codes replaced by display labels, all days."""
    return _facts(spark, data_dir).label_sources()


# -- row-level blend and allocation ----------------------------------------------------------


def named_order_ids(facts: ReportFacts) -> DataFrame:
    """The order id of every booking event and web session that names one, before any attribution."""
    t, cfg = facts.tables, facts.cfg
    booked = attribution.valid_conversions(attribution.conversion_events(t.app_events, cfg), cfg)
    return booked.select("id").unionByName(t.web_sessions.where(F.col("id").isNotNull()).select("id"))


def _conversion_revenue(facts: ReportFacts) -> DataFrame:
    ids = named_order_ids(facts)
    return orders.conversion_revenue(_unified(facts), facts.dedupe_orders(), hot_keys(ids, "id", hot_key_rows(ids)))


def _unified(facts: ReportFacts) -> DataFrame:
    t, cfg = facts.tables, facts.cfg
    conv = attribution.valid_conversions(attribution.conversion_events(t.app_events, cfg), cfg)
    attributed = attribution.attribute_events(conv, facts.first_installs(), cfg)
    return conversions.unify_conversions(attributed, facts.web_conversions(), cfg)


def _row_blend(f: ReportFacts) -> DataFrame:
    return blend.blend_facts(
        _conversion_revenue(f), f.installs_and_bookings(), f.daily_traffic(), f.daily_ad_spend(), f.weighted_revenue()
    )


def _row_facts(spark: SparkSession, data_dir: str) -> ReportFacts:
    # The daily facts feed both the row-level and the weighted blend: materialised once.
    return ReportFacts(FunnelTables(spark, data_dir), job_config(spark), materialize_daily=True)


def blend_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows, installs and bookings, traffic and spend aligned row by row."""
    return _row_blend(_row_facts(spark, data_dir))


def allocate_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blended rows with every repeated measure divided among its copies."""
    f = _row_facts(spark, data_dir)
    return blend.allocate_fanout(_row_blend(f), f.weighted_blend())


# -- path B: conversions and revenue -----------------------------------------------------------


def conversion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each unified conversion with the CRM measures of its order id (fan-out kept)."""
    return _written(spark, data_dir, "conversion_revenue", _conversion_revenue(_facts(spark, data_dir)))


def unify_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, attributable app conversions stacked with web conversions."""
    return _unified(_facts(spark, data_dir))


def web_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web session rows with an order id, counted per id, device, tag and day."""
    return _facts(spark, data_dir).web_conversions()


def order_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM rows grouped per order, day, status and attributes with category and commission."""
    return _facts(spark, data_dir).order_economics()


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CRM row per order, day and status."""
    return _facts(spark, data_dir).dedupe_orders()


# -- path A: installs and bookings -------------------------------------------------------------


def extract_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events from the report start with order id and category pulled from the payload."""
    return attribution.extract_event_fields(_tables(spark, data_dir).app_events, job_config(spark))


def attribute_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event from the report start with its first-install source and status."""
    f = _facts(spark, data_dir)
    fields = attribution.extract_event_fields(f.tables.app_events, f.cfg)
    return attribution.attribute_events(fields, f.first_installs(), f.cfg)


def app_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking events per event time, day, category and device."""
    return attribution.app_bookings(_tables(spark, data_dir).app_events, job_config(spark))


def attributed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per day, first-install source, platform and category."""
    return _facts(spark, data_dir).attributed_bookings().select("date", "source", "ad_category", "sphere", "bookings")


def installs_and_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attributed bookings aligned with same-day installs of the same source and platform."""
    return _written(spark, data_dir, "installs_and_bookings", _facts(spark, data_dir).installs_and_bookings())


def install_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed installs numbered per device in install order."""
    return installs.install_sequence(_tables(spark, data_dir).installs, job_config(spark))


def daily_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs per day, source and platform from the report start."""
    return _facts(spark, data_dir).daily_installs()


# -- traffic and spend ------------------------------------------------------------------------


def daily_app_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker clicks per day, source and platform from the report start."""
    return traffic.daily_app_clicks(_tables(spark, data_dir).tracker_clicks, job_config(spark))


def daily_web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web visits per day and visit source from the report start."""
    return traffic.daily_web_visits(_tables(spark, data_dir).web_sessions, job_config(spark))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web visits and app clicks in one daily table."""
    return _facts(spark, data_dir).daily_traffic()


def daily_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks and cost per day, source and platform up to ``as_of`` inclusive."""
    return _facts(spark, data_dir).daily_ad_spend()


def traffic_and_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic beside daily spend, one-sided days kept."""
    f = _facts(spark, data_dir)
    return traffic.traffic_and_spend(f.daily_traffic(), f.daily_ad_spend())


# -- rule maps ----------------------------------------------------------------------------------


def install_source_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install tracker names with the source and platform the install rules give them."""
    return traffic.install_source_map(_tables(spark, data_dir).installs, job_config(spark))


def click_source_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click tracker names with the source and platform the click rules give them."""
    return traffic.click_source_map(_tables(spark, data_dir).tracker_clicks, job_config(spark))


def web_conversion_source_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTM and traffic pairs with the web conversion source."""
    return traffic.web_conversion_source_map(_tables(spark, data_dir).web_sessions, job_config(spark))


def web_visit_source_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTM and traffic pairs with the web visit source."""
    return traffic.web_visit_source_map(_tables(spark, data_dir).web_sessions, job_config(spark))


def campaign_platform_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign names with the platform their spend is booked to."""
    return traffic.campaign_platform_map(_tables(spark, data_dir).ad_spend, job_config(spark))


def first_install_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device with its first install (a full recompute of the upserted table)."""
    return installs.first_install_table(_tables(spark, data_dir).installs, job_config(spark))


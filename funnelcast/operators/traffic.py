"""Daily traffic and spend facts: app tracker clicks, web visits and ad spend.

Each fact is first reduced on the raw tracker name, UTM pair or campaign and the day, and only
then classified: the rule chain runs once per distinct name and day instead of once per row, and
the map-side partial aggregation keeps hot names from piling onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import rules
from ..functions.dates import day, ts_on_or_after

K3 = ["date", "source", "ad_category"]


def daily_app_clicks(tracker_clicks: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracker clicks per day, click source and platform from the report start."""
    per_name = (
        tracker_clicks.where(ts_on_or_after("click_datetime", cfg.report_start))
        .groupBy(day("click_datetime").alias("date"), "tracker_name")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return (
        per_name.select(
            "date",
            rules.click_source("tracker_name", cfg).alias("source"),
            rules.tracker_platform("tracker_name", cfg).alias("ad_category"),
            "clicks",
        )
        .groupBy(*K3)
        .agg(F.sum("clicks").cast("bigint").alias("clicks"))
    )


def daily_web_visits(web_sessions: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Web visits per day and visit source from the report start, platform ``web``."""
    per_tag = (
        web_sessions.where(F.col("date") >= F.lit(cfg.report_start))
        .groupBy("date", "utm_source", "traffic_source")
        .agg(F.sum("visits").alias("visits"))
    )
    return (
        per_tag.select(
            "date",
            rules.web_visit_source("utm_source", "traffic_source", cfg).alias("source"),
            F.lit(cfg.platform_web).alias("ad_category"),
            "visits",
        )
        .groupBy(*K3)
        .agg(F.sum("visits").cast("bigint").alias("clicks"))
    )


def daily_traffic(web_visits: DataFrame, app_clicks: DataFrame) -> DataFrame:
    """Web visits and app clicks in one table; their platforms differ, so K3 stays unique."""
    return web_visits.select(*K3, "clicks").unionByName(app_clicks.select(*K3, "clicks"))


def daily_ad_spend(ad_spend: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ad clicks and cost per day, spend source and campaign platform, up to ``as_of`` inclusive."""
    return (
        ad_spend.where(F.col("date") <= F.lit(cfg.resolved_as_of()))
        .groupBy(
            "date",
            "source",
            rules.campaign_platform("campaign", cfg).alias("ad_category"),
        )
        .agg(
            F.sum("clicks").cast("bigint").alias("ad_clicks"),
            F.sum("cost").cast("decimal(38,2)").alias("cost"),
        )
    )


def traffic_and_spend(traffic: DataFrame, spend: DataFrame) -> DataFrame:
    """Daily traffic beside daily spend on the same K3, keeping one-sided days."""
    return traffic.join(spend, on=K3, how="full").select(*K3, "clicks", "ad_clicks", "cost")


def click_source_map(tracker_clicks: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct click tracker name with its source, platform and row count."""
    return (
        tracker_clicks.groupBy("tracker_name")
        .agg(F.count(F.lit(1)).alias("click_rows"))
        .select(
            "tracker_name",
            rules.click_source("tracker_name", cfg).alias("source"),
            rules.tracker_platform("tracker_name", cfg).alias("ad_category"),
            "click_rows",
        )
    )


def install_source_map(installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct install tracker name with its source, platform and row count."""
    return (
        installs.groupBy("tracker_name")
        .agg(F.count(F.lit(1)).alias("install_rows"))
        .select(
            "tracker_name",
            rules.install_source("tracker_name", cfg).alias("source"),
            rules.tracker_platform("tracker_name", cfg).alias("ad_category"),
            "install_rows",
        )
    )


def web_conversion_source_map(web_sessions: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct (UTM tag, traffic type) with the web conversion source it gets."""
    return (
        web_sessions.groupBy("utm_source", "traffic_source")
        .agg(F.count(F.lit(1)).alias("session_rows"))
        .select(
            "utm_source",
            "traffic_source",
            rules.web_conversion_source("utm_source", "traffic_source", cfg).alias("source"),
            "session_rows",
        )
    )


def web_visit_source_map(web_sessions: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct (UTM tag, traffic type) with the web visit source it gets."""
    return (
        web_sessions.groupBy("utm_source", "traffic_source")
        .agg(F.count(F.lit(1)).alias("session_rows"))
        .select(
            "utm_source",
            "traffic_source",
            rules.web_visit_source("utm_source", "traffic_source", cfg).alias("source"),
            "session_rows",
        )
    )


def campaign_platform_map(ad_spend: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct campaign with the platform its spend is booked to."""
    return (
        ad_spend.groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("spend_rows"))
        .select(
            "campaign",
            rules.campaign_platform("campaign", cfg).alias("ad_category"),
            "spend_rows",
        )
    )

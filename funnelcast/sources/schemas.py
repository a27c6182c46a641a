"""Declared schemas of the raw feeds and the columns each feed cannot do without."""

from __future__ import annotations

from pyspark.sql import types as T

APP_EVENTS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_json", T.StringType()),
        T.StructField("event_datetime", T.TimestampNTZType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_receive_datetime", T.TimestampNTZType()),
        T.StructField("event_receive_timestamp", T.LongType()),
        T.StructField("os_name", T.StringType()),
        T.StructField("app_version_name", T.StringType()),
    ]
)

INSTALLS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("install_timestamp", T.LongType()),
        T.StructField("install_datetime", T.TimestampNTZType()),
        T.StructField("tracker_name", T.StringType()),
        T.StructField("is_reinstallation", T.BooleanType()),
        T.StructField("os_name", T.StringType()),
    ]
)

TRACKER_CLICKS = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("click_datetime", T.TimestampNTZType()),
        T.StructField("click_timestamp", T.LongType()),
        T.StructField("tracker_name", T.StringType()),
        T.StructField("click_url_parameters", T.StringType()),
        T.StructField("click_user_agent", T.StringType()),
    ]
)

WEB_SESSIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("id", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("visits", T.LongType()),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("cost", T.DecimalType(18, 2)),
    ]
)

CRM_ORDERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("sourcetype", T.StringType()),
        T.StructField("basesphere", T.StringType()),
        T.StructField("total", T.DecimalType(18, 2)),
    ]
)

WEB_HITS = T.StructType(
    [
        T.StructField("hit_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("hit_datetime", T.TimestampNTZType()),
        T.StructField("page", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
    ]
)

SPHERES = T.StructType(
    [
        T.StructField("sphere_uuid", T.StringType()),
        T.StructField("sphere_name", T.StringType()),
        T.StructField("commission_rate", T.DecimalType(5, 3)),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "app_events": APP_EVENTS,
    "installs": INSTALLS,
    "tracker_clicks": TRACKER_CLICKS,
    "web_sessions": WEB_SESSIONS,
    "ad_spend": AD_SPEND,
    "crm_orders": CRM_ORDERS,
    "spheres": SPHERES,
    "web_hits": WEB_HITS,
}

# Columns without which a row is unusable; a NULL in any of them sets the row aside at load.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "app_events": ("device_id", "event_datetime"),
    "installs": ("device_id", "install_datetime"),
    "tracker_clicks": ("click_id",),
    "web_sessions": ("date",),
    "ad_spend": ("date",),
    "crm_orders": ("id", "date", "status"),
    "spheres": ("sphere_uuid", "commission_rate"),
}

# The feeds of the funnel report.
TABLE_NAMES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)

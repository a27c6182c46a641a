"""A SparkSession configured the way the funnel jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: wall-clock times without zone conversion, adaptive execution with
# skew splitting for the event-to-device and conversion-to-order joins, and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "funnelcast", **conf: str) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

"""The daily funnel report and the steps that assemble it.

``ReportFacts`` builds every intermediate fact of the report from the raw feeds once, so that
queries over single steps and the full report share the same definitions. The report itself uses
the weighted blend (see ``blend``): revenue is reduced to daily aggregates before any full join,
so the only joins over event-sized data are the device and order-id lookups.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import rules
from ..functions.dates import day, ts_before
from ..sources.tables import FunnelTables
from . import attribution, blend, conversions, installs, orders, traffic
from .joins import lookup_join

REPORT_MEASURES = [
    "clicks",
    "ad_clicks",
    "installs",
    "bookings",
    "cost",
    "cancel",
    "closed",
    "closed_total",
    "cancel_total",
    "total",
    "commission",
]
ROLLUP_COLUMNS = [
    "date",
    "source",
    "ad_no_ad",
    "ad_category",
    "spheres",
    "clicks",
    "ad_clicks",
    "installs",
    "bookings",
    "cost",
    "closed",
    "cancel",
    "closed_total",
    "cancel_total",
    "total",
    "commission",
]


def _sum0(c: str):
    return F.sum(F.coalesce(F.col(c), F.lit(0)))


def funnel_rollup(allocated: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sum allocated rows per day, source, paid flag, platform and category.

    Accepts both the row-level allocation and the weighted one: either way every row carries
    the total share it contributes. Unknown dimensions get their display names; the funnel
    measures are rounded half away from zero, money is not.
    """
    src = F.col("source")
    return allocated.groupBy(
        "date",
        F.coalesce(src, F.lit(cfg.unknown_dimension)).alias("source"),
        rules.paid_flag(src, cfg).alias("ad_no_ad"),
        F.coalesce(F.col("ad_category"), F.lit(cfg.unknown_dimension)).alias("ad_category"),
        F.coalesce(F.col("spheres"), F.lit(cfg.unknown_sphere)).alias("spheres"),
    ).agg(
        F.round(_sum0("clicks"), 0).cast("decimal(38,0)").alias("clicks"),
        F.round(_sum0("ad_clicks"), 0).cast("decimal(38,0)").alias("ad_clicks"),
        F.round(_sum0("installs"), 0).cast("decimal(38,0)").alias("installs"),
        F.round(_sum0("ym_bookings") + _sum0("am_bookings"), 0).cast("decimal(38,0)").alias("bookings"),
        F.round(_sum0("cost"), 0).cast("decimal(38,0)").alias("cost"),
        _sum0("closed").cast("bigint").alias("closed"),
        _sum0("cancel").cast("bigint").alias("cancel"),
        _sum0("closed_total").cast("decimal(38,2)").alias("closed_total"),
        _sum0("cancel_total").cast("decimal(38,2)").alias("cancel_total"),
        _sum0("total").cast("decimal(38,2)").alias("total"),
        _sum0("commission").cast("decimal(38,5)").alias("commission"),
    )


def label_sources(rollup: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace source codes by display labels; rows are not merged."""
    return rollup.withColumn("source", rules.source_label("source", cfg)).select(*ROLLUP_COLUMNS)


def finish_report(labelled: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days before ``as_of``; every measure rounded half away from zero to a bigint."""
    return labelled.where(F.col("date") < F.lit(cfg.resolved_as_of())).select(
        "date",
        "source",
        "ad_no_ad",
        "ad_category",
        "spheres",
        *[F.round(F.col(m), 0).cast("bigint").alias(m) for m in REPORT_MEASURES],
    )


def shared(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that several branches read, so its inputs are scanned once.

    Uses the session's reliable checkpoint folder; without one the branches recompute it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


@dataclass
class ReportFacts:
    """Intermediate facts of the report over one set of feeds.

    With ``report_window`` set, every dated input is cut at ``as_of`` first, which is exact for
    the report: each fact's report day is its own day, and allocation never crosses days.
    """

    tables: FunnelTables
    cfg: FunnelConfig = DEFAULT_CONFIG
    report_window: bool = False
    # Materialise the daily fact tables once (for jobs that read them from several branches).
    materialize_daily: bool = False
    _memo: dict = field(default_factory=dict, repr=False)

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _daily(self, key, build):
        return self._once(key, lambda: shared(build()) if self.materialize_daily else build())

    # -- feeds, cut to the report window when asked -------------------------------------------
    def _events(self) -> DataFrame:
        ev = self.tables.app_events
        return ev.where(ts_before("event_datetime", self.cfg.resolved_as_of())) if self.report_window else ev

    def _dated(self, df: DataFrame, col: str, is_ts: bool) -> DataFrame:
        if not self.report_window:
            return df
        as_of = self.cfg.resolved_as_of()
        return df.where(ts_before(col, as_of) if is_ts else F.col(col) < F.lit(as_of))

    # -- installs ----------------------------------------------------------------------------
    def first_installs(self) -> DataFrame:
        return self._once("fi", lambda: installs.first_installs(self.tables.installs, self.cfg))

    def daily_installs(self) -> DataFrame:
        return self._once(
            "di",
            lambda: installs.daily_installs(self._dated(self.tables.installs, "install_datetime", True), self.cfg),
        )

    # -- app bookings and conversions ---------------------------------------------------------
    def conversion_groups(self) -> DataFrame:
        """Booking events reduced per device, day, category, valid id and timestamp presence.

        Both booking paths of the report start from this one reduction: bookings need the count
        of valid ids per device-day-category, revenue needs the valid ids themselves.
        """

        def build():
            conv = attribution.conversion_events(self._events(), self.cfg)
            valid = attribution.valid_id(self.cfg)
            return conv.groupBy(
                "device_id",
                day("event_datetime").alias("date"),
                "sphere",
                F.when(valid, F.col("id")).alias("id"),
                F.col("event_timestamp").isNull().alias("ts_missing"),
            ).agg(F.count(F.lit(1)).alias("c"))

        return self._once("cg", build)

    def attributed_groups(self) -> DataFrame:
        def build():
            dev = self.first_installs().select(
                "device_id",
                "source",
                "ad_category",
                F.col("install_timestamp").isNull().alias("install_ts_missing"),
                F.lit(True).alias("has_install"),
            )
            return shared(lookup_join(self.conversion_groups(), dev, "device_id", how="left"))

        return self._once("ag", build)

    def attributed_bookings(self) -> DataFrame:
        return self._once(
            "ab",
            lambda: self.attributed_groups()
            .groupBy("date", "source", "ad_category", "sphere")
            .agg(F.sum(F.when(F.col("id").isNotNull(), F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("bookings")),
        )

    def installs_and_bookings(self) -> DataFrame:
        return self._daily(
            "ib", lambda: attribution.installs_and_bookings(self.attributed_bookings(), self.daily_installs())
        )

    def web_conversions(self) -> DataFrame:
        return self._once(
            "wc",
            lambda: conversions.web_conversions(self._dated(self.tables.web_sessions, "date", False), self.cfg),
        )

    def conversion_keys(self) -> DataFrame:
        """Unified conversions summed per (id, date, source, ad_category, sphere).

        ``c`` counts the unified rows, ``yb`` sums their web bookings (NULL for app rows).
        """

        def build():
            g = self.attributed_groups()
            usable = F.col("has_install").isNull() | ~(F.col("ts_missing") | F.col("install_ts_missing"))
            app = g.where(F.col("id").isNotNull() & usable).select(
                "id", "date", "source", "ad_category", "sphere", "c", F.lit(None).cast("bigint").alias("yb")
            )
            web = self.web_conversions().select(
                "id",
                "date",
                "source",
                "ad_category",
                F.lit(None).cast("string").alias("sphere"),
                F.lit(1).cast("bigint").alias("c"),
                F.col("bookings").alias("yb"),
            )
            return (
                app.unionByName(web)
                .groupBy("id", "date", "source", "ad_category", "sphere")
                .agg(F.sum("c").alias("c"), F.sum("yb").alias("yb"))
            )

        return self._once("ck", build)

    # -- CRM ---------------------------------------------------------------------------------
    def order_economics(self) -> DataFrame:
        return self._once(
            "oe", lambda: orders.order_economics(self.tables.crm_orders, self.tables.spheres, self.cfg)
        )

    def dedupe_orders(self) -> DataFrame:
        return self._once("do", lambda: orders.dedupe_orders(self.order_economics()))

    # -- traffic and spend ---------------------------------------------------------------------
    def daily_traffic(self) -> DataFrame:
        def build():
            visits = traffic.daily_web_visits(self._dated(self.tables.web_sessions, "date", False), self.cfg)
            clicks = traffic.daily_app_clicks(
                self._dated(self.tables.tracker_clicks, "click_datetime", True), self.cfg
            )
            return traffic.daily_traffic(visits, clicks)

        return self._daily("dt", build)

    def daily_ad_spend(self) -> DataFrame:
        return self._daily(
            "ds",
            lambda: traffic.daily_ad_spend(self._dated(self.tables.ad_spend, "date", False), self.cfg),
        )

    # -- report --------------------------------------------------------------------------------
    def weighted_revenue(self) -> DataFrame:
        return self._once("wr", lambda: blend.weighted_revenue(self.conversion_keys(), self.dedupe_orders()))

    def weighted_blend(self) -> DataFrame:
        return self._once(
            "wb",
            lambda: blend.weighted_blend(
                self.weighted_revenue(), self.installs_and_bookings(), self.daily_traffic(), self.daily_ad_spend()
            ),
        )

    def allocation(self) -> DataFrame:
        return self._once("al", lambda: blend.weighted_allocation(self.weighted_blend()))

    def funnel_rollup(self) -> DataFrame:
        return self._once("ru", lambda: funnel_rollup(self.allocation(), self.cfg))

    def label_sources(self) -> DataFrame:
        return self._once("ls", lambda: label_sources(self.funnel_rollup(), self.cfg))

    def funnel_report(self) -> DataFrame:
        return self._once("fr", lambda: finish_report(self.label_sources(), self.cfg))


def funnel_report(tables: FunnelTables, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily funnel report from the seven feeds (days before ``cfg.as_of``)."""
    return ReportFacts(tables, cfg, report_window=True).funnel_report()

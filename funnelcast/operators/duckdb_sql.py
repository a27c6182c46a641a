"""The funnel steps written once more as plain SQL over the raw tables (DuckDB dialect).

These statements restate what each step returns, row by row and without any of the Spark plans'
shortcuts (the report here really builds every joined row and counts copies with window
functions). Tests run them over the same Parquet tables, registered as views under their table
names, and compare the results with the Spark jobs.

Rounding to cents is done on integers, because DuckDB divides decimals as doubles: for a
non-negative amount ``X`` in cents spread over ``n`` copies, the share in cents is
``(2X + n) // (2n)``, which is ``X / n`` rounded half away from zero.
"""

from __future__ import annotations

from ..config import FunnelConfig
from ..functions import rules
from ..functions.payload import ORDER_ID_PATTERN, SPHERE_PATTERN
from ..plans.settings import DEFAULT_AS_OF


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


class FunnelSql:
    """SQL statements of the funnel steps for one configuration."""

    def __init__(self, cfg: FunnelConfig):
        self.cfg = cfg
        c = cfg
        rs, hs = f"DATE '{c.report_start}'", f"DATE '{c.history_start}'"
        asof = f"DATE '{c.resolved_as_of()}'"
        conv = _q(c.conversion_event)
        valid = f"(id IS NOT NULL AND length(id) > {c.max_invalid_id_length})"
        tr_src_i = rules.classify_sql("tracker_name", c.install_source_rules, "tracker_name")
        tr_src_c = rules.classify_sql("tracker_name", c.click_source_rules, "tracker_name")
        tr_plat = rules.classify_sql("tracker_name", c.tracker_platform_rules, _q(c.tracker_platform_default))
        camp_plat = rules.classify_sql("campaign", c.campaign_platform_rules, _q(c.campaign_platform_default))
        fallback = "(CASE WHEN utm_source IS NULL THEN traffic_source ELSE utm_source END)"
        web_conv_src = rules.classify_sql("utm_source", c.web_conversion_source_rules, fallback)
        web_visit_src = rules.classify_sql("utm_source", c.web_visit_source_rules, fallback)
        paid = "(CASE WHEN source IN (" + ", ".join(_q(s) for s in c.paid_sources) + f") THEN {_q(c.paid_label)} ELSE {_q(c.unpaid_label)} END)"
        label = rules.labels_sql("source", c.source_labels)
        self.valid = valid
        self.conv = conv
        self.asof = asof

        def cents(col: str) -> str:
            return f"CAST(round({col} * 100) AS HUGEINT)"

        def share_cents(col: str, keys: str) -> str:
            n = f"count(*) OVER (PARTITION BY {keys}, {col})"
            x = cents(col)
            return f"(CASE WHEN {col} IS NULL THEN NULL ELSE sign({x}) * ((2 * abs({x}) + {n}) // (2 * {n})) END)"

        k3 = "date, source, ad_category"
        k4 = "date, spheres, source, ad_category"

        self.ctes: dict[str, tuple[tuple[str, ...], str]] = {
            "ev": ((), f"""
                SELECT device_id, event_name, event_datetime, event_timestamp,
                       nullif(regexp_extract(event_json, {_q(ORDER_ID_PATTERN)}, 1), '') AS id,
                       nullif(regexp_extract(event_json, {_q(SPHERE_PATTERN)}, 1), '') AS sphere
                FROM app_events WHERE CAST(event_datetime AS DATE) >= {rs}"""),
            "inst": ((), f"""
                SELECT device_id, install_timestamp, install_datetime, tracker_name,
                       count(install_timestamp) AS installs
                FROM installs WHERE CAST(install_datetime AS DATE) >= {hs}
                GROUP BY device_id, install_timestamp, install_datetime, tracker_name"""),
            "inst_seq": (("inst",), f"""
                SELECT device_id, install_timestamp, install_datetime, tracker_name,
                       {tr_src_i} AS source, {tr_plat} AS ad_category, installs,
                       CAST(row_number() OVER (PARTITION BY device_id ORDER BY install_timestamp ASC NULLS LAST,
                            install_datetime ASC NULLS LAST, tracker_name ASC NULLS LAST) AS INTEGER) AS number
                FROM inst"""),
            "first_inst": (("inst_seq",), "SELECT * FROM inst_seq WHERE number = 1 AND device_id IS NOT NULL"),
            "di": (("inst_seq",), f"""
                SELECT CAST(install_datetime AS DATE) AS date, source, ad_category,
                       CAST(sum(installs) AS BIGINT) AS installs
                FROM inst_seq WHERE CAST(install_datetime AS DATE) >= {rs} GROUP BY 1, 2, 3"""),
            "bk": (("ev",), f"""
                SELECT event_datetime, CAST(event_datetime AS DATE) AS date, sphere, device_id,
                       'mobile' AS device_category,
                       CAST(sum(CASE WHEN {valid} THEN 1 ELSE 0 END) AS BIGINT) AS bookings
                FROM ev WHERE event_name = {conv} GROUP BY 1, 2, 3, 4"""),
            "ab": (("bk", "first_inst"), """
                SELECT b.date, f.source, f.ad_category, b.sphere, CAST(sum(b.bookings) AS BIGINT) AS bookings
                FROM bk b LEFT JOIN first_inst f ON b.device_id = f.device_id GROUP BY 1, 2, 3, 4"""),
            "ib": (("ab", "di"), """
                SELECT coalesce(a.date, d.date) AS date, a.sphere,
                       coalesce(a.source, d.source) AS source, coalesce(a.ad_category, d.ad_category) AS ad_category,
                       d.installs, CAST(coalesce(a.bookings, 0) AS BIGINT) AS bookings
                FROM ab a FULL JOIN di d
                  ON a.date = d.date AND a.source = d.source AND a.ad_category = d.ad_category"""),
            "attr": (("ev", "first_inst"), """
                SELECT e.device_id, e.event_datetime, e.event_timestamp, e.event_name, e.id, e.sphere,
                       f.source, f.ad_category,
                       CASE WHEN f.device_id IS NULL THEN 'not_match'
                            WHEN e.event_timestamp IS NULL OR f.install_timestamp IS NULL THEN 'none'
                            WHEN e.event_timestamp >= f.install_timestamp THEN 'first'
                            ELSE 'date incorrect' END AS first_t
                FROM ev e LEFT JOIN first_inst f ON e.device_id = f.device_id"""),
            "wc": ((), f"""
                SELECT id, date, device_category, utm_source, traffic_source, {web_conv_src} AS source,
                       'web' AS ad_category, CAST(count(*) AS BIGINT) AS bookings
                FROM web_sessions WHERE date >= {rs} AND id IS NOT NULL
                GROUP BY id, date, device_category, utm_source, traffic_source"""),
            "uc": (("attr", "wc"), f"""
                SELECT id, sphere, event_name, event_datetime, 'mobile' AS device_category, source, ad_category,
                       CAST(NULL AS VARCHAR) AS traffic_source, first_t, CAST(event_datetime AS DATE) AS date,
                       CAST(NULL AS BIGINT) AS bookings
                FROM attr WHERE event_name = {conv} AND {valid} AND first_t <> 'none'
                UNION ALL
                SELECT id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP), device_category,
                       source, ad_category, traffic_source, {_q(c.web_conversion_status)}, date, bookings
                FROM wc"""),
            "crm_rated": ((), f"""
                SELECT o.id, CAST(o.date AS DATE) AS keydate, o.status, o.sourcetype, o.basesphere, o.total,
                       coalesce(s.sphere_name, {_q(c.no_sphere)}) AS sphere,
                       CAST(CASE WHEN o.status = {c.closed_status} AND s.sphere_uuid IS NOT NULL
                                 THEN o.total * s.commission_rate ELSE 0 END AS DECIMAL(38,5)) AS commission
                FROM crm_orders o LEFT JOIN spheres s ON o.basesphere = s.sphere_uuid
                WHERE CAST(o.date AS DATE) >= {hs}"""),
            "oe": (("crm_rated",), f"""
                SELECT id, keydate, status, sourcetype, basesphere, min(sphere) AS sphere, commission,
                       CAST(CASE WHEN status = {c.closed_status} THEN count(id) ELSE 0 END AS BIGINT) AS closed,
                       CAST(CASE WHEN status = {c.cancelled_status} THEN count(id) ELSE 0 END AS BIGINT) AS cancel,
                       CAST(CASE WHEN status = {c.closed_status} THEN sum(total) ELSE 0 END AS DECIMAL(38,2)) AS closed_total,
                       CAST(CASE WHEN status = {c.cancelled_status} THEN sum(total) ELSE 0 END AS DECIMAL(38,2)) AS cancel_total,
                       CAST(sum(total) AS DECIMAL(38,2)) AS total
                FROM crm_rated GROUP BY id, keydate, status, sourcetype, basesphere, commission"""),
            "dd": (("oe",), """
                SELECT id, keydate, status, sphere, commission, closed, cancel, closed_total, cancel_total, total
                FROM (SELECT *, row_number() OVER (PARTITION BY id, keydate, status
                        ORDER BY sourcetype ASC NULLS LAST, basesphere ASC NULLS LAST, commission ASC NULLS LAST) AS rn
                      FROM oe) WHERE rn = 1"""),
            "cr": (("uc", "dd"), """
                SELECT u.id, u.date, u.source, u.ad_category, coalesce(u.sphere, d.sphere) AS spheres, u.bookings,
                       d.closed, d.cancel, d.closed_total, d.cancel_total, d.total, d.commission
                FROM uc u LEFT JOIN dd d ON u.id = d.id"""),
            "wv": ((), f"""
                SELECT date, {web_visit_src} AS source, 'web' AS ad_category, CAST(sum(visits) AS BIGINT) AS clicks
                FROM web_sessions WHERE date >= {rs} GROUP BY 1, 2, 3"""),
            "ac": ((), f"""
                SELECT CAST(click_datetime AS DATE) AS date, {tr_src_c} AS source, {tr_plat} AS ad_category,
                       CAST(count(*) AS BIGINT) AS clicks
                FROM tracker_clicks WHERE CAST(click_datetime AS DATE) >= {rs} GROUP BY 1, 2, 3"""),
            "dt": (("wv", "ac"), "SELECT * FROM wv UNION ALL SELECT * FROM ac"),
            "ds": ((), f"""
                SELECT date, source, {camp_plat} AS ad_category, CAST(sum(clicks) AS BIGINT) AS ad_clicks,
                       CAST(sum(cost) AS DECIMAL(38,2)) AS cost
                FROM ad_spend WHERE date <= {asof} GROUP BY 1, 2, 3"""),
            "j1": (("cr", "ib"), """
                SELECT coalesce(r.date, b.date) AS date, coalesce(r.spheres, b.sphere) AS spheres,
                       coalesce(r.source, b.source) AS source, coalesce(r.ad_category, b.ad_category) AS ad_category,
                       r.bookings AS ym_bookings, b.bookings AS am_bookings, b.installs,
                       r.closed, r.cancel, r.closed_total, r.cancel_total, r.total, r.commission
                FROM cr r FULL JOIN ib b ON r.date = b.date AND r.spheres = b.sphere
                     AND r.source = b.source AND r.ad_category = b.ad_category"""),
            "j2": (("j1", "dt"), """
                SELECT coalesce(x.date, t.date) AS date, x.spheres, coalesce(x.source, t.source) AS source,
                       coalesce(x.ad_category, t.ad_category) AS ad_category, x.ym_bookings, x.am_bookings,
                       x.installs, t.clicks, x.closed, x.cancel, x.closed_total, x.cancel_total, x.total, x.commission
                FROM j1 x FULL JOIN dt t ON x.date = t.date AND x.source = t.source AND x.ad_category = t.ad_category"""),
            "bf": (("j2", "ds"), """
                SELECT coalesce(x.date, s.date) AS date, coalesce(x.source, s.source) AS source,
                       coalesce(x.ad_category, s.ad_category) AS ad_category, x.spheres,
                       x.ym_bookings, x.am_bookings, x.installs, x.clicks, s.ad_clicks, s.cost,
                       x.closed, x.cancel, x.closed_total, x.cancel_total, x.total, x.commission
                FROM j2 x FULL JOIN ds s ON x.date = s.date AND x.source = s.source AND x.ad_category = s.ad_category"""),
            # Shares in cents, as integers.
            "alc": (("bf",), f"""
                SELECT date, source, ad_category, spheres, ym_bookings,
                       {share_cents('am_bookings', k4)} AS am_bookings_c,
                       {share_cents('installs', k3)} AS installs_c,
                       {share_cents('clicks', k3)} AS clicks_c,
                       {share_cents('ad_clicks', k3)} AS ad_clicks_c,
                       {share_cents('cost', k3)} AS cost_c,
                       closed, cancel, closed_total, cancel_total, total, commission
                FROM bf"""),
            "ru": (("alc",), f"""
                SELECT date, coalesce(source, {_q(c.unknown_dimension)}) AS source, {paid} AS ad_no_ad,
                       coalesce(ad_category, {_q(c.unknown_dimension)}) AS ad_category,
                       coalesce(spheres, {_q(c.unknown_sphere)}) AS spheres,
                       (coalesce(sum(clicks_c), 0) + 50) // 100 AS clicks,
                       (coalesce(sum(ad_clicks_c), 0) + 50) // 100 AS ad_clicks,
                       (coalesce(sum(installs_c), 0) + 50) // 100 AS installs,
                       (coalesce(sum(ym_bookings), 0) * 100 + coalesce(sum(am_bookings_c), 0) + 50) // 100 AS bookings,
                       (coalesce(sum(cost_c), 0) + 50) // 100 AS cost,
                       CAST(coalesce(sum(closed), 0) AS BIGINT) AS closed,
                       CAST(coalesce(sum(cancel), 0) AS BIGINT) AS cancel,
                       CAST(coalesce(sum(closed_total), 0) AS DECIMAL(38,2)) AS closed_total,
                       CAST(coalesce(sum(cancel_total), 0) AS DECIMAL(38,2)) AS cancel_total,
                       CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS total,
                       CAST(coalesce(sum(commission), 0) AS DECIMAL(38,5)) AS commission
                FROM alc GROUP BY 1, 2, 3, 4, 5"""),
            "ls": (("ru",), f"""
                SELECT date, {label} AS source, ad_no_ad, ad_category, spheres, clicks, ad_clicks, installs,
                       bookings, cost, closed, cancel, closed_total, cancel_total, total, commission
                FROM ru"""),
        }

    def with_deps(self, final: str, *needs: str) -> str:
        order: list[str] = []

        def visit(name: str) -> None:
            if name in order:
                return
            for dep in self.ctes[name][0]:
                visit(dep)
            order.append(name)

        for n in needs:
            visit(n)
        body = ",\n".join(f"{n} AS ({self.ctes[n][1]})" for n in order)
        return f"WITH {body}\n{final}"

    # -- statements ---------------------------------------------------------------------------
    def statements(self) -> dict[str, str]:
        s = self.with_deps
        dec2 = "CAST({0} AS DECIMAL(38,2)) AS {0}"
        m0 = "CAST({0} AS DECIMAL(38,0)) AS {0}"
        rollup_cols = (
            "date, source, ad_no_ad, ad_category, spheres, "
            + ", ".join(m0.format(m) for m in ["clicks", "ad_clicks", "installs", "bookings", "cost"])
            + ", closed, cancel, closed_total, cancel_total, total, commission"
        )
        report_measures = ["clicks", "ad_clicks", "installs", "bookings", "cost", "cancel", "closed",
                           "closed_total", "cancel_total", "total", "commission"]
        report_cols = "date, source, ad_no_ad, ad_category, spheres, " + ", ".join(
            f"CAST(round({m}) AS BIGINT) AS {m}" for m in report_measures
        )
        alloc_cols = (
            "date, source, ad_category, spheres, ym_bookings, "
            + ", ".join(
                f"CAST({m}_c AS DECIMAL(38,2)) * 0.01 AS {m}"
                for m in ["am_bookings", "installs", "clicks", "ad_clicks", "cost"]
            )
            + ", closed, cancel, closed_total, cancel_total, total, commission"
        )
        return {
            "extract_event_fields": s("SELECT device_id, event_name, event_datetime, event_timestamp, id, sphere FROM ev", "ev"),
            "install_sequence": s("SELECT * FROM inst_seq", "inst_seq"),
            "daily_installs": s("SELECT * FROM di", "di"),
            "daily_app_clicks": s("SELECT * FROM ac", "ac"),
            "daily_web_visits": s("SELECT * FROM wv", "wv"),
            "daily_traffic": s("SELECT * FROM dt", "dt"),
            "daily_ad_spend": s("SELECT * FROM ds", "ds"),
            "traffic_and_spend": s(
                """SELECT coalesce(t.date, s.date) AS date, coalesce(t.source, s.source) AS source,
                          coalesce(t.ad_category, s.ad_category) AS ad_category, t.clicks, s.ad_clicks, s.cost
                   FROM dt t FULL JOIN ds s ON t.date = s.date AND t.source = s.source
                        AND t.ad_category = s.ad_category""",
                "dt", "ds",
            ),
            "app_bookings": s("SELECT * FROM bk", "bk"),
            "attributed_bookings": s("SELECT * FROM ab", "ab"),
            "installs_and_bookings": s("SELECT * FROM ib", "ib"),
            "attribute_events": s("SELECT * FROM attr", "attr"),
            "web_conversions": s("SELECT * FROM wc", "wc"),
            "unify_conversions": s("SELECT * FROM uc", "uc"),
            "order_economics": s("SELECT * FROM oe", "oe"),
            "dedupe_orders": s("SELECT * FROM dd", "dd"),
            "conversion_revenue": s("SELECT * FROM cr", "cr"),
            "blend_facts": s("SELECT * FROM bf", "bf"),
            "allocate_fanout": s(f"SELECT {alloc_cols} FROM alc", "alc"),
            "funnel_rollup": s(f"SELECT {rollup_cols} FROM ru", "ru"),
            "label_sources": s(f"SELECT {rollup_cols} FROM ls", "ls"),
            "funnel_report": s(f"SELECT {report_cols} FROM ls WHERE date < {self.asof}", "ls"),
        }


def statements_for(cfg: FunnelConfig) -> dict[str, str]:
    return FunnelSql(cfg).statements()


_DEFAULT = FunnelSql(FunnelConfig(as_of=DEFAULT_AS_OF)).statements()

FUNNEL_REPORT_SQL = _DEFAULT["funnel_report"]
LABEL_SOURCES_SQL = _DEFAULT["label_sources"]
FUNNEL_ROLLUP_SQL = _DEFAULT["funnel_rollup"]
ALLOCATE_FANOUT_SQL = _DEFAULT["allocate_fanout"]
BLEND_FACTS_SQL = _DEFAULT["blend_facts"]
CONVERSION_REVENUE_SQL = _DEFAULT["conversion_revenue"]
DEDUPE_ORDERS_SQL = _DEFAULT["dedupe_orders"]
ORDER_ECONOMICS_SQL = _DEFAULT["order_economics"]
UNIFY_CONVERSIONS_SQL = _DEFAULT["unify_conversions"]
WEB_CONVERSIONS_SQL = _DEFAULT["web_conversions"]
ATTRIBUTE_EVENTS_SQL = _DEFAULT["attribute_events"]
INSTALLS_AND_BOOKINGS_SQL = _DEFAULT["installs_and_bookings"]
ATTRIBUTED_BOOKINGS_SQL = _DEFAULT["attributed_bookings"]
APP_BOOKINGS_SQL = _DEFAULT["app_bookings"]
TRAFFIC_AND_SPEND_SQL = _DEFAULT["traffic_and_spend"]
DAILY_AD_SPEND_SQL = _DEFAULT["daily_ad_spend"]
DAILY_TRAFFIC_SQL = _DEFAULT["daily_traffic"]
DAILY_WEB_VISITS_SQL = _DEFAULT["daily_web_visits"]
DAILY_APP_CLICKS_SQL = _DEFAULT["daily_app_clicks"]
DAILY_INSTALLS_SQL = _DEFAULT["daily_installs"]
INSTALL_SEQUENCE_SQL = _DEFAULT["install_sequence"]
EXTRACT_EVENT_FIELDS_SQL = _DEFAULT["extract_event_fields"]

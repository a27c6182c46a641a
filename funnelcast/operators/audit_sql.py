"""The audits and analytics written once more as plain SQL (DuckDB dialect), for cross-checks.

Like ``duckdb_sql``, these restate each result directly, with window functions and joins where
the Spark jobs use their skew-safe forms. Queries whose result is approximate or open-ended have
no statement here; their tests compare against exact bounds instead.
"""

from __future__ import annotations

from ..config import FunnelConfig
from ..functions import rules
from ..functions.payload import ORDER_ID_PATTERN, SPHERE_PATTERN
from ..plans.settings import DEFAULT_AS_OF
from .duckdb_sql import FunnelSql, _q


def statements_for(cfg: FunnelConfig) -> dict[str, str]:
    base = FunnelSql(cfg)
    s = base.with_deps
    c = cfg
    valid = base.valid
    conv = base.conv
    asof = base.asof
    hs = f"DATE '{c.history_start}'"
    rs = f"DATE '{c.report_start}'"
    oid = f"nullif(regexp_extract(event_json, {_q(ORDER_ID_PATTERN)}, 1), '')"
    sph = f"nullif(regexp_extract(event_json, {_q(SPHERE_PATTERN)}, 1), '')"
    inst_src = rules.classify_sql("tracker_name", c.install_source_rules, "tracker_name")
    click_src = rules.classify_sql("tracker_name", c.click_source_rules, "tracker_name")
    plat = rules.classify_sql("tracker_name", c.tracker_platform_rules, _q(c.tracker_platform_default))
    camp = rules.classify_sql("campaign", c.campaign_platform_rules, _q(c.campaign_platform_default))
    fallback = "(CASE WHEN utm_source IS NULL THEN traffic_source ELSE utm_source END)"
    wc_src = rules.classify_sql("utm_source", c.web_conversion_source_rules, fallback)
    wv_src = rules.classify_sql("utm_source", c.web_visit_source_rules, fallback)
    any_rule = " OR ".join(
        f"coalesce({rules.rule_condition_sql('tracker_name', r)}, false)"
        for r in (*c.install_source_rules, *c.click_source_rules)
    )
    label = rules.labels_sql("c", c.source_labels)
    paid = "(CASE WHEN c IN (" + ", ".join(_q(x) for x in c.paid_sources) + f") THEN {_q(c.paid_label)} ELSE {_q(c.unpaid_label)} END)"
    tracker_rows = """
        SELECT coalesce(i.tracker_name, k.tracker_name) AS tracker_name,
               CAST(coalesce(i.n, 0) AS BIGINT) AS install_rows, CAST(coalesce(k.n, 0) AS BIGINT) AS click_rows
        FROM (SELECT tracker_name, count(*) AS n FROM installs WHERE tracker_name IS NOT NULL GROUP BY 1) i
        FULL JOIN (SELECT tracker_name, count(*) AS n FROM tracker_clicks WHERE tracker_name IS NOT NULL GROUP BY 1) k
          ON i.tracker_name = k.tracker_name"""
    valid_conv_attr = f"SELECT * FROM attr WHERE event_name = {conv} AND {valid}"
    lags = f"""
        SELECT a.source, a.event_timestamp - f.install_timestamp AS lag
        FROM ({valid_conv_attr}) a JOIN first_inst f ON a.device_id = f.device_id WHERE a.first_t = 'first'"""
    pos = "row_number() OVER (PARTITION BY source ORDER BY lag)"
    cnt = "count(*) OVER (PARTITION BY source)"
    report_sql = base.statements()["funnel_report"]
    report_body = report_sql[len("WITH "):]
    report_cte = f"WITH {report_body[: report_body.rindex('SELECT')]}".rstrip().rstrip(",")
    report_select = report_body[report_body.rindex("SELECT"):]
    with_report = f"{report_cte},\nrep AS ({report_select})\n"
    out = {
        "install_source_map": f"""SELECT tracker_name, {inst_src} AS source, {plat} AS ad_category,
                CAST(count(*) AS BIGINT) AS install_rows FROM installs GROUP BY tracker_name""",
        "click_source_map": f"""SELECT tracker_name, {click_src} AS source, {plat} AS ad_category,
                CAST(count(*) AS BIGINT) AS click_rows FROM tracker_clicks GROUP BY tracker_name""",
        "web_conversion_source_map": f"""SELECT utm_source, traffic_source, {wc_src} AS source,
                CAST(count(*) AS BIGINT) AS session_rows FROM web_sessions GROUP BY utm_source, traffic_source""",
        "web_visit_source_map": f"""SELECT utm_source, traffic_source, {wv_src} AS source,
                CAST(count(*) AS BIGINT) AS session_rows FROM web_sessions GROUP BY utm_source, traffic_source""",
        "campaign_platform_map": f"""SELECT campaign, {camp} AS ad_category, CAST(count(*) AS BIGINT) AS spend_rows
                FROM ad_spend GROUP BY campaign""",
        "classifier_disagreements": f"""SELECT tracker_name, {inst_src} AS install_source, {click_src} AS click_source,
                install_rows, click_rows FROM ({tracker_rows}) t WHERE {inst_src} IS DISTINCT FROM {click_src}""",
        "unclassified_trackers": f"""SELECT tracker_name, install_rows, click_rows FROM ({tracker_rows}) t
                WHERE NOT ({any_rule})""",
        "source_labels": f"""SELECT c AS source_code, {label} AS label, {paid} AS ad_no_ad FROM (
                SELECT {inst_src} AS c FROM installs UNION SELECT {click_src} FROM tracker_clicks
                UNION SELECT {wc_src} FROM web_sessions UNION SELECT {wv_src} FROM web_sessions
                UNION SELECT source FROM ad_spend) WHERE c IS NOT NULL""",
        "attribution_status_summary": s(
            f"""SELECT CAST(event_datetime AS DATE) AS date, first_t, CAST(count(*) AS BIGINT) AS conversions,
                    CAST(count(DISTINCT device_id) AS BIGINT) AS devices
                FROM ({valid_conv_attr}) GROUP BY 1, 2""",
            "attr",
        ),
        "reinstall_summary": s(
            """SELECT f.source, CAST(count(*) AS BIGINT) AS devices,
                      CAST(sum(CASE WHEN d.r >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS reinstalled_devices,
                      CAST(sum(d.i) AS BIGINT) AS installs
               FROM (SELECT device_id, count(*) AS r, sum(installs) AS i FROM inst_seq
                     WHERE device_id IS NOT NULL GROUP BY 1) d
               JOIN first_inst f ON d.device_id = f.device_id GROUP BY 1""",
            "first_inst",
        ),
        "first_vs_last_install_source": s(
            """SELECT f.source AS first_source, l.source AS last_source, CAST(count(*) AS BIGINT) AS devices
               FROM (SELECT device_id, max(number) AS m FROM inst_seq WHERE device_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) d
               JOIN inst_seq f ON f.device_id = d.device_id AND f.number = 1
               JOIN inst_seq l ON l.device_id = d.device_id AND l.number = d.m GROUP BY 1, 2""",
            "inst_seq",
        ),
        "install_to_booking_lag": s(
            f"""SELECT source, CAST(max(n) AS BIGINT) AS conversions,
                      CAST(min(CASE WHEN p >= ceil(0.5 * n) THEN lag END) AS BIGINT) AS median_lag,
                      CAST(min(CASE WHEN p >= (9 * n + 9) // 10 THEN lag END) AS BIGINT) AS p90_lag,
                      CAST(max(lag) AS BIGINT) AS max_lag
               FROM (SELECT source, lag, {pos} AS p, {cnt} AS n FROM ({lags})) GROUP BY source""",
            "attr", "first_inst",
        ),
        "crm_conflicts": """SELECT id, CAST(date AS DATE) AS keydate, status, CAST(count(*) AS BIGINT) AS rows,
                CAST(count(DISTINCT (id, date, status, sourcetype, basesphere, total)) AS BIGINT) AS distinct_rows,
                CAST(count(DISTINCT total) AS BIGINT) AS totals, min(total) AS min_total, max(total) AS max_total
                FROM crm_orders WHERE id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2""",
        "untracked_orders": s(
            f"""SELECT id, CAST(count(*) AS BIGINT) AS rows, min(CAST(date AS DATE)) AS first_day,
                      bool_or(status = {c.closed_status}) AS closed,
                      CAST(coalesce(sum(CASE WHEN status = {c.closed_status} THEN total END), 0) AS DECIMAL(38,2)) AS closed_total
               FROM crm_orders WHERE id IS NOT NULL AND CAST(date AS DATE) >= {hs}
                 AND id NOT IN (SELECT id FROM ev WHERE event_name = {conv} AND {valid}
                                UNION SELECT id FROM web_sessions WHERE date >= {rs} AND id IS NOT NULL)
               GROUP BY id""",
            "ev",
        ),
        "conversions_without_order": s(
            f"""SELECT date, CASE WHEN first_t = {_q(c.web_conversion_status)} THEN 'web' ELSE 'app' END AS channel,
                      CAST(sum(CASE WHEN first_t = {_q(c.web_conversion_status)} THEN bookings ELSE 1 END) AS BIGINT) AS conversions,
                      CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
               FROM uc WHERE id NOT IN (SELECT id FROM crm_orders WHERE id IS NOT NULL) GROUP BY 1, 2""",
            "uc",
        ),
        "commission_by_sphere_month": s(
            """SELECT CAST(date_trunc('month', keydate) AS DATE) AS month, sphere,
                      CAST(count(DISTINCT id) AS BIGINT) AS orders,
                      CAST(coalesce(sum(closed), 0) AS BIGINT) AS closed, CAST(coalesce(sum(cancel), 0) AS BIGINT) AS cancel,
                      CAST(coalesce(sum(closed_total), 0) AS DECIMAL(38,2)) AS closed_total,
                      CAST(coalesce(sum(cancel_total), 0) AS DECIMAL(38,2)) AS cancel_total,
                      CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS total,
                      CAST(coalesce(sum(commission), 0) AS DECIMAL(38,5)) AS commission
               FROM dd GROUP BY 1, 2""",
            "dd",
        ),
        "payload_parse_audit": f"""SELECT outcome, CAST(count(*) AS BIGINT) AS events, CAST(count(sphere) AS BIGINT) AS with_sphere,
                CAST(count(DISTINCT device_id) AS BIGINT) AS distinct_devices FROM (
                  SELECT device_id, {sph} AS sphere,
                         CASE WHEN event_json IS NULL THEN 'no payload' WHEN {oid} IS NULL THEN 'no id'
                              WHEN length({oid}) <= {c.max_invalid_id_length} THEN 'short id' ELSE 'valid' END AS outcome
                  FROM app_events WHERE CAST(event_datetime AS DATE) >= {rs} AND event_name = {conv}) GROUP BY 1""",
        "duplicate_event_audit": """SELECT date, rows, distinct_rows, distinct_events, rows - distinct_rows AS exact_repeats,
                distinct_rows - distinct_events AS redelivered FROM (
                  SELECT CAST(event_datetime AS DATE) AS date, CAST(sum(n) AS BIGINT) AS rows,
                         CAST(sum(dr) AS BIGINT) AS distinct_rows, CAST(count(*) AS BIGINT) AS distinct_events
                  FROM (SELECT device_id, event_name, event_json, event_datetime, event_timestamp, sum(n) AS n, count(*) AS dr
                        FROM (SELECT *, count(*) AS n FROM app_events GROUP BY ALL)
                        GROUP BY device_id, event_name, event_json, event_datetime, event_timestamp) GROUP BY 1)""",
        "late_event_arrivals": """SELECT CAST(event_datetime AS DATE) AS date, CAST(count(*) AS BIGINT) AS events,
                CAST(count(*) FILTER (WHERE d > 3600) AS BIGINT) AS late,
                CAST(count(*) FILTER (WHERE d > 604800) AS BIGINT) AS very_late, CAST(max(d) AS BIGINT) AS max_delay_seconds
                FROM (SELECT event_datetime, CAST(trunc((epoch_us(event_receive_datetime) - epoch_us(event_datetime)) / 1000000) AS BIGINT) AS d
                      FROM app_events) GROUP BY 1""",
        "conversion_name_lookalikes": f"""SELECT event_name, CAST(count(*) AS BIGINT) AS events,
                CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
                CAST(count(*) FILTER (WHERE length({oid}) > {c.max_invalid_id_length}) AS BIGINT) AS valid_ids
                FROM app_events WHERE contains(lower(event_name), lower({conv})) AND event_name <> {conv} GROUP BY 1""",
        "spend_duplicates": """SELECT date, source, campaign, clicks, cost, CAST(count(*) AS BIGINT) AS copies,
                CAST(cost * (count(*) - 1) AS DECIMAL(38,2)) AS extra_cost
                FROM ad_spend GROUP BY date, source, campaign, clicks, cost HAVING count(*) >= 2""",
        "top_event_devices": f"""SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id ASC) AS INTEGER) AS rank, device_id,
                events, events / (SELECT count(*) FROM app_events) AS share, conversion_events FROM (
                  SELECT device_id, CAST(count(*) AS BIGINT) AS events,
                         CAST(count(*) FILTER (WHERE event_name = {conv}) AS BIGINT) AS conversion_events
                  FROM app_events WHERE device_id IS NOT NULL GROUP BY 1 ORDER BY events DESC, device_id ASC LIMIT 20)""",
        "shared_order_ids": s(
            f"""SELECT id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
                      min(event_datetime) AS first_event, max(event_datetime) AS last_event
               FROM ev WHERE event_name = {conv} AND {valid} GROUP BY id HAVING count(*) >= 2""",
            "ev",
        ),
        "daily_event_volume": """SELECT CAST(event_datetime AS DATE) AS date, event_name, CAST(count(*) AS BIGINT) AS events,
                CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
                CAST(count(*) FILTER (WHERE event_json IS NULL) AS BIGINT) AS null_payloads,
                CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) AS null_timestamps
                FROM app_events GROUP BY 1, 2""",
        "crm_status_transitions": """SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
                CAST(count(DISTINCT id) AS BIGINT) AS orders FROM (
                  SELECT id, status AS from_status, lead(status) OVER (PARTITION BY id ORDER BY date ASC NULLS LAST,
                         status ASC NULLS LAST, total ASC NULLS LAST, sourcetype ASC NULLS LAST, basesphere ASC NULLS LAST) AS to_status,
                         row_number() OVER (PARTITION BY id ORDER BY date ASC NULLS LAST, status ASC NULLS LAST,
                         total ASC NULLS LAST, sourcetype ASC NULLS LAST, basesphere ASC NULLS LAST) AS k,
                         count(*) OVER (PARTITION BY id) AS n
                  FROM (SELECT DISTINCT * FROM crm_orders WHERE id IS NOT NULL)) WHERE k < n GROUP BY 1, 2""",
        "daily_distinct_devices": f"""SELECT CAST(event_datetime AS DATE) AS date, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
                CAST(count(DISTINCT CASE WHEN event_name = {conv} AND length({oid}) > {c.max_invalid_id_length} THEN device_id END) AS BIGINT) AS booking_devices
                FROM app_events GROUP BY 1""",
        "cancellation_rate_by_source": s(
            """SELECT source, ad_category, closed, cancel, closed_total, cancel_total,
                      CASE WHEN closed + cancel = 0 THEN NULL ELSE cancel / (closed + cancel) END AS cancel_share
               FROM (SELECT source, ad_category, CAST(coalesce(sum(closed), 0) AS BIGINT) AS closed,
                            CAST(coalesce(sum(cancel), 0) AS BIGINT) AS cancel,
                            CAST(coalesce(sum(closed_total), 0) AS DECIMAL(38,2)) AS closed_total,
                            CAST(coalesce(sum(cancel_total), 0) AS DECIMAL(38,2)) AS cancel_total
                     FROM cr GROUP BY 1, 2)""",
            "cr",
        ),
        "sphere_mismatch_audit": s(
            f"""SELECT u.sphere AS payload_sphere, d.sphere AS crm_sphere, CAST(count(*) AS BIGINT) AS pairs,
                      CAST(count(DISTINCT u.id) AS BIGINT) AS ids
               FROM uc u JOIN dd d ON u.id = d.id WHERE u.first_t <> {_q(c.web_conversion_status)} GROUP BY 1, 2""",
            "uc", "dd",
        ),
        "booking_restatement": f"""SELECT date, known_next_day, final, final - known_next_day AS restated FROM (
                SELECT CAST(event_datetime AS DATE) AS date,
                       CAST(count(*) FILTER (WHERE event_receive_datetime < CAST(CAST(event_datetime AS DATE) + 2 AS TIMESTAMP)) AS BIGINT) AS known_next_day,
                       CAST(count(*) AS BIGINT) AS final
                FROM app_events WHERE event_name = {conv} AND length({oid}) > {c.max_invalid_id_length} GROUP BY 1)""",
        "order_fanout_audit": s(
            """SELECT u.id, CAST(u.c AS BIGINT) AS conversion_rows, CAST(d.k AS BIGINT) AS crm_rows,
                      CAST(u.c * d.k AS BIGINT) AS output_rows, CAST(d.t * u.c AS DECIMAL(38,2)) AS reported_total,
                      CAST(d.t AS DECIMAL(38,2)) AS order_total
               FROM (SELECT id, count(*) AS c FROM uc GROUP BY 1) u
               JOIN (SELECT id, count(*) AS k, sum(total) AS t FROM dd GROUP BY 1) d ON u.id = d.id
               WHERE u.c * d.k >= 2""",
            "uc", "dd",
        ),
        "app_sessions": f"""WITH m AS (
                  SELECT device_id, event_datetime, count(*) AS n,
                         bool_or(event_name = {conv} AND coalesce(length({oid}) > {c.max_invalid_id_length}, false)) AS b
                  FROM app_events WHERE device_id IS NOT NULL GROUP BY 1, 2),
                s AS (SELECT *, CASE WHEN lag(event_datetime) OVER w IS NULL
                                  OR epoch(event_datetime) - epoch(lag(event_datetime) OVER w) > 1800 THEN 1 ELSE 0 END AS st
                      FROM m WINDOW w AS (PARTITION BY device_id ORDER BY event_datetime)),
                g AS (SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY event_datetime) AS sn FROM s),
                ss AS (SELECT device_id, sn, min(event_datetime) AS t0, sum(n) AS e, bool_or(b) AS bk FROM g GROUP BY 1, 2)
                SELECT CAST(t0 AS DATE) AS date, CAST(count(*) AS BIGINT) AS sessions,
                       CAST(count(DISTINCT device_id) AS BIGINT) AS devices, CAST(sum(e) AS BIGINT) AS events,
                       CAST(count(*) FILTER (WHERE bk) AS BIGINT) AS booking_sessions FROM ss GROUP BY 1""",
        "app_step_funnel": f"""WITH e AS (SELECT device_id, event_name, event_datetime AS t, CAST(event_datetime AS DATE) AS date, event_json
                                  FROM app_events WHERE device_id IS NOT NULL),
                s1 AS (SELECT device_id, date, min(t) AS t1 FROM e WHERE event_name = 'Открыт экран площадки' GROUP BY 1, 2),
                s2 AS (SELECT s1.device_id, s1.date, min(e.t) AS t2 FROM s1 JOIN e ON e.device_id = s1.device_id AND e.date = s1.date
                       AND e.event_name = 'Начало бронирования' AND e.t >= s1.t1 GROUP BY 1, 2),
                s3 AS (SELECT DISTINCT s2.device_id, s2.date FROM s2 JOIN e ON e.device_id = s2.device_id AND e.date = s2.date
                       AND e.event_name = {conv} AND length(nullif(regexp_extract(e.event_json, {_q(ORDER_ID_PATTERN)}, 1), '')) > {c.max_invalid_id_length}
                       AND e.t >= s2.t2)
                SELECT s1.date, CAST(count(*) AS BIGINT) AS step1, CAST(count(s2.t2) AS BIGINT) AS step2,
                       CAST(count(s3.date) AS BIGINT) AS step3
                FROM s1 LEFT JOIN s2 USING (device_id, date) LEFT JOIN s3 USING (device_id, date) GROUP BY 1""",
        "install_cohort_retention": s(
            """SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a0.wk) // 7 AS INTEGER) AS week_offset,
                      CAST(max(z.n) AS BIGINT) AS cohort_devices, CAST(count(DISTINCT c.device_id) AS BIGINT) AS active_devices
               FROM (SELECT device_id, CAST(date_trunc('week', install_datetime) AS DATE) AS cohort_week FROM first_inst) c
               JOIN (SELECT DISTINCT device_id, CAST(date_trunc('week', event_datetime) AS DATE) AS wk FROM app_events) a0
                 ON a0.device_id = c.device_id
               JOIN (SELECT CAST(date_trunc('week', install_datetime) AS DATE) AS cw, count(*) AS n FROM first_inst GROUP BY 1) z
                 ON z.cw = c.cohort_week
               WHERE a0.wk >= c.cohort_week GROUP BY 1, 2""",
            "first_inst",
        ),
        "shared_order_device_components": s(
            f"""SELECT device_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
               FROM (
                 WITH RECURSIVE links AS (SELECT DISTINCT device_id, id FROM ev
                                          WHERE event_name = {conv} AND {valid} AND device_id IS NOT NULL),
                 reach(device_id, other) AS (
                   SELECT device_id, device_id FROM links
                   UNION
                   SELECT r.device_id, l2.device_id FROM reach r JOIN links l1 ON l1.device_id = r.other
                     JOIN links l2 ON l2.id = l1.id)
                 SELECT device_id, min(other) AS component_id FROM reach GROUP BY 1)
               QUALIFY count(*) OVER (PARTITION BY component_id) >= 2""",
            "ev",
        ),
        "spend_response_model": with_report
        + """, d AS (SELECT date, source, CAST(sum(cost) AS DOUBLE) AS x, CAST(sum(bookings) AS DOUBLE) AS y FROM rep GROUP BY 1, 2),
               st AS (SELECT source, count(*) AS days, count(*) FILTER (WHERE x > 0) AS pd, avg(x) AS mx, avg(y) AS my,
                             var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy FROM d GROUP BY 1)
               SELECT source, CAST(days AS BIGINT) AS days, my - (cxy / vx) * mx AS intercept, cxy / vx AS slope,
                      CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
               FROM st WHERE pd >= 10 AND vx > 0""",
        "rounding_drift_audit": with_report
        + f""", inp AS (
                 SELECT 'clicks' AS measure, (SELECT coalesce(sum(clicks), 0) FROM dt WHERE date < {asof}) AS v
                 UNION ALL SELECT 'ad_clicks', (SELECT coalesce(sum(ad_clicks), 0) FROM ds WHERE date < {asof})
                 UNION ALL SELECT 'installs', (SELECT coalesce(sum(installs), 0) FROM di WHERE date < {asof})
                 UNION ALL SELECT 'bookings', (SELECT coalesce(sum(bookings), 0) FROM ab WHERE date < {asof})
                                             + (SELECT coalesce(sum(bookings), 0) FROM wc WHERE date < {asof})
                 UNION ALL SELECT 'cost', (SELECT coalesce(sum(cost), 0) FROM ds WHERE date < {asof})),
               out AS (
                 SELECT 'clicks' AS measure, coalesce(sum(clicks), 0) AS r FROM rep
                 UNION ALL SELECT 'ad_clicks', coalesce(sum(ad_clicks), 0) FROM rep
                 UNION ALL SELECT 'installs', coalesce(sum(installs), 0) FROM rep
                 UNION ALL SELECT 'bookings', coalesce(sum(bookings), 0) FROM rep
                 UNION ALL SELECT 'cost', coalesce(sum(cost), 0) FROM rep)
               SELECT i.measure, CAST(i.v AS DECIMAL(38,2)) AS input_total, CAST(o.r AS DECIMAL(38,2)) AS report_total,
                      CAST(o.r - i.v AS DECIMAL(38,2)) AS drift FROM inp i JOIN out o USING (measure)""",
        "channel_efficiency": with_report
        + """SELECT source, ad_no_ad, ad_category, cost, clicks, installs, bookings, closed, closed_total, commission,
                      CASE WHEN bookings = 0 THEN NULL ELSE cost / bookings END AS cost_per_booking,
                      CASE WHEN installs = 0 THEN NULL ELSE cost / installs END AS cost_per_install,
                      CASE WHEN cost = 0 THEN NULL ELSE commission / cost END AS commission_per_cost
               FROM (SELECT source, ad_no_ad, ad_category, CAST(sum(cost) AS BIGINT) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks,
                            CAST(sum(installs) AS BIGINT) AS installs, CAST(sum(bookings) AS BIGINT) AS bookings,
                            CAST(sum(closed) AS BIGINT) AS closed, CAST(sum(closed_total) AS BIGINT) AS closed_total,
                            CAST(sum(commission) AS BIGINT) AS commission FROM rep GROUP BY 1, 2, 3)""",
        "weekly_channel_report": with_report
        + """, wk AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, source, ad_no_ad, ad_category,
                  CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(ad_clicks) AS BIGINT) AS ad_clicks,
                  CAST(sum(installs) AS BIGINT) AS installs, CAST(sum(bookings) AS BIGINT) AS bookings,
                  CAST(sum(cost) AS BIGINT) AS cost, CAST(sum(closed) AS BIGINT) AS closed,
                  CAST(sum(closed_total) AS BIGINT) AS closed_total, CAST(sum(commission) AS BIGINT) AS commission
                  FROM rep GROUP BY 1, 2, 3, 4)
               SELECT a.*, CASE WHEN a.bookings = 0 THEN NULL ELSE a.cost / a.bookings END AS cost_per_booking,
                      CAST(coalesce(b.bookings, 0) AS BIGINT) AS bookings_prev_week,
                      CAST(a.bookings - coalesce(b.bookings, 0) AS BIGINT) AS bookings_change
               FROM wk a LEFT JOIN wk b ON b.week + 7 = a.week AND b.source IS NOT DISTINCT FROM a.source
                    AND b.ad_no_ad IS NOT DISTINCT FROM a.ad_no_ad AND b.ad_category IS NOT DISTINCT FROM a.ad_category""",
        "spend_without_traffic": s(
            f"""SELECT s.date, s.source, s.ad_category, s.ad_clicks, s.cost FROM ds s
               WHERE s.date >= {rs} AND s.date < {asof} AND NOT EXISTS (
                 SELECT 1 FROM j2 x WHERE x.date = s.date AND x.source = s.source AND x.ad_category = s.ad_category)""",
            "ds", "j2",
        ),
        "first_vs_last_touch_bookings": s(
            f"""SELECT CAST(j.t AS DATE) AS date, f.source AS first_source, j.last_source,
                      CAST(sum(j.n) AS BIGINT) AS bookings, CAST(count(DISTINCT j.device_id) AS BIGINT) AS devices
               FROM (SELECT b.device_id, b.t, b.n, i.source AS last_source
                     FROM (SELECT device_id, event_datetime AS t, count(*) AS n FROM ev
                           WHERE event_name = {conv} AND {valid} AND device_id IS NOT NULL GROUP BY 1, 2) b
                     ASOF LEFT JOIN (
                       SELECT device_id, t, {inst_src} AS source FROM (
                         SELECT *, row_number() OVER (PARTITION BY device_id, t ORDER BY tracker_name DESC NULLS LAST) AS rn
                         FROM (SELECT DISTINCT device_id, install_datetime AS t, tracker_name FROM installs
                               WHERE device_id IS NOT NULL AND CAST(install_datetime AS DATE) >= {hs})) WHERE rn = 1) i
                     ON b.device_id = i.device_id AND b.t >= i.t) j
               LEFT JOIN first_inst f ON j.device_id = f.device_id
               GROUP BY 1, 2, 3""",
            "ev", "first_inst",
        ),
        "first_install_upsert": f"""WITH d AS (SELECT DISTINCT device_id, install_timestamp, install_datetime, tracker_name
                  FROM installs WHERE device_id IS NOT NULL AND CAST(install_datetime AS DATE) >= {hs}),
                r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY install_timestamp ASC NULLS LAST,
                        install_datetime ASC NULLS LAST, tracker_name ASC NULLS LAST) AS rn FROM d),
                a AS (SELECT device_id, count(*) AS n, max(install_datetime) AS last_dt FROM d GROUP BY 1)
                SELECT r.device_id, r.install_timestamp, r.install_datetime, r.tracker_name,
                       CAST(a.n AS BIGINT) AS distinct_installs, a.last_dt AS last_install_datetime
                FROM r JOIN a ON r.device_id = a.device_id WHERE r.rn = 1""",
        "crm_order_state_upsert": """WITH d AS (SELECT DISTINCT * FROM crm_orders WHERE id IS NOT NULL),
                r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, status DESC NULLS LAST,
                        total DESC NULLS LAST, sourcetype ASC NULLS LAST, basesphere ASC NULLS LAST) AS rn FROM d),
                a AS (SELECT id, min(date) AS first_date, count(*) AS n FROM d GROUP BY 1)
                SELECT r.id, r.date, r.status, r.sourcetype, r.basesphere, r.total, a.first_date,
                       CAST(a.n AS BIGINT) AS distinct_rows
                FROM r JOIN a ON r.id = a.id WHERE r.rn = 1""",
        "clean_app_events": """SELECT device_id, event_name, event_json, event_datetime, event_timestamp,
                event_receive_datetime, event_receive_timestamp, os_name, app_version_name, copies FROM (
                  SELECT *, count(*) OVER w AS copies,
                         row_number() OVER (PARTITION BY device_id, event_name, event_json, event_datetime, event_timestamp
                           ORDER BY event_receive_datetime ASC NULLS LAST, os_name ASC NULLS LAST,
                                    app_version_name ASC NULLS LAST, event_receive_timestamp ASC NULLS LAST) AS rn
                  FROM app_events
                  WINDOW w AS (PARTITION BY device_id, event_name, event_json, event_datetime, event_timestamp))
                WHERE rn = 1""",
        "raw_input_load": """SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_read - rejected AS BIGINT) AS rows_kept,
                CAST(rejected AS BIGINT) AS rows_rejected FROM (
                  SELECT 'app_events' AS table_name, count(*) AS rows_read,
                         count(*) FILTER (WHERE device_id IS NULL OR event_datetime IS NULL) AS rejected FROM app_events
                  UNION ALL SELECT 'installs', count(*), count(*) FILTER (WHERE device_id IS NULL OR install_datetime IS NULL) FROM installs
                  UNION ALL SELECT 'tracker_clicks', count(*), count(*) FILTER (WHERE click_id IS NULL) FROM tracker_clicks
                  UNION ALL SELECT 'web_sessions', count(*), count(*) FILTER (WHERE date IS NULL) FROM web_sessions
                  UNION ALL SELECT 'ad_spend', count(*), count(*) FILTER (WHERE date IS NULL) FROM ad_spend
                  UNION ALL SELECT 'crm_orders', count(*), count(*) FILTER (WHERE id IS NULL OR date IS NULL OR status IS NULL) FROM crm_orders
                  UNION ALL SELECT 'spheres', count(*), count(*) FILTER (WHERE sphere_uuid IS NULL OR commission_rate IS NULL) FROM spheres)""",
    }
    return out


_DEFAULT = statements_for(FunnelConfig(as_of=DEFAULT_AS_OF))

INSTALL_SOURCE_MAP_SQL = _DEFAULT["install_source_map"]
CLICK_SOURCE_MAP_SQL = _DEFAULT["click_source_map"]
WEB_CONVERSION_SOURCE_MAP_SQL = _DEFAULT["web_conversion_source_map"]
WEB_VISIT_SOURCE_MAP_SQL = _DEFAULT["web_visit_source_map"]
CAMPAIGN_PLATFORM_MAP_SQL = _DEFAULT["campaign_platform_map"]
CLASSIFIER_DISAGREEMENTS_SQL = _DEFAULT["classifier_disagreements"]
UNCLASSIFIED_TRACKERS_SQL = _DEFAULT["unclassified_trackers"]
SOURCE_LABELS_SQL = _DEFAULT["source_labels"]
ATTRIBUTION_STATUS_SUMMARY_SQL = _DEFAULT["attribution_status_summary"]
REINSTALL_SUMMARY_SQL = _DEFAULT["reinstall_summary"]
FIRST_VS_LAST_INSTALL_SOURCE_SQL = _DEFAULT["first_vs_last_install_source"]
INSTALL_TO_BOOKING_LAG_SQL = _DEFAULT["install_to_booking_lag"]
CRM_CONFLICTS_SQL = _DEFAULT["crm_conflicts"]
UNTRACKED_ORDERS_SQL = _DEFAULT["untracked_orders"]
CONVERSIONS_WITHOUT_ORDER_SQL = _DEFAULT["conversions_without_order"]
COMMISSION_BY_SPHERE_MONTH_SQL = _DEFAULT["commission_by_sphere_month"]
PAYLOAD_PARSE_AUDIT_SQL = _DEFAULT["payload_parse_audit"]
DUPLICATE_EVENT_AUDIT_SQL = _DEFAULT["duplicate_event_audit"]
LATE_EVENT_ARRIVALS_SQL = _DEFAULT["late_event_arrivals"]
CONVERSION_NAME_LOOKALIKES_SQL = _DEFAULT["conversion_name_lookalikes"]
SPEND_DUPLICATES_SQL = _DEFAULT["spend_duplicates"]
TOP_EVENT_DEVICES_SQL = _DEFAULT["top_event_devices"]
SHARED_ORDER_IDS_SQL = _DEFAULT["shared_order_ids"]
DAILY_EVENT_VOLUME_SQL = _DEFAULT["daily_event_volume"]
CRM_STATUS_TRANSITIONS_SQL = _DEFAULT["crm_status_transitions"]
DAILY_DISTINCT_DEVICES_SQL = _DEFAULT["daily_distinct_devices"]
CANCELLATION_RATE_BY_SOURCE_SQL = _DEFAULT["cancellation_rate_by_source"]
SPHERE_MISMATCH_AUDIT_SQL = _DEFAULT["sphere_mismatch_audit"]
BOOKING_RESTATEMENT_SQL = _DEFAULT["booking_restatement"]
ORDER_FANOUT_AUDIT_SQL = _DEFAULT["order_fanout_audit"]
APP_SESSIONS_SQL = _DEFAULT["app_sessions"]
APP_STEP_FUNNEL_SQL = _DEFAULT["app_step_funnel"]
INSTALL_COHORT_RETENTION_SQL = _DEFAULT["install_cohort_retention"]
SHARED_ORDER_DEVICE_COMPONENTS_SQL = _DEFAULT["shared_order_device_components"]
SPEND_RESPONSE_MODEL_SQL = _DEFAULT["spend_response_model"]
ROUNDING_DRIFT_AUDIT_SQL = _DEFAULT["rounding_drift_audit"]
CHANNEL_EFFICIENCY_SQL = _DEFAULT["channel_efficiency"]
FIRST_INSTALL_UPSERT_SQL = _DEFAULT["first_install_upsert"]
CRM_ORDER_STATE_UPSERT_SQL = _DEFAULT["crm_order_state_upsert"]
CLEAN_APP_EVENTS_SQL = _DEFAULT["clean_app_events"]
RAW_INPUT_LOAD_SQL = _DEFAULT["raw_input_load"]
WEEKLY_CHANNEL_REPORT_SQL = _DEFAULT["weekly_channel_report"]
SPEND_WITHOUT_TRAFFIC_SQL = _DEFAULT["spend_without_traffic"]
FIRST_VS_LAST_TOUCH_BOOKINGS_SQL = _DEFAULT["first_vs_last_touch_bookings"]

"""Edge cases of the report on made-up rows: each scenario sits on its own day."""

import datetime as dt
from decimal import Decimal

from funnelcast.config import FunnelConfig
from funnelcast.operators.report import ReportFacts

from .feeds import DANCE, DANCE_UUID, event, install, spheres_rows, tables, ts

CFG = FunnelConfig(as_of=dt.date(2022, 12, 31))


def pay(order: str, sphere: str | None = DANCE) -> str:
    if sphere is None:
        return '{"id":"' + order + '"}'
    return '{"' + sphere + '":{"id":"' + order + '"}}'


def crm(order, day, status, total, sphere_uuid=DANCE_UUID, sourcetype="app"):
    return {"id": order, "date": ts(f"{day} 10:00:00"), "status": status, "sourcetype": sourcetype,
            "basesphere": sphere_uuid, "total": None if total is None else Decimal(total)}


def report(spark, **rows):
    rows.setdefault("spheres", spheres_rows())
    out = ReportFacts(tables(spark, **rows), CFG, report_window=True).funnel_report()
    return {(r["date"].isoformat(), r["source"], r["ad_category"], r["spheres"]): r.asDict() for r in out.collect()}


def test_repeated_event_counts_twice_with_revenue_twice(spark):
    e = event("d1", "2022-11-05 12:00:00", pay("200000000001"))
    got = report(
        spark,
        installs=[install("d1", "2022-11-01 08:00:00", "Яндекс.Директ app")],
        app_events=[e, dict(e)],
        crm_orders=[crm("200000000001", "2022-11-05", 10, "100")],
    )
    row = got[("2022-11-05", "Яндекс", "mobile", DANCE)]
    assert row["bookings"] == 2 and row["closed"] == 2 and row["closed_total"] == 200


def test_missing_event_timestamp_counts_booking_without_revenue(spark):
    got = report(
        spark,
        installs=[install("d1", "2022-11-01 08:00:00", "Яндекс.Директ app")],
        app_events=[event("d1", "2022-11-06 12:00:00", pay("200000000002"), with_ts=False)],
        crm_orders=[crm("200000000002", "2022-11-06", 10, "100")],
    )
    row = got[("2022-11-06", "Яндекс", "mobile", DANCE)]
    assert row["bookings"] == 1 and row["closed"] == 0 and row["total"] == 0


def test_install_without_timestamp_counts_zero_but_gives_source(spark):
    got = report(
        spark,
        installs=[install("d1", "2022-11-07 08:00:00", "Яндекс.Директ app", with_ts=False)],
        app_events=[event("d1", "2022-11-07 12:00:00", pay("200000000003"))],
    )
    row = got[("2022-11-07", "Яндекс", "mobile", DANCE)]
    assert row["installs"] == 0 and row["bookings"] == 1


def test_conflicting_and_repeated_crm_rows(spark):
    got = report(
        spark,
        installs=[install("d1", "2022-11-01 08:00:00", "Яндекс.Директ app")],
        app_events=[
            event("d1", "2022-11-08 12:00:00", pay("200000000004")),
            event("d1", "2022-11-08 13:00:00", pay("200000000005")),
        ],
        crm_orders=[
            # Closed twice on one day with different totals: the lowest commission row survives.
            crm("200000000004", "2022-11-08", 10, "100"),
            crm("200000000004", "2022-11-08", 10, "200"),
            # Cancelled twice on one day: both rows fall into one group and add up.
            crm("200000000005", "2022-11-08", 11, "100"),
            crm("200000000005", "2022-11-08", 11, "200"),
        ],
    )
    row = got[("2022-11-08", "Яндекс", "mobile", DANCE)]
    assert (row["closed"], row["closed_total"]) == (1, 100)
    assert (row["cancel"], row["cancel_total"]) == (2, 300)
    assert row["commission"] == 13  # 12.5 rounded half away from zero


def _many_copies(n: int, day: str):
    events = [event("d9", f"{day} 00:00:00", pay(f"3{i:011d}")) for i in range(n)]
    for i, e in enumerate(events):
        e["event_datetime"] = e["event_datetime"] + dt.timedelta(seconds=i)
        e["event_timestamp"] = e["event_timestamp"] + i
    clicks = [{"click_id": 1, "click_datetime": ts(f"{day} 09:00:00"), "tracker_name": "Яндекс.Директ app"}]
    return events, clicks


def test_one_click_over_many_rows_drifts(spark):
    for n, expected in ((150, 2), (300, 0)):
        day = "2022-11-09" if n == 150 else "2022-11-10"
        events, clicks = _many_copies(n, day)
        got = report(
            spark,
            installs=[install("d9", "2022-11-01 08:00:00", "Яндекс.Директ app")],
            app_events=events,
            tracker_clicks=clicks,
        )
        row = got[(day, "Яндекс", "mobile", DANCE)]
        assert row["clicks"] == expected
        assert row["bookings"] == n


def test_booking_without_category_splits_booking_and_revenue(spark):
    got = report(
        spark,
        installs=[install("d1", "2022-11-01 08:00:00", "Яндекс.Директ app")],
        app_events=[event("d1", "2022-11-11 12:00:00", pay("200000000006", sphere=None))],
        crm_orders=[crm("200000000006", "2022-11-11", 10, "1000")],
    )
    unknown = got[("2022-11-11", "Яндекс", "mobile", "Не определена")]
    priced = got[("2022-11-11", "Яндекс", "mobile", DANCE)]
    assert (unknown["bookings"], unknown["total"]) == (1, 0)
    assert (priced["bookings"], priced["total"], priced["commission"]) == (0, 1000, 125)


def test_lookalike_codes_get_a_label_but_no_paid_flag(spark):
    spend = [
        {"date": dt.date(2022, 11, 12), "source": "vk-ads", "campaign": "site", "clicks": 5, "cost": Decimal("10")},
        {"date": dt.date(2022, 11, 12), "source": "vk_ads", "campaign": "site", "clicks": 5, "cost": Decimal("10")},
    ]
    out = ReportFacts(tables(spark, ad_spend=spend, spheres=spheres_rows()), CFG, report_window=True).funnel_report()
    rows = sorted((r["source"], r["ad_no_ad"], r["cost"]) for r in out.collect())
    assert rows == [("Вконтакте", "Не реклама", 10), ("Вконтакте", "Реклама", 10)]


def test_status_transitions_brute_force(spark):
    from collections import Counter

    from funnelcast.operators.audits import crm_status_transitions
    from funnelcast.sources.schemas import SCHEMAS

    from .feeds import frame

    rows = [
        crm("o1", "2022-11-01", 1, "10"),
        crm("o1", "2022-11-01", 1, "10"),  # exact repeat, counted once
        crm("o1", "2022-11-02", 10, "10"),
        crm("o1", "2022-11-03", 11, "10"),
        crm("o2", "2022-11-01", None, "5"),
        crm("o2", "2022-11-01", 2, "5"),
        crm("o3", "2022-11-04", 10, None),
    ] + [crm("hot", f"2022-11-{1 + i % 28:02d}", [1, 2, 10][i % 3], str(i)) for i in range(300)]
    df = frame(spark, "crm_orders", rows)
    got = {(r["from_status"], r["to_status"]): (r["transitions"], r["orders"]) for r in crm_status_transitions(df).collect()}

    fields = SCHEMAS["crm_orders"].fieldNames()
    distinct = {tuple(r.get(f) for f in fields) for r in rows}
    by_id: dict = {}
    for r in distinct:
        by_id.setdefault(r[0], []).append(r)

    def key(r):
        # date, status, total, sourcetype, basesphere ascending, NULLs last
        return tuple((v is None, v) for v in (r[1], r[2], r[5], r[3], r[4]))

    want: Counter = Counter()
    ids: dict = {}
    for oid, rs in by_id.items():
        rs.sort(key=key)
        for a, b in zip(rs, rs[1:]):
            want[(a[2], b[2])] += 1
            ids.setdefault((a[2], b[2]), set()).add(oid)
    assert got == {k: (n, len(ids[k])) for k, n in want.items()}

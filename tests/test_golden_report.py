"""A hand-derived end-to-end report over a dozen made-up rows.

It exercises the install lookback and the earliest of two installs, a cancelled order, an
exactly repeated CRM row (counted twice, commission once), an install after its booking, a
booking without install, a too-short id, a non-booking event, a web order with two CRM rows
(its booking counted twice), an untracked order, spend before the report start and the
withheld ``as_of`` day.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from funnelcast.config import FunnelConfig
from funnelcast.operators import duckdb_sql
from funnelcast.operators.report import ReportFacts

from .compare import norm
from .feeds import DANCE, DANCE_UUID, PHOTO, PHOTO_UUID, event, install, spheres_rows, tables, ts

AS_OF = dt.date(2022, 11, 3)


def oid(n: int) -> str:
    return f"10000000000{n}"


def payload(sphere: str, order: str) -> str:
    return '{"' + sphere + '":{"id":"' + order + '"}}'


def feeds():
    return dict(
        installs=[
            install("d1", "2022-10-01 10:00:00", "Яндекс.Директ app"),
            install("d1", "2022-11-01 08:00:00", "myTarget"),
            install("d2", "2022-11-01 09:00:00", "Яндекс.Директ app"),
            install("d3", "2022-11-02 09:00:00", "Ritmo QR"),
        ],
        app_events=[
            event("d1", "2022-11-01 12:00:00", payload(DANCE, oid(1))),
            event("d1", "2022-11-01 13:00:00", payload(DANCE, oid(2))),
            event("d2", "2022-11-01 14:00:00", payload(PHOTO, oid(3))),
            event("d3", "2022-11-01 15:00:00", payload(DANCE, oid(4))),
            event("d4", "2022-11-01 16:00:00", payload(PHOTO, oid(5))),
            event("d2", "2022-11-01 17:00:00", payload(PHOTO, "123")),
            event("d2", "2022-11-01 18:00:00", "{}", name="open"),
        ],
        tracker_clicks=[
            {"click_id": i, "click_datetime": ts("2022-11-01 10:00:00"), "tracker_name": "Яндекс.Директ app"}
            for i in range(4)
        ]
        + [{"click_id": 9, "click_datetime": ts("2022-11-02 10:00:00"), "tracker_name": "vk_posev_jan"}],
        web_sessions=[
            {"date": dt.date(2022, 11, 1), "id": oid(6), "device_category": "desktop", "utm_source": "yandex", "traffic_source": "ad", "visits": 1},
            {"date": dt.date(2022, 11, 1), "id": None, "device_category": "desktop", "utm_source": "Yandex_cpc", "traffic_source": "ad", "visits": 9},
            {"date": dt.date(2022, 11, 1), "id": None, "device_category": "mobile", "utm_source": None, "traffic_source": "direct", "visits": 5},
            {"date": dt.date(2022, 11, 3), "id": None, "device_category": "mobile", "utm_source": None, "traffic_source": "direct", "visits": 7},
        ],
        ad_spend=[
            {"date": dt.date(2022, 11, 1), "source": "yandex", "campaign": "app_ios", "clicks": 20, "cost": Decimal("60.00")},
            {"date": dt.date(2022, 11, 1), "source": "yandex", "campaign": "app_android", "clicks": 10, "cost": Decimal("40.00")},
            {"date": dt.date(2022, 11, 1), "source": "yandex", "campaign": "site", "clicks": 12, "cost": Decimal("50.50")},
            {"date": dt.date(2022, 10, 20), "source": "mytarget", "campaign": "site", "clicks": 3, "cost": Decimal("9.49")},
        ],
        crm_orders=[
            {"id": oid(1), "date": ts("2022-11-01 10:00:00"), "status": 10, "sourcetype": "app", "basesphere": DANCE_UUID, "total": Decimal("1000")},
            {"id": oid(2), "date": ts("2022-11-01 10:00:00"), "status": 11, "sourcetype": "app", "basesphere": DANCE_UUID, "total": Decimal("400")},
            {"id": oid(3), "date": ts("2022-11-01 10:00:00"), "status": 10, "sourcetype": "app", "basesphere": PHOTO_UUID, "total": Decimal("500")},
            {"id": oid(3), "date": ts("2022-11-01 10:00:00"), "status": 10, "sourcetype": "app", "basesphere": PHOTO_UUID, "total": Decimal("500")},
            {"id": oid(5), "date": ts("2022-11-02 10:00:00"), "status": 10, "sourcetype": "app", "basesphere": PHOTO_UUID, "total": Decimal("2000")},
            {"id": oid(6), "date": ts("2022-11-01 10:00:00"), "status": 1, "sourcetype": "app", "basesphere": DANCE_UUID, "total": Decimal("300")},
            {"id": oid(6), "date": ts("2022-11-02 10:00:00"), "status": 10, "sourcetype": "app", "basesphere": DANCE_UUID, "total": Decimal("300")},
            {"id": oid(9), "date": ts("2022-11-01 10:00:00"), "status": 10, "sourcetype": "app", "basesphere": DANCE_UUID, "total": Decimal("9999")},
        ],
        spheres=spheres_rows(),
    )


UNK, UNK_S = "Не определено", "Не определена"
PAID, FREE = "Реклама", "Не реклама"
# date, source, ad_no_ad, ad_category, spheres, clicks, ad_clicks, installs, bookings, cost,
# cancel, closed, closed_total, cancel_total, total, commission
EXPECTED = [
    ("2022-11-01", "Яндекс", PAID, "mobile", DANCE, 3, 20, 1, 2, 67, 1, 1, 1000, 400, 1400, 125),
    ("2022-11-01", "Яндекс", PAID, "mobile", PHOTO, 1, 10, 0, 1, 33, 0, 2, 1000, 0, 1000, 50),
    ("2022-11-01", "Яндекс", PAID, "web", DANCE, 10, 12, 0, 2, 51, 0, 1, 300, 0, 600, 38),
    ("2022-11-01", "ritmo.example", FREE, "web QR", DANCE, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0),
    ("2022-11-01", UNK, FREE, UNK, PHOTO, 0, 0, 0, 1, 0, 0, 1, 2000, 0, 2000, 198),
    ("2022-11-01", "МайТаргет", PAID, "mobile", UNK_S, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ("2022-11-01", "Прямой переход", FREE, "web", UNK_S, 5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("2022-11-02", "ritmo.example", FREE, "web QR", UNK_S, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ("2022-11-02", "Вконтакте", PAID, "mobile", UNK_S, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("2022-10-20", "МайТаргет", PAID, "web", UNK_S, 0, 3, 0, 0, 9, 0, 0, 0, 0, 0, 0),
]
COLUMNS = [
    "date", "source", "ad_no_ad", "ad_category", "spheres", "clicks", "ad_clicks", "installs", "bookings",
    "cost", "cancel", "closed", "closed_total", "cancel_total", "total", "commission",
]


def expected_rows():
    return Counter(tuple(norm(v) for v in row) for row in EXPECTED)


def test_golden_report(spark):
    cfg = FunnelConfig(as_of=AS_OF)
    report = ReportFacts(tables(spark, **feeds()), cfg, report_window=True).funnel_report()
    assert report.columns == COLUMNS
    got = Counter(tuple(norm(r[c]) for c in COLUMNS) for r in report.collect())
    assert got == expected_rows()


def test_golden_report_sql_restatement(spark):
    cfg = FunnelConfig(as_of=AS_OF)
    con = duckdb.connect()
    for name, rows in feeds().items():
        t = tables(spark, **{name: rows}).table(name).toPandas()
        con.register(f"{name}_frame", t)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    rel = con.sql(duckdb_sql.statements_for(cfg)["funnel_report"])
    idx = [rel.columns.index(c) for c in COLUMNS]
    got = Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())
    assert got == expected_rows()


def test_empty_feeds_give_no_rows_and_full_schema(spark):
    report = ReportFacts(tables(spark), FunnelConfig(as_of=AS_OF), report_window=True).funnel_report()
    assert report.columns == COLUMNS
    assert report.count() == 0

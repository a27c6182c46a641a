"""Order, guest and web visit jobs: against their SQL on the sample feeds, and against rows worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest

from funnelcast.config import DEFAULT_CONFIG
from funnelcast.operators import calendar_days, web_journeys
from funnelcast.operators.installs import first_installs
from funnelcast.operators.traffic import daily_ad_spend
from funnelcast.plans.settings import job_config
from .feeds import DANCE, DANCE_UUID, PHOTO_UUID, event, frame, install, spheres_rows, tables, ts

CFG = replace(DEFAULT_CONFIG, as_of=dt.date(2023, 4, 1))
A, B, C = "100000000001", "100000000002", "100000000003"


def payload(order_id):
    return f'{{"{DANCE}":{{"id":"{order_id}"}}}}'


def crm(order_id, when, status, total="100.00", sphere=DANCE_UUID):
    return {"id": order_id, "date": ts(when), "status": status, "sourcetype": "app", "basesphere": sphere, "total": None if total is None else Decimal(total)}


def web(order_id, day, utm="yandex"):
    return {"date": dt.date.fromisoformat(day), "id": order_id, "device_category": "desktop", "utm_source": utm, "traffic_source": "ad", "visits": 1}


def hit(hit_id, client, when, utm=None, traffic="internal", order_id=None, device_id=None):
    return {"hit_id": hit_id, "client_id": client, "hit_datetime": ts(when), "page": "/", "utm_source": utm, "traffic_source": traffic, "order_id": order_id, "device_id": device_id}


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


@pytest.fixture
def shop(spark):
    """Two devices and a browser that book three orders, partly the same ones."""
    feeds = {
        "installs": [install("d1", "2022-11-01 10:00:00", "Telegram_Ads"), install("d2", "2022-11-02 10:00:00", " VK twiga "), install("d3", "2021-01-01 00:00:00", "x")],
        "app_events": [
            event("d1", "2022-11-05 12:00:00", payload(A)),
            event("d2", "2022-11-05 11:00:00", payload(A)),  # the earlier event of the day gets the order
            event("d1", "2022-11-07 12:00:00", payload(B)),  # the web booked it the day before
            event("d2", "2022-12-07 12:00:00", payload(C)),
            event("d4", "2022-12-08 12:00:00", "{}", name="other"),
        ],
        "web_sessions": [web(A, "2022-11-05"), web(B, "2022-11-06", "vk")],
        "crm_orders": [
            crm(A, "2022-11-05 12:00:00", 1),
            crm(A, "2022-11-09 12:00:00", 10, "200.00"),
            crm(B, "2022-11-06 12:00:00", 11),
            crm(C, "2022-12-07 12:00:00", 2, sphere="unknown"),
            crm(C, "2023-01-02 12:00:00", 10, sphere=PHOTO_UUID),
            crm("old", "2021-12-31 23:59:59", 10),
            crm("phone", "2022-12-01 00:00:00", 10, None),
        ],
        "spheres": spheres_rows(),
        "ad_spend": [{"date": dt.date(2022, 11, 3), "source": "tg_ads", "campaign": "android", "clicks": 1, "cost": Decimal("50.00")}],
        "tracker_clicks": [{"click_id": k, "click_datetime": ts("2022-11-01 00:00:00"), "tracker_name": n} for k, n in enumerate(["vk twiga", "VK  twiga", None])],
    }
    return lambda times=1: tables(spark, **{k: v * (1 if k in ("spheres", "ad_spend", "tracker_clicks") else times) for k, v in feeds.items()})


def test_order_book_carries_quiet_days(spark):
    rows = [
        crm(A, "2021-12-30 10:00:00", 1, "10.00"),
        crm(B, "2022-01-01 23:00:00", 1, None),
        crm(A, "2022-01-03 09:00:00", 2, "20.00"),
        crm(A, "2022-01-03 10:00:00", 1, "30.00"),  # back in its status by the end of the day
        crm(B, "2022-01-04 00:00:00", 11, "5.00"),
    ]
    found = by(calendar_days.daily_order_book(frame(spark, "crm_orders", rows * 2), CFG), "date", "status")
    row = lambda day, status: tuple(found[dt.date(2022, 1, day), status])[2:]
    assert row(1, 1) == (2, 10, 1)  # the order of 2021 was there before
    assert row(2, 1) == (2, 10, 0)
    assert row(3, 1) == (2, 30, 0) and (dt.date(2022, 1, 3), 2) not in found
    assert row(4, 1) == (1, 30, 0) and row(4, 11) == (1, 5, 1)
    assert tuple(found[dt.date(2023, 3, 31), 11])[2:] == (1, 5, 0) and max(found)[0] == dt.date(2023, 3, 31)


def test_empty_feed_is_missing_every_day(spark):
    days = [dt.date(2022, 10, 20) + dt.timedelta(days=k) for k in range(60)]
    counts = {**dict.fromkeys(days, 4), days[40]: 1, days[41]: 2, days[42]: 6, days[43]: 7}
    spend = [{"date": d, "source": "s", "cost": None} for d, n in counts.items() for _ in range(n)]
    t = tables(spark, ad_spend=spend)
    found = by(calendar_days.feed_day_check({n: t.table(n) for n in calendar_days.FEED_DAYS}, CFG), "table_name", "date")
    assert len(found) == 6 * 158 and {r.verdict for (n, _), r in found.items() if n != "ad_spend"} == {"missing"}
    assert [found["ad_spend", days[k]].verdict for k in (40, 41, 42, 43)] == ["thin", "ok", "ok", "heavy"]
    assert [found["ad_spend", days[k]].usual_rows for k in (5, 13, 14, 15, 40)] == [0.0, 0.0, 2.0, 4.0, 4.0]


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    hits = [
        hit(5, "c", "2023-01-01 10:00:00", "yandex", "ad"),
        hit(4, "c", "2023-01-01 10:30:00", "vk", "ad", order_id=A, device_id="d2"),
        hit(3, "c", "2023-01-01 11:00:00.000001", None, "direct", order_id=A),
        hit(2, "c", "2023-01-01 11:00:00.000001", None, "organic", device_id="d1"),
        hit(1, None, "2023-01-01 11:00:00", order_id=B),
    ]
    found = by(web_journeys.web_visits(frame(spark, "web_hits", hits), CFG), "visit_no")
    assert tuple(found[1])[4:] == (2, "yandex", 1, "d2")
    assert tuple(found[2])[4:] == (2, "organic", 0, "d1")


def lost_without(journeys, source):
    """Chance of a booking by repeated steps, where every step into ``source`` leads nowhere."""
    steps = {}
    for path in journeys:
        for a, b in zip(["start", *path], path, strict=False):
            steps.setdefault(a, []).append(b)
    chance = dict.fromkeys(steps, 0.0) | {"booked": 1.0, "lost": 0.0}
    for _ in range(3000):
        chance |= {a: sum(0 if b == source else chance[b] for b in to) / len(to) for a, to in steps.items()}
    return chance["start"]


def test_removal_effect_equals_walking_the_chain(spark):
    rng = np.random.default_rng(4)
    visits, journeys = [], []
    for client in range(60):
        path = []
        for no in range(1, rng.integers(2, 9)):
            source, booked = [None, "a", "b", "c"][rng.integers(4)], int(rng.random() < 0.2)
            visits.append((str(client), no, source, booked * 2))
            path.append(source or "NULL")
            if booked:
                journeys.append([*path, "booked"])
                path = []
        if path:
            journeys.append([*path, "lost"])
    df = spark.createDataFrame(visits, "client_id string, visit_no long, source string, bookings long")
    found = by(web_journeys.channel_removal_effect(df), "source")
    p = lost_without(journeys, "")
    effect = {s: 1 - lost_without(journeys, s or "NULL") / p for s in found}
    booked = sum(j[-1] == "booked" for j in journeys)
    for s, r in found.items():
        assert r.removal_effect == pytest.approx(effect[s]) and r.bookings == pytest.approx(booked * effect[s] / sum(effect.values()))
        assert r.visits == sum(v[2] == s for v in visits) and r.journeys == sum((s or "NULL") in j for j in journeys)
    nothing = web_journeys.channel_removal_effect(df.where("bookings = 0")).collect()
    assert {(r.removal_effect, r.bookings) for r in nothing} == {(None, None)}

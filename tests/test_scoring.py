"""Learned chances: good enough on the sample feeds, blind to later rows, and defined without history."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from funnelcast.operators import scoring
from funnelcast.operators.installs import first_installs
from funnelcast.sources.tables import FunnelTables

from .conftest import data_root


@pytest.fixture(scope="module")
def feeds(spark):
    return FunnelTables(spark, os.path.join(data_root(), "sf0.1"))


def risks(t, crm, events):
    return {r.id: r for r in scoring.order_cancellation_risk(crm, events, t.web_sessions, first_installs(t.installs)).collect()}


def test_cancellation_risk_is_no_worse_than_the_base_share_and_never_looks_ahead(spark, feeds):
    found = risks(feeds, feeds.crm_orders, feeds.app_events)
    known = [r for r in found.values() if r.outcome is not None]
    error = lambda column: sum((r[column] - r.outcome) ** 2 for r in known) / len(known)
    assert len(known) >= 200 and error("risk") <= 1.1 * error("base_share")
    # Made-up later rows: every order of 2023 ends cancelled and gets a booking event in April.
    later = feeds.crm_orders.where("date >= '2023-01-01'").select("id").distinct()
    crm = feeds.crm_orders.unionByName(later.select("id", F.expr("timestamp_ntz'2023-04-30'").alias("date"), F.lit(11).alias("status")), allowMissingColumns=True)
    changed = risks(feeds, crm, feeds.app_events.where("event_datetime < '2023-03-01'"))
    early = [k for k, r in found.items() if r.opened < dt.datetime(2023, 3, 1)]
    assert early and all(changed[k].outcome == 1 and changed[k].risk == pytest.approx(found[k].risk, abs=1e-6) for k in early)


def test_without_closed_orders_there_is_no_risk(spark, feeds):
    found = risks(feeds, feeds.crm_orders.where("date >= '2023-01-01'"), feeds.app_events.limit(0))
    assert found and {(r.risk, r.base_share) for r in found.values()} == {(None, None)}


def test_devices_that_book_come_first(spark, feeds):
    rows = sorted(scoring.device_booking_score(feeds.app_events, feeds.installs).collect(), key=lambda r: r.place)
    assert [r.place for r in rows] == list(range(1, len(rows) + 1))
    assert [(-r.score, r.device_id) for r in rows] == sorted((-r.score, r.device_id) for r in rows)
    won = {r.device_id: r.t for r in feeds.installs.where("install_datetime < '2023-03-01'").groupBy("device_id").agg(F.max("install_datetime"), F.min("install_datetime").alias("t")).collect()}
    newest = sorted(rows, key=lambda r: (-won.get(r.device_id, dt.datetime(1970, 1, 2)).timestamp(), r.device_id))
    tenth, share = -(-len(rows) // 10), sum(r.booked for r in rows) / len(rows)
    assert sum(r.booked for r in rows[:tenth]) >= 0.8 * sum(r.booked for r in newest[:tenth])
    assert sum((r.score - r.booked) ** 2 for r in rows) / len(rows) <= 1.1 * share * (1 - share)


def test_later_events_change_no_device_score(spark, sf001):
    t = FunnelTables(spark, sf001)
    score = lambda events, installs: {r.device_id: r.score for r in scoring.device_booking_score(events, installs).collect()}
    early = score(t.app_events.where("event_receive_datetime < '2023-03-01'"), t.installs.where("install_datetime < '2023-03-01'"))
    assert score(t.app_events, t.installs) == pytest.approx(early, abs=1e-6)

"""Streams over feeds that grow, arrive in any order or are replaced. Rows worked out by hand are made up for the tests."""

import datetime as dt
import os
import shutil
import tempfile
from dataclasses import replace

import pytest

from funnelcast.config import DEFAULT_CONFIG
from funnelcast.operators.analytics import BOOKING_START_EVENT
from funnelcast.operators.installs import first_installs
from funnelcast.plans import audits, funnel, streams, upserts
from funnelcast.sources.tables import FunnelTables
from funnelcast.streaming import bookings, jobs

from .compare import  rows_of_spark
from .feeds import DANCE, event, frame, ts

CFG = replace(DEFAULT_CONFIG, as_of=dt.date(2023, 4, 1))
A, B = "100000000001", "100000000002"

BATCH = {
    streams.streaming_daily_app_clicks: funnel.daily_app_clicks,
    streams.streaming_app_bookings: funnel.app_bookings,
    streams.streaming_event_attribution: funnel.attribute_events,
    streams.streaming_crm_order_state: upserts.crm_order_state_upsert,
    streams.streaming_late_arrivals: audits.late_event_arrivals,
}


def same(a, b) -> None:
    columns, rows = rows_of_spark(a)
    assert rows == rows_of_spark(b.select(*columns))[1]


@pytest.mark.parametrize("job", BATCH, ids=lambda f: f.__name__)
def test_a_replaced_file_is_read_again(spark, sf001, sf0001, job):
    folder = tempfile.mkdtemp(prefix="run-")
    for source in (sf0001, sf001):
        for name in ("app_events", "installs", "tracker_clicks", "crm_orders"):
            shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
        same(job(spark, folder), BATCH[job](spark, folder))


def test_events_follow_installs_that_arrive_later(spark, sf001):
    folder, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    events = spark.read.parquet(f"{sf001}/app_events.parquet").randomSplit([0.5, 0.5], seed=1)
    installs = spark.read.parquet(f"{sf001}/installs.parquet").randomSplit([0.3, 0.4, 0.3], seed=2)
    for k, part in enumerate(installs):
        if k < 2:
            events[k].write.mode("append").parquet(f"{folder}/app_events")
        part.write.mode("append").parquet(f"{folder}/installs")
        firsts = first_installs(FunnelTables(spark, folder).installs, CFG)
        same(jobs.run_event_attribution(spark, folder, firsts, out, CFG), funnel.attribute_events(spark, folder))


def booking(device, when, order_id=A):
    return event(device, when, f'{{"{DANCE}":{{"id":"{order_id}"}}}}')


class Feeds:
    """Feeds that grow file by file, and a stream's own folder."""

    def __init__(self, spark):
        self.spark, self.folder, self.out = spark, tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def add(self, **rows):
        for table, new in rows.items():
            frame(self.spark, table, new).write.mode("append").parquet(f"{self.folder}/{table}")


def test_bookings_wait_for_their_order_and_orders_for_their_booking(spark):
    feeds = Feeds(spark)
    run = lambda: {r.id: tuple(r)[1:] for r in bookings.run_booking_confirmation(spark, feeds.folder, feeds.out, CFG).collect()}
    crm = lambda order_id, when: {"id": order_id, "date": ts(when), "status": 1}
    feeds.add(app_events=[booking("d2", "2022-11-01 10:00:00")], crm_orders=[crm(B, "2022-11-01 10:00:00.500000")])
    assert run() == {A: (ts("2022-11-01 10:00:00"), "d2", None, None)}
    feeds.add(app_events=[booking("d3", "2022-11-01 10:00:01", B), booking("d1", "2022-11-01 10:00:00"), booking("d1", "2022-11-02 10:00:00")])
    assert run()[B] == (ts("2022-11-01 10:00:01"), "d3", ts("2022-11-01 10:00:00.500000"), -1)
    feeds.add(crm_orders=[crm(A, "2022-12-01 10:00:00"), crm(A, "2022-11-30 10:00:00"), crm("100000000003", "2022-11-30 10:00:00")])
    assert run()[A] == (ts("2022-11-01 10:00:00"), "d1", ts("2022-11-30 10:00:00"), 29 * 86400)
    assert len(run()) == 2  # nothing new, nothing doubled


def test_a_late_booking_withdraws_an_attempt(spark):
    feeds = Feeds(spark)
    run = lambda: sorted((r.device_id, str(r.started_at), r.returning) for r in bookings.run_abandoned_bookings(spark, feeds.folder, feeds.out, CFG).collect())
    begin = lambda device, when: event(device, when, None, name=BOOKING_START_EVENT)
    feeds.add(app_events=[begin("d1", "2022-11-01 10:00:00"), begin("d1", "2022-11-02 10:00:00"), begin("d2", "2022-11-01 10:00:00")])
    first = [("d1", "2022-11-01 10:00:00", False), ("d2", "2022-11-01 10:00:00", False)]
    assert run() == first
    feeds.add(app_events=[event("d9", "2022-11-03 09:59:59", None, name="other")])
    assert run() == first  # the second attempt is still open
    feeds.add(app_events=[event("d9", "2022-11-03 10:00:00", None, name="other"), booking("d2", "2022-11-02 09:59:59", "x"), booking("d1", "2022-11-02 09:59:00", "x")])
    assert run() == [("d1", "2022-11-02 10:00:00", True)]

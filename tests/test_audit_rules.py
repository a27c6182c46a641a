"""Audits whose main rule a few hand-written rows pin down. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from funnelcast.config import FunnelConfig
from funnelcast.operators import analytics, audits
from funnelcast.operators.installs import first_install_table

from .feeds import DANCE, PHOTO, event, install, tables, ts

CFG = FunnelConfig(as_of=dt.date(2022, 12, 31))


def rows(df) -> set:
    return set(map(tuple, df.collect()))


def test_fanout_lists_orders_that_multiply(spark):
    conversions = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "id string")
    crm = spark.createDataFrame([("a", Decimal(100)), ("a", Decimal(50)), ("b", Decimal(10)), ("d", Decimal(5))], "id string, total decimal(38,2)")
    assert rows(audits.order_fanout_audit(conversions, crm)) == {("a", 2, 2, 4, 300, 150)}


def test_category_pairs_count_conversions_and_orders(spark):
    schema = "id string, sphere string"
    booked = spark.createDataFrame([("a", DANCE), ("a", DANCE), ("b", None), ("c", PHOTO), ("x", PHOTO)], schema)
    crm = spark.createDataFrame([("a", PHOTO), ("b", PHOTO), ("c", PHOTO)], schema)
    assert rows(audits.sphere_mismatch_audit(booked, crm)) == {(DANCE, PHOTO, 2, 1), (None, PHOTO, 1, 1), (PHOTO, PHOTO, 1, 1)}


def test_untracked_orders_are_those_no_conversion_names(spark):
    def order(number, day, status, total):
        return {"id": number, "date": ts(f"{day} 10:00:00"), "status": status, "total": Decimal(total)}

    t = tables(
        spark,
        app_events=[event("d1", "2022-11-05 12:00:00", '{"x":{"id":"200000000001"}}')],
        web_sessions=[{"date": dt.date(2022, 11, 5), "id": "200000000002"}],
        crm_orders=[
            order("200000000001", "2022-11-05", 10, 1),
            order("200000000002", "2022-11-05", 10, 1),
            order("200000000003", "2022-11-02", 10, 100),
            order("200000000003", "2022-11-01", 1, 100),
            order("200000000004", "2021-12-20", 10, 1),
        ],
    )
    tracked = audits.tracked_order_ids(t.app_events, t.web_sessions, CFG)
    assert rows(audits.untracked_orders(t.crm_orders, tracked, CFG)) == {("200000000003", 2, dt.date(2022, 11, 1), True, 100)}


def test_retention_counts_each_device_once_a_week(spark):
    t = tables(
        spark,
        installs=[install("d1", "2022-11-02 08:00:00", "t"), install("d2", "2022-11-04 08:00:00", "t")],
        app_events=[event(d, f"{day} 09:00:00", None) for d, day in (
            ("d1", "2022-11-03"), ("d1", "2022-11-08"), ("d1", "2022-11-09"), ("d2", "2022-10-20"), ("d3", "2022-11-03"))],
    )
    monday = dt.date(2022, 10, 31)
    got = analytics.install_cohort_retention(first_install_table(t.installs, CFG), t.app_events)
    assert rows(got) == {(monday, 0, 2, 1), (monday, 1, 2, 1)}

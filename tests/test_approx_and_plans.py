"""Bounds of the approximate queries, schema enforcement, plan shape and input-order invariance."""

import contextlib
import io
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelcast.operators import audits
from funnelcast.operators.report import ReportFacts
from funnelcast.plans import analytics, funnel
from funnelcast.plans import audits as audit_jobs
from funnelcast.plans.settings import job_config
from funnelcast.sources.schemas import SCHEMAS, TABLE_NAMES
from funnelcast.sources.tables import FunnelTables, InputSchemaError, read_table, tables_from_frames

from .compare import rows_of_spark


def test_approx_distinct_devices_within_five_percent(spark, sf001):
    approx = {r["date"]: r["devices_estimate"] for r in analytics.approx_daily_distinct_devices(spark, sf001).collect()}
    exact = {r["date"]: r["devices"] for r in audit_jobs.daily_distinct_devices(spark, sf001).collect() if r["devices"] > 0}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_approx_lag_quantiles_within_rank_error(spark, sf001):
    lags = audit_jobs.booking_lags(audit_jobs._facts(spark, sf001)).collect()
    by_source: dict = {}
    for r in lags:
        by_source.setdefault(r["source"], []).append(r["lag"])
    for r in analytics.approx_booking_lag_quantiles(spark, sf001).collect():
        vs = by_source[r["source"]]
        assert r["conversions"] == len(vs)
        assert _rank_ok(vs, r["median_lag"], 0.5)
        assert _rank_ok(vs, r["p90_lag"], 0.9)


def test_approx_order_value_quantiles_within_rank_error(spark, sf001):
    t = FunnelTables(spark, sf001)
    from funnelcast.operators.orders import priced_crm_rows

    rows = priced_crm_rows(t.crm_orders, t.spheres, job_config(spark)).where("status = 10 AND total IS NOT NULL").distinct()
    by_sphere: dict = {}
    for r in rows.collect():
        by_sphere.setdefault(r["sphere"], []).append(r["total"])
    for r in analytics.approx_order_value_quantiles(spark, sf001).collect():
        vs = by_sphere[r["sphere"]]
        assert r["orders"] == len(vs)
        for col, q in (("p50_total", 0.5), ("p90_total", 0.9), ("p99_total", 0.99)):
            assert _rank_ok(vs, r[col], q)


def test_top_trackers_cover_heavy_names(spark, sf001):
    clicks = FunnelTables(spark, sf001).tracker_clicks.where("click_datetime IS NOT NULL")
    per = clicks.groupBy(F.trunc(F.to_date("click_datetime"), "month").alias("month"), "tracker_name").count()
    totals = {r["month"]: r["n"] for r in per.groupBy("month").agg(F.sum("count").alias("n")).collect()}
    got = {(r["month"], r["tracker_name"]): r["clicks_estimate"] for r in analytics.approx_top_trackers(spark, sf001).collect()}
    for r in per.where("tracker_name IS NOT NULL").collect():
        share = r["count"] / totals[r["month"]]
        key = (r["month"], r["tracker_name"])
        if share > 0.05:
            assert abs(got[key] - r["count"]) <= 0.005 * totals[r["month"]]
        if share < 0.04:
            assert key not in got


def test_forecast_follows_baseline_and_planned_spend(spark, sf001):
    import pandas as pd

    fc = analytics.booking_forecast(spark, sf001).toPandas()
    report = funnel.funnel_report(spark, sf001).toPandas()
    last = report["date"].max()
    days = sorted(fc["date"].unique())
    assert len(days) == 14 and (days[0] - last).days == 1
    assert (fc["forecast_bookings"] >= 0).all()
    # Weekday baselines recomputed by brute force from the report rows.
    daily = report.groupby(["date", "source", "ad_category"], as_index=False)["bookings"].sum()
    recent = daily[daily["date"] > last - pd.Timedelta(days=28)]
    for _, row in fc.sample(20, random_state=1).iterrows():
        same = recent[
            (recent["source"] == row["source"])
            & (recent["ad_category"] == row["ad_category"])
            & (pd.to_datetime(recent["date"]).dt.dayofweek == pd.Timestamp(row["date"]).dayofweek)
        ]
        assert abs(same["bookings"].sum() / 4 - row["baseline_bookings"]) < 1e-9
        expected = row["baseline_bookings"] + row["slope"] * (row["planned_cost"] - row["baseline_cost"])
        assert abs(row["forecast_bookings"] - max(0.0, expected)) < 1e-9
    # Where spend is booked for a forecast day, it is the planned cost.
    from funnelcast.functions import rules

    spend = FunnelTables(spark, sf001).ad_spend.where(F.col("date") > F.lit(last))
    if spend.count():
        booked = (
            spend.groupBy("date", rules.source_label("source").alias("source"), rules.campaign_platform("campaign").alias("ad_category"))
            .agg(F.sum("cost").alias("c"))
            .toPandas()
        )
        merged = fc.merge(booked, on=["date", "source", "ad_category"])
        assert ((merged["planned_cost"] - merged["c"].astype(float)).abs() < 1e-6).all()


def test_missing_table_and_type_mismatch_fail(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(InputSchemaError):
        read_table(spark, folder, "installs")
    # A feed whose visits column arrives as text is rejected (made-up rows).
    pq.write_table(
        pa.table({"date": pa.array([None], pa.date32()), "id": ["x"], "device_category": ["d"], "utm_source": ["u"], "traffic_source": ["t"], "visits": ["1"]}),
        os.path.join(folder, "web_sessions.parquet"),
    )
    with pytest.raises(InputSchemaError):
        read_table(spark, folder, "web_sessions")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_shape(spark, sf001):
    df = funnel.funnel_report(spark, sf001)
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "Exchange SinglePartition" not in plan
    # Filters reach the event scan and only the needed columns are read.
    facts = ReportFacts(FunnelTables(spark, sf001), job_config(spark), report_window=True)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        facts.conversion_groups().explain("formatted")
    text = buf.getvalue()
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "EqualTo(event_name," in pushed and "GreaterThanOrEqual(event_datetime," in pushed
    assert "event_receive_datetime" not in schema and "os_name" not in schema


def test_report_ignores_input_order_and_partitioning(spark, sf0001):
    base = FunnelTables(spark, sf0001)
    frames = {n: base.table(n).repartition(7, F.rand(3)) for n in SCHEMAS}
    shuffled = ReportFacts(tables_from_frames(spark, **frames), job_config(spark), report_window=True).funnel_report()
    plain = funnel.funnel_report(spark, sf0001)
    assert rows_of_spark(shuffled)[1] == rows_of_spark(plain)[1]


def test_null_profile_counts(spark, sf001):
    prof = {(r["table_name"], r["column_name"]): r for r in audit_jobs.null_and_range_profile(spark, sf001).collect()}
    ev = FunnelTables(spark, sf001).app_events
    r = prof[("app_events", "event_timestamp")]
    assert r["rows"] == ev.count()
    assert r["nulls"] == ev.where("event_timestamp IS NULL").count()
    assert r["distinct_values"] == ev.select("event_timestamp").dropna().distinct().count()
    assert r["min_value"] == str(ev.agg(F.min("event_timestamp")).first()[0])
    assert len(prof) == sum(len(SCHEMAS[name].fields) for name in TABLE_NAMES)


def test_lookalikes_exclude_the_exact_name(spark, sf001):
    names = [r["event_name"] for r in audits.conversion_name_lookalikes(FunnelTables(spark, sf001).app_events).collect()]
    assert "Бронирование успешно выполнено" not in names


BATCH_MODULES = ("funnel", "audits", "analytics")


def _batch_jobs():
    import importlib
    import inspect

    for mod_name in BATCH_MODULES:
        mod = importlib.import_module(f"funnelcast.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params == ["spark", "data_dir"]:
                yield f"{mod_name}.{name}", fn


@pytest.mark.parametrize("name,job", list(_batch_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_no_python_rows_or_cross_products(spark, sf0001, name, job):
    plan = _plan(job(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"


def test_attribution_keeps_every_event_row(spark, sf001):
    assert funnel.attribute_events(spark, sf001).count() == funnel.extract_event_fields(spark, sf001).count()


def test_allocated_shares_add_up_within_half_a_cent_per_copy(spark, sf001):
    blended = funnel.blend_facts(spark, sf001)
    allocated = funnel.allocate_fanout(spark, sf001)
    keys = ["date", "source", "ad_category"]
    for m in ("clicks", "ad_clicks", "installs", "cost"):
        orig = blended.where(F.col(m).isNotNull()).groupBy(*keys, m).agg(F.count(F.lit(1)).alias("n"))
        shares = (
            allocated.where(F.col(m).isNotNull())
            .groupBy(*keys)
            .agg(F.sum(m).alias("s"))
        )
        per_key = orig.groupBy(*keys).agg(F.sum(F.col(m).cast("decimal(38,2)")).alias("v"), F.sum("n").alias("n"))
        from funnelcast.operators.joins import join_null_safe

        j = join_null_safe(per_key, shares, keys)
        assert j.count() == per_key.count()
        bad = j.where(F.abs(F.col("s") - F.col("v")) > F.col("n") * F.lit(0.005))
        assert bad.count() == 0, m

"""Jobs that keep state go on where the last application ended, for feeds in any layout."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from funnelcast.operators.analytics import booking_forecast, shared_order_device_components
from funnelcast.plans import audits, funnel, streams, upserts
from funnelcast.plans.upserts import MAX_RANGES, _day_filter
from funnelcast.sources.tables import InputSchemaError

from .compare import rows_of_spark

JOBS = {
    "streams.streaming_daily_app_clicks": ("tracker_clicks", funnel.daily_app_clicks),
    "upserts.first_install_upsert": ("installs", None),
}
RUN = """
import sys
from funnelcast.__main__ import resolve
from funnelcast.session import build_session
spark = build_session("local[2]", **{"spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
print("ROWS", resolve(sys.argv[2])(spark, sys.argv[3]).count())
"""


def same(a, b) -> None:
    columns, rows = rows_of_spark(a)
    assert rows == rows_of_spark(b.select(*columns))[1]


def feed(spark, sf001: str, table: str) -> tuple[str, list]:
    """An empty feed folder and the feed's rows in two halves."""
    folder = tempfile.mkdtemp(prefix="run-")
    return folder, spark.read.parquet(f"{sf001}/{table}.parquet").randomSplit([0.5, 0.5], seed=4)


@pytest.mark.parametrize("job", JOBS)
def test_a_new_application_goes_on_from_the_kept_state(spark, sf001, job, monkeypatch):
    table, batch = JOBS[job]
    folder, (one, two) = feed(spark, sf001, table)
    base = tempfile.mkdtemp(prefix="run-")
    one.write.parquet(f"{folder}/{table}")
    done = subprocess.run([sys.executable, "-c", RUN, base, job, folder], capture_output=True, text=True, timeout=300)
    assert "ROWS" in done.stdout, done.stderr[-2000:]
    state = {f for _, _, files in os.walk(f"{base}/funnelcast") for f in files if f.startswith("part-")}
    two.write.mode("append").parquet(f"{folder}/{table}")
    spark.conf.set("spark.funnelcast.workDir", f"{base}/funnelcast")
    try:
        module, name = job.split(".")
        got = getattr({"streams": streams, "upserts": upserts}[module], name)(spark, folder)
        after = {f for _, _, files in os.walk(f"{base}/funnelcast") for f in files if f.startswith("part-")}
        assert state < after  # nothing was started afresh
        same(got, batch(spark, folder) if batch else upserts.first_install_upsert(spark, sf001))
    finally:
        spark.conf.unset("spark.funnelcast.workDir")


def test_streams_read_every_layout_and_fail_without_a_feed(spark, sf001):
    want = funnel.daily_app_clicks(spark, sf001)
    same(streams.streaming_daily_app_clicks(spark, sf001), want)
    folder, _ = feed(spark, sf001, "tracker_clicks")
    with pytest.raises(InputSchemaError):
        streams.streaming_daily_app_clicks(spark, folder)
    spark.read.parquet(f"{sf001}/tracker_clicks.parquet").repartition(3).write.parquet(f"{folder}/tracker_clicks.parquet")
    same(streams.streaming_daily_app_clicks(spark, folder), want)


def test_written_report_is_replaced_by_the_next_run(spark, sf0001):
    first = funnel.funnel_report(spark, sf0001)
    same(funnel.funnel_report(spark, sf0001), first)


def test_incremental_report_follows_the_as_of_day(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-")
    try:
        for day in ("2023-03-01", "2023-04-01", "2023-02-10"):
            spark.conf.set("spark.funnelcast.asOf", day)
            same(upserts.refresh_report(spark, sf0001, folder), funnel.funnel_report(spark, sf0001))
    finally:
        spark.conf.unset("spark.funnelcast.asOf")


def test_many_affected_days_make_a_short_filter(spark):
    start = dt.date(2015, 1, 1)
    days = [start + dt.timedelta(days=2 * k + (k > 1000)) for k in range(3000)]
    every = spark.range(7000).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    met = {r[0] for r in every.where(_day_filter(F.col("date"), days)).collect()}
    assert set(days) <= met and str(_day_filter(F.col("date"), days)).count(">=") <= MAX_RANGES


def test_long_chain_of_devices_is_one_group(spark):
    links = [(f"{k:04d}", f"o{k + j}") for k in range(400) for j in (0, 1)] + [("alone", "x")]
    got = shared_order_device_components(spark.createDataFrame(links, "device_id string, id string")).collect()
    assert len(got) == 400 and {(r.component_id, r.component_size) for r in got} == {("0000", 400)}


def test_every_channel_with_planned_spend_is_forecast(spark):
    report = spark.createDataFrame(
        [(dt.date(2023, 1, 1), "old", "web", 5, 10), (dt.date(2023, 3, 31), "now", "web", 7, 20)],
        "date date, source string, ad_category string, bookings long, cost long",
    )
    plan = spark.createDataFrame([(dt.date(2023, 4, 3), "old", "web", 9)], "date date, source string, ad_category string, cost long")
    got = booking_forecast(report, plan)
    assert {r.source for r in got.select("source").distinct().collect()} == {"old", "now"}
    assert got.count() == 28


def test_spend_before_the_report_window_is_no_alarm(spark, sf001):
    assert audits.spend_without_traffic(spark, sf001).agg(F.min("date")).first()[0] >= dt.date(2022, 10, 25)


@pytest.mark.parametrize(("job", "table"), [(upserts.first_install_upsert, "installs"), (upserts.crm_order_state_upsert, "crm_orders")])
def test_a_merge_reads_new_files_only_and_follows_replaced_ones(spark, sf001, job, table, monkeypatch):
    folder, (one, two) = feed(spark, sf001, table)
    read = []
    usable = {"installs": "install_batch", "crm_orders": "crm_batch"}[table]
    batch_of = getattr(upserts.merges, usable)
    monkeypatch.setattr(upserts.merges, usable, lambda df, *a: (read.append(len(df.inputFiles())), batch_of(df, *a))[1])
    one.coalesce(1).write.parquet(f"{folder}/{table}")
    job(spark, folder)
    two.coalesce(1).write.mode("append").parquet(f"{folder}/{table}")
    got = job(spark, folder)
    assert read == [1, 1]
    same(got, job(spark, sf001))
    one.limit(50).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}")
    assert job(spark, folder).count() == one.limit(50).select(one.columns[0]).distinct().count()

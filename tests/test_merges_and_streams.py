"""Batch merges, streams and the incremental report agree with one run over all rows."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from funnelcast.config import FunnelConfig
from funnelcast.operators.attribution import app_bookings
from funnelcast.operators.report import ReportFacts
from funnelcast.operators.traffic import daily_app_clicks
from funnelcast.plans import upserts
from funnelcast.sources.schemas import SCHEMAS
from funnelcast.sources.tables import FunnelTables
from funnelcast.streaming import jobs

from .compare import rows_of_spark

CFG = FunnelConfig(as_of=dt.date(2023, 4, 1))


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(a, b) -> None:
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b.select(*ca))
    assert ra == rb


def split_feed(src_dir: str, table: str, parts: int, seed: int = 1) -> str:
    """Copy one feed into ``parts`` shuffled files in a fresh folder (for streaming and batches)."""
    folder = scratch()
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(f"{folder}/{table}")
    for p in range(parts):
        pq.write_table(t.take(idx[p::parts]), f"{folder}/{table}/part-{p:03d}.parquet")
    return folder


def test_streamed_clicks_equal_batch_and_survive_restart(spark, sf001):
    folder = split_feed(sf001, "tracker_clicks", 5)
    out = scratch()
    first = jobs.run_daily_app_clicks(spark, folder, out, CFG)
    batch = daily_app_clicks(FunnelTables(spark, sf001).tracker_clicks, CFG)
    same(first, batch)
    # A restart over the same checkpoint with no new files changes nothing.
    same(jobs.run_daily_app_clicks(spark, folder, out, CFG), batch)


def test_streamed_bookings_with_late_file(spark, sf001):
    folder = split_feed(sf001, "app_events", 4, seed=9)
    late = f"{folder}/app_events/part-003.parquet"
    held = f"{scratch()}/part-003.parquet"
    os.rename(late, held)
    out = scratch()
    jobs.run_app_bookings(spark, folder, out, CFG)
    os.rename(held, late)
    final = jobs.run_app_bookings(spark, folder, out, CFG)
    same(final, app_bookings(FunnelTables(spark, sf001).app_events, CFG))


def _copy_feeds_as_folders(src_dir: str) -> str:
    folder = scratch()
    for name in SCHEMAS:
        os.makedirs(f"{folder}/{name}")
        pq.write_table(pq.read_table(f"{src_dir}/{name}.parquet"), f"{folder}/{name}/part-0.parquet")
    return folder


def _recomputed_days(state: str) -> list:
    import glob

    latest = sorted(glob.glob(f"{state}/recomputed_days/v=*"))[-1]
    return sorted(pq.read_table(latest).column("date").to_pylist())


def test_incremental_report_follows_changed_inputs(spark, sf0001):
    import pyarrow as pa

    feeds = _copy_feeds_as_folders(sf0001)
    state = scratch()
    cfg = upserts.job_config(spark)

    def full():
        return ReportFacts(FunnelTables(spark, feeds), cfg, report_window=True).funnel_report()

    same(upserts.refresh_report(spark, feeds, state), full())

    # Nothing new: no day is recomputed and the table stays the same.
    same(upserts.refresh_report(spark, feeds, state), full())
    assert _recomputed_days(state) == []

    # Late clicks for one day arrive as a new file (made-up copies of existing rows).
    clicks = pq.read_table(f"{feeds}/tracker_clicks/part-0.parquet").to_pandas()
    late_day = clicks["click_datetime"].dropna().dt.date.min()
    late = clicks[clicks["click_datetime"].dt.date == late_day]
    pq.write_table(pa.Table.from_pandas(late, preserve_index=False), f"{feeds}/tracker_clicks/part-1.parquet")
    same(upserts.refresh_report(spark, feeds, state), full())
    assert _recomputed_days(state) == [late_day]

    # A corrected CRM file replaces the old one: some orders change value.
    crm = pq.read_table(f"{feeds}/crm_orders/part-0.parquet")
    df = crm.to_pandas()
    df.loc[df.index[:10], "total"] = df.loc[df.index[:10], "total"].map(lambda v: None if v is None else v * 2)
    pq.write_table(pa.Table.from_pandas(df, schema=crm.schema, preserve_index=False), f"{feeds}/crm_orders/part-1.parquet")
    os.remove(f"{feeds}/crm_orders/part-0.parquet")
    same(upserts.refresh_report(spark, feeds, state), full())

    # A new install moves its device's bookings to another source.
    inst = pq.read_table(f"{feeds}/installs/part-0.parquet").to_pandas()
    extra = inst.head(3).copy()
    extra["install_datetime"] = extra["install_datetime"] - pd_offset(400)
    extra["install_timestamp"] = extra["install_timestamp"] - 400 * 86400
    extra["tracker_name"] = "Zalomir site"
    pq.write_table(pa.Table.from_pandas(extra, schema=pq.read_table(f"{feeds}/installs/part-0.parquet").schema, preserve_index=False), f"{feeds}/installs/part-1.parquet")
    same(upserts.refresh_report(spark, feeds, state), full())


def pd_offset(days: int):
    import pandas as pd

    return pd.Timedelta(days=days)

"""Jobs that write tables: typed loading with rejects, merged keyed tables, the cleaned event
table and the incrementally maintained report.

Written tables live under the work folder of the session (see ``settings``). They are never
overwritten in place: replacing means writing a new version, merging means committing a batch
(see ``sources.store``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import merges
from ..operators.report import ReportFacts
from ..sources.schemas import REQUIRED_COLUMNS, SCHEMAS, TABLE_NAMES
from ..sources.store import BatchLog, VersionedTable, list_data_files, subfolders
from ..sources.tables import FunnelTables, read_table, table_path, tables_from_frames
from .settings import job_config, run_dir, state_dir


def reject_reason(table: str):
    """Name of the first required column that is NULL, or NULL for a usable row."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS[table]])


def load_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the seven feeds with declared types; write kept and rejected rows; count both.

    Each feed is written once, partitioned into ``outcome=kept`` and ``outcome=rejected``; every
    written row also carries ``table_name`` and ``reject_reason`` (the first required column found
    NULL, NULL for kept rows), so rejects of all feeds can be read together. Counting reads only
    the required columns.
    """
    counts = None
    for name in TABLE_NAMES:
        df = read_table(spark, data_dir, name)
        reason = reject_reason(name)
        tagged = (
            df.withColumn("table_name", F.lit(name))
            .withColumn("reject_reason", reason)
            .withColumn("outcome", F.when(F.col("reject_reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")))
        )
        tagged.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_dir}/{name}")
        one = df.select(*REQUIRED_COLUMNS[name]).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_read"),
            F.count_if(reason.isNotNull()).cast("bigint").alias("rows_rejected"),
        )
        one = one.select(
            F.lit(name).alias("table_name"),
            "rows_read",
            (F.col("rows_read") - F.col("rows_rejected")).alias("rows_kept"),
            "rows_rejected",
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def raw_input_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows read, kept and rejected; kept and rejected rows are written."""
    return load_inputs(spark, data_dir, run_dir(spark, "raw_input_load"))


MERGED_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("length", T.LongType()), T.StructField("mtime", T.LongType())])


def merge_new_files(
    spark: SparkSession, data_dir: str, table: str, folder: str, columns: list[str], usable: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge the files of feed ``table`` that earlier runs have not seen into the rows kept under ``folder``; return all rows.

    Only new files are read. Where a merged file changed or is gone, its rows cannot be taken back out, and a
    new generation starts from the feed as it stands. File names are compared on Spark; only the new ones
    come to the driver. A run stopped between its two writes merges its files again, which changes nothing.
    """
    read_table(spark, data_dir, table)  # fails on a malformed feed
    listing = spark.createDataFrame(list_data_files(spark, table_path(data_dir, table)), MERGED_FILES)
    generation = len(subfolders(spark, folder)) or 1
    merged = BatchLog(spark, f"{folder}/generation={generation}/files")
    known = merged.read(schema=MERGED_FILES)
    if not known.join(listing, MERGED_FILES.names, "left_anti").isEmpty():
        generation += 1
        merged = BatchLog(spark, f"{folder}/generation={generation}/files")
        known = merged.read(schema=MERGED_FILES)
    store = merges.DistinctRowStore(spark, f"{folder}/generation={generation}/rows", columns)
    new = listing.join(known, MERGED_FILES.names, "left_anti").collect()
    if new:
        batch = max([*store.log.batch_ids(), *merged.batch_ids()], default=-1) + 1
        store.merge(usable(spark.read.schema(SCHEMAS[table]).parquet(*[r["path"] for r in new])), batch)
        merged.append(spark.createDataFrame(new, MERGED_FILES), batch)
    return store.rows(_schema(table, columns))


def first_install_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the install feed's new files into the device table kept from earlier runs, and return it."""
    cfg = job_config(spark)
    folder = state_dir(spark, "first_install_upsert", data_dir, cfg)
    rows = merge_new_files(spark, data_dir, "installs", folder, merges.INSTALL_ROW, lambda df: merges.install_batch(df, cfg))
    return merges.first_install_state(rows)


def crm_order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CRM feed's new files into the order table kept from earlier runs, and return it."""
    folder = state_dir(spark, "crm_order_state_upsert", data_dir)
    return merges.crm_order_state(merge_new_files(spark, data_dir, "crm_orders", folder, merges.CRM_ROW, merges.crm_batch))


def _schema(table: str, columns: list[str]):
    fields = {f.name: f for f in SCHEMAS[table].fields}
    return T.StructType([fields[c] for c in columns])


def clean_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated event table as a new version, partitioned by event day."""
    table = VersionedTable(spark, state_dir(spark, "clean_app_events", data_dir))
    # Ranges of (time, device) give each task a contiguous run of days, so a day is written as a few
    # files, while a day larger than one task is still split. Both are part of an event's identity,
    # so the deduplication needs no exchange of its own.
    events = FunnelTables(spark, data_dir).app_events.repartitionByRange("event_datetime", "device_id")
    cleaned = merges.clean_app_events(events).withColumn("event_day", F.to_date("event_datetime"))
    table.write(cleaned, partition_by=("event_day",))
    return table.read().select(*merges.EVENT_COLUMNS, "copies")


# ---------------------------------------------------------------------------------------------
# Incremental report

# For each feed, the keys through which its rows reach report days: the day itself, the device
# (its first install moves all of the device's bookings) or the order id (CRM rows move the
# revenue of every conversion day of the order).
FEED_KEYS: dict[str, dict[str, object]] = {
    "app_events": {"day": lambda: F.to_date("event_datetime")},
    "tracker_clicks": {"day": lambda: F.to_date("click_datetime")},
    "web_sessions": {"day": lambda: F.col("date")},
    "ad_spend": {"day": lambda: F.col("date")},
    "installs": {"day": lambda: F.to_date("install_datetime"), "device": lambda: F.col("device_id")},
    "crm_orders": {"id": lambda: F.col("id")},
    "spheres": {"all": lambda: F.lit("all")},
}
FILES_SCHEMA = "input string, path string, length bigint, mtime bigint"
KEYS_SCHEMA = "input string, path string, kind string, key string"


def _plain_path(path: str) -> str:
    """A file path without scheme or authority, so listings and row lineage compare equal."""
    import re
    from urllib.parse import unquote

    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", unquote(path))


def file_listing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Data files of every feed as a DataFrame, and a map from plain path to readable path."""
    rows, readable = [], {}
    for name in FEED_KEYS:
        for path, length, mtime in list_data_files(spark, table_path(data_dir, name)):
            rows.append((name, _plain_path(path), length, mtime))
            readable[_plain_path(path)] = path
    return spark.createDataFrame(rows, FILES_SCHEMA), readable


def file_keys(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Distinct (file, kind, key) of the rows in ``paths`` of feed ``name``."""
    if not paths:
        return spark.createDataFrame([], KEYS_SCHEMA)
    plain = F.regexp_replace(F.url_decode(F.input_file_name()), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rows = spark.read.schema(SCHEMAS[name]).parquet(*paths).withColumn("_file", plain)
    parts = [
        rows.select(F.lit(name).alias("input"), F.col("_file").alias("path"), F.lit(kind).alias("kind"), expr().cast("string").alias("key"))
        for kind, expr in FEED_KEYS[name].items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def affected_days(t: FunnelTables, changed_keys: DataFrame, cfg) -> list | None:
    """Report days reached by changed keys; ``None`` when every day must be rebuilt."""
    from ..operators import attribution

    if changed_keys.where(F.col("kind") == "all").limit(1).count():
        return None
    days = changed_keys.where(F.col("kind") == "day").select(F.to_date("key").alias("date"))
    devices = changed_keys.where(F.col("kind") == "device").select(F.col("key").alias("device_id")).distinct()
    ids = changed_keys.where(F.col("kind") == "id").select(F.col("key").alias("id")).distinct()
    conv = attribution.conversion_events(t.app_events, cfg).select("device_id", "id", F.to_date("event_datetime").alias("date"))
    dev_days = conv.join(devices, on="device_id", how="left_semi").select("date")
    id_days = conv.join(ids, on="id", how="left_semi").select("date")
    web_days = t.web_sessions.join(ids, on="id", how="left_semi").select("date")
    all_days = days.unionByName(dev_days).unionByName(id_days).unionByName(web_days).distinct()
    # Bounded by the calendar: at most one row per day of history.
    return sorted(r["date"] for r in all_days.collect() if r["date"] is not None)


MAX_RANGES = 64


def _day_filter(col, days: list[dt.date]):
    """``col`` (a date or timestamp) falls on one of ``days``, or on a day between two of them.

    The days are merged into at most ``MAX_RANGES`` ranges, closing the narrowest gaps first, so the
    condition stays short enough to reach the scan however many days there are.
    """
    if not days:
        return F.lit(False)
    gaps = sorted(range(1, len(days)), key=lambda k: days[k - 1] - days[k])[: MAX_RANGES - 1]
    cuts = [0, *sorted(k for k in gaps if days[k] - days[k - 1] > dt.timedelta(days=1)), len(days)]
    ranges = [(days[a], days[b - 1] + dt.timedelta(days=1)) for a, b in zip(cuts, cuts[1:], strict=False)]
    return reduce(or_, [(col >= F.lit(a).cast("timestamp_ntz")) & (col < F.lit(b).cast("timestamp_ntz")) for a, b in ranges])


def _report_rows(spark: SparkSession, report: VersionedTable, days: DataFrame) -> DataFrame:
    """The report: of every day in ``days`` (date, version), the rows that its version wrote."""
    versions = [r["version"] for r in days.select("version").distinct().collect()]
    parts = [
        report.read(v).join(F.broadcast(days.where(F.col("version") == v).select("date")), "date", "left_semi") for v in sorted(versions)
    ]
    return reduce(DataFrame.unionByName, parts) if parts else report.read()


def refresh_report(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Bring the report table under ``folder`` up to date with the feeds of ``data_dir``.

    The feeds' files are listed and compared with the listing of the last committed run: only new,
    changed and removed files are read, to collect the days, devices and order ids they touch
    (removed and changed files through the key index kept from earlier runs). Only report days reached
    by those keys are recomputed, from the rows of those days, and only they are written. A table of days
    says which version holds each day's rows. The listing also records the as-of day; when it
    moves, the days that it passes are recomputed or dropped.

    The listing, the key index, the report rows and the table of days are written under one version number,
    and a version counts only when all are complete, so a run stopped at any point is simply redone
    by the next one.
    """
    cfg = job_config(spark)
    t = FunnelTables(spark, data_dir)
    files_t, keys_t, report_t, days_t = tables = [VersionedTable(spark, f"{folder}/{n}") for n in ("files", "keys", "report", "days")]
    committed = sorted(set.intersection(*[set(table._versions()) for table in tables]))
    as_of = cfg.resolved_as_of()
    listing, readable = file_listing(spark, data_dir)
    listing = listing.union(spark.createDataFrame([("as_of", as_of.isoformat(), 0, 0)], FILES_SCHEMA))

    if committed:
        prev_files, prev_keys, prev_days = (table.read(committed[-1]) for table in (files_t, keys_t, days_t))
    else:
        prev_files, prev_keys = spark.createDataFrame([], FILES_SCHEMA), spark.createDataFrame([], KEYS_SCHEMA)
        prev_days = spark.createDataFrame([], "date date, version long")
    only_in = lambda one, other: [(r["input"], r["path"]) for r in one.join(other, listing.columns, "left_anti").collect()]
    fresh_files, gone_files = only_in(listing, prev_files), only_in(prev_files, listing)
    if committed and not fresh_files and not gone_files:
        return _report_rows(spark, report_t, prev_days)

    parts = [file_keys(spark, name, [readable[p] for (i, p) in fresh_files if i == name]) for name in FEED_KEYS]
    new_keys = reduce(DataFrame.unionByName, parts)
    gone = spark.createDataFrame(gone_files, "input string, path string")
    old_keys_of_gone = prev_keys.join(gone, on=["input", "path"], how="left_semi")
    kept_keys = prev_keys.join(gone, on=["input", "path"], how="left_anti")

    days = None if not committed else affected_days(t, new_keys.unionByName(old_keys_of_gone), cfg)
    if days is None:
        recomputed = ReportFacts(t, cfg, report_window=True).funnel_report()
        kept_days = prev_days.limit(0)
    else:
        before = dt.date.fromisoformat(prev_files.where("input = 'as_of'").first()["path"])
        first, last = sorted((before, as_of))
        days = sorted({*days, *(first + dt.timedelta(days=k) for k in range((last - first).days))})
        frames = {
            "app_events": t.app_events.where(_day_filter(F.col("event_datetime"), days)),
            "tracker_clicks": t.tracker_clicks.where(_day_filter(F.col("click_datetime"), days)),
            "web_sessions": t.web_sessions.where(_day_filter(F.col("date"), days)),
            "ad_spend": t.ad_spend.where(_day_filter(F.col("date"), days)),
            "installs": t.installs,
            "crm_orders": t.crm_orders,
            "spheres": t.spheres,
        }
        changed = F.broadcast(spark.createDataFrame([(d,) for d in days], "date date"))
        report = ReportFacts(tables_from_frames(spark, **frames), cfg, report_window=True).funnel_report()
        recomputed = report.join(changed, "date", "left_semi").select(report.columns)
        kept_days = prev_days.join(changed, "date", "left_anti")

    version = max([int(n[2:]) for table in tables for n in table._fs.children(table.path) if n.startswith("v=")], default=0) + 1
    listing.write.mode("errorifexists").parquet(files_t.version_path(version))
    kept_keys.unionByName(new_keys).write.mode("errorifexists").parquet(keys_t.version_path(version))
    recomputed.write.mode("errorifexists").parquet(report_t.version_path(version))
    written = report_t.read(version).select("date", F.lit(version).cast("long").alias("version")).distinct()
    kept_days.unionByName(written).coalesce(1).write.mode("errorifexists").parquet(days_t.version_path(version))
    changes = spark.createDataFrame([(d,) for d in (days or [])], "date date")
    changes.write.mode("errorifexists").parquet(f"{folder}/recomputed_days/v={version:010d}")
    return _report_rows(spark, report_t, days_t.read(version))


def funnel_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table kept up to date run after run (days recomputed only when their inputs change)."""
    # The as-of day is followed inside the state; any other change of the configuration starts anew.
    cfg = replace(job_config(spark), as_of=None)
    return refresh_report(spark, data_dir, state_dir(spark, "funnel_report_incremental", data_dir, cfg))

"""Structured Streaming versions of the funnel facts.

Every stream reads a feed folder as files arrive and keeps a checkpoint, so a restart resumes at
the last committed micro-batch. Results are committed through ``foreachBatch`` into a
``BatchLog`` keyed by the micro-batch id, which makes the sink idempotent: a micro-batch replayed
after a failure finds its batch committed and writes nothing, so rows are neither lost nor
doubled.

Two state strategies are used:

* running aggregates over small key spaces (daily clicks, daily arrival counts) use Spark's
  state store in update mode; each micro-batch emits the new totals of the keys it touched and
  the table is the latest total per key. No watermark is set: a click or event arriving weeks
  late still updates its day, and the state holds one row per day and dimension;
* counts over large key spaces (bookings per event time and device) are stateless: each
  micro-batch emits partial counts, and the table sums them. Partial counts add up exactly and
  need no state store at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import rules
from ..functions.dates import day, ts_on_or_after
from ..operators import attribution, audits
from ..operators.joins import bounded_broadcast
from ..operators.merges import CRM_ROW, DistinctRowStore, crm_batch, crm_order_state
from ..operators.staging import staged
from ..sources.schemas import SCHEMAS
from ..sources.store import BatchLog, is_file
from ..sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files of feed ``table`` in ``folder``, in any layout that ``read_table`` reads.

    The declared schema is enforced and a missing feed is an error. ``spark.funnelcast.maxFilesPerTrigger``
    limits the files of a micro-batch; by default a micro-batch takes all that have arrived.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    most = spark.conf.get("spark.funnelcast.maxFilesPerTrigger", None)
    if most:
        reader = reader.option("maxFilesPerTrigger", int(most))
    path = table_path(folder, table)
    if is_file(spark, path):
        parent, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def drain(query_builder, checkpoint: str) -> None:
    """Run a stream until it has read all that is there."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# -- daily app clicks: state store, update mode ------------------------------------------------

DAILY_CLICKS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("ad_category", T.StringType()),
        T.StructField("clicks", T.LongType()),
    ]
)


def daily_app_clicks_stream(clicks: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running clicks per day, click source and platform."""
    return (
        clicks.where(ts_on_or_after("click_datetime", cfg.report_start))
        .groupBy(
            day("click_datetime").alias("date"),
            rules.click_source("tracker_name", cfg).alias("source"),
            rules.tracker_platform("tracker_name", cfg).alias("ad_category"),
        )
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def latest_per_key(log: BatchLog, keys: list[str], schema: T.StructType) -> DataFrame:
    """The value columns of the newest batch for each key (the keyed table of an update log)."""
    rows = log.read(schema=schema, with_batch=True)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_daily_app_clicks(spark: SparkSession, folder: str, out_dir: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    log = BatchLog(spark, f"{out_dir}/table")
    stream = daily_app_clicks_stream(read_stream(spark, folder, "tracker_clicks"), cfg)
    drain(
        stream.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.append(df, bid)),
        f"{out_dir}/checkpoint",
    )
    return latest_per_key(log, ["date", "source", "ad_category"], DAILY_CLICKS_SCHEMA)


# -- late arrivals: state store, update mode ----------------------------------------------------

LATE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("events", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("very_late", T.LongType()),
        T.StructField("max_delay_seconds", T.LongType()),
    ]
)


def run_late_arrivals(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    log = BatchLog(spark, f"{out_dir}/table")
    stream = audits.late_event_arrivals(read_stream(spark, folder, "app_events"))
    drain(
        stream.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.append(df, bid)),
        f"{out_dir}/checkpoint",
    )
    return latest_per_key(log, ["date"], LATE_SCHEMA)


# -- app bookings: stateless partial counts ----------------------------------------------------

BOOKING_KEYS = ["event_datetime", "date", "sphere", "device_id", "device_category"]
BOOKINGS_SCHEMA = T.StructType(
    [
        T.StructField("event_datetime", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("sphere", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("bookings", T.LongType()),
    ]
)


def run_app_bookings(spark: SparkSession, folder: str, out_dir: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    log = BatchLog(spark, f"{out_dir}/partials")

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.append(attribution.app_bookings(batch, cfg), batch_id)

    events = read_stream(spark, folder, "app_events")
    drain(events.writeStream.foreachBatch(commit), f"{out_dir}/checkpoint")
    partials = log.read(schema=BOOKINGS_SCHEMA)
    return partials.groupBy(*BOOKING_KEYS).agg(F.sum("bookings").cast("bigint").alias("bookings")).select(
        "event_datetime", "date", "sphere", "device_id", "device_category", "bookings"
    )


# -- event attribution: stream-static join, file sink -------------------------------------------

INSTALL_COLUMNS = ["device_id", "install_timestamp", "source", "ad_category"]


def moved_devices(log: BatchLog, first_installs: DataFrame) -> DataFrame:
    """Note in ``log`` whose first install is not the one last noted, and return all devices noted after the first run."""
    now = first_installs.select(*INSTALL_COLUMNS)
    runs = log.batch_ids()
    if runs:
        known = latest_per_key(log, ["device_id"], now.schema)
        now = now.exceptAll(known.select(*INSTALL_COLUMNS))
    log.append(now, max(runs, default=-1) + 1)
    return log.read(with_batch=True).where(F.col("batch_id") > min(runs, default=0)).select("device_id").distinct()


def run_event_attribution(
    spark: SparkSession, folder: str, first_installs: DataFrame, out_dir: str, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Events attributed as they arrive. Those of devices whose first install changed since are attributed again.

    Few devices change from run to run, so the table itself stays as it was written, and only the rows of
    these devices meet the installs once more when it is read.
    """
    first_installs = staged(first_installs)
    moved = staged(moved_devices(BatchLog(spark, f"{out_dir}/installs"), first_installs))
    events = read_stream(spark, folder, "app_events")
    attributed = attribution.attribute_events(attribution.extract_event_fields(events, cfg), first_installs, cfg)
    drain(attributed.writeStream.format("parquet").option("path", f"{out_dir}/table"), f"{out_dir}/checkpoint")
    table = spark.read.schema(attributed.schema).parquet(f"{out_dir}/table")
    if moved.isEmpty():
        return table
    moved = bounded_broadcast(moved)
    again = table.join(moved, "device_id", "left_semi").drop("source", "ad_category", "first_t")
    return table.join(moved, "device_id", "left_anti").unionByName(attribution.attribute_events(again, first_installs, cfg))


# -- CRM order state: distinct-row store merged per micro-batch ---------------------------------


def run_crm_order_state(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    store = DistinctRowStore(spark, f"{out_dir}/rows", CRM_ROW)

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.merge(crm_batch(batch), batch_id)

    drain(read_stream(spark, folder, "crm_orders").writeStream.foreachBatch(commit), f"{out_dir}/checkpoint")
    fields = {f.name: f for f in SCHEMAS["crm_orders"].fields}
    return crm_order_state(store.rows(T.StructType([fields[c] for c in CRM_ROW])))

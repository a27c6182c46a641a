"""Streams that watch over bookings: those the CRM never confirms, and those that guests begin and leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.payload import is_valid_id
from ..operators.analytics import BOOKING_START_EVENT
from ..operators.attribution import conversion_events, valid_conversions
from ..operators.joins import lookup_join
from ..operators.sequencing import lag_and_running_sum
from ..sources.store import BatchLog, VersionedTable
from .jobs import drain, latest_per_key, read_stream

# -- bookings and their CRM rows: two streams, one state per order -------------------------------

_BOOKED = T.StructType([T.StructField("at", T.TimestampNTZType()), T.StructField("no_device", T.BooleanType()), T.StructField("device_id", T.StringType())])
_MATCH = T.StructType([T.StructField("id", T.StringType()), T.StructField("booked", _BOOKED), T.StructField("crm_at", T.TimestampNTZType())])


def matched_orders(app_events: DataFrame, crm_orders: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each order id, its first booking event and its first CRM row, whichever of them there are.

    Over streams this is a full outer join that waits for either side forever. Both sides are smallest values,
    so late and repeated rows only ever lower them, and the state is one short row for each order.
    """
    booked = F.struct(F.col("event_datetime").alias("at"), F.col("device_id").isNull().alias("no_device"), "device_id")
    bookings = valid_conversions(conversion_events(app_events, cfg), cfg).select("id", booked.alias("booked"), F.lit(None).cast("timestamp_ntz").alias("crm_at"))
    orders = crm_orders.where(is_valid_id("id", cfg.max_invalid_id_length)).select("id", F.lit(None).cast(_BOOKED).alias("booked"), F.col("date").alias("crm_at"))
    return bookings.unionByName(orders).groupBy("id").agg(F.min("booked").alias("booked"), F.min("crm_at").alias("crm_at"))


def booking_confirmations(matches: DataFrame) -> DataFrame:
    """The bookings among ``matches``, each with its CRM row's time and the wait for it, NULL while there is none."""
    wait = F.floor(F.timestamp_diff("MICROSECOND", F.col("booked.at"), F.col("crm_at")) / 1_000_000)
    return matches.where("booked is not null").select(
        "id", F.col("booked.at").alias("booked_at"), "booked.device_id", "crm_at", wait.cast("long").alias("wait_seconds")
    )


def run_booking_confirmation(spark: SparkSession, folder: str, out_dir: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    log = BatchLog(spark, f"{out_dir}/table")
    matches = matched_orders(read_stream(spark, folder, "app_events"), read_stream(spark, folder, "crm_orders"), cfg)
    drain(matches.writeStream.outputMode("update").foreachBatch(lambda df, batch: log.append(df, batch)), f"{out_dir}/checkpoint")
    return booking_confirmations(latest_per_key(log, ["id"], _MATCH))


# -- abandoned bookings ---------------------------------------------------------------------------

OPEN_HOURS = 24
_STEP = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("event_datetime", T.TimestampNTZType()), T.StructField("step", T.StringType())]
)
_ANY = "any"  # the latest event of a batch, of whatever name, which tells how far time has come


def booking_steps(app_events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Begun and completed bookings, each once, and one row for the latest event of all."""
    steps = app_events.where(F.col("event_name").isin(BOOKING_START_EVENT, cfg.conversion_event))
    steps = steps.select("device_id", "event_datetime", F.col("event_name").alias("step")).distinct()
    latest = app_events.agg(F.max("event_datetime").alias("event_datetime"))
    return steps.unionByName(latest.select(F.lit(None).cast("string").alias("device_id"), "event_datetime", F.lit(_ANY).alias("step")))


def abandoned_bookings(steps: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attempts to book that neither a booking nor another attempt followed within 24 hours.

    ``steps`` may repeat rows. Attempts that are not 24 hours old at the latest event are still open and left
    out. ``returning`` tells whether the device had booked before.
    """
    day = F.make_dt_interval(hours=F.lit(OPEN_HOURS))
    latest = steps.agg(F.max("event_datetime")).first()[0]
    once = steps.where(F.col("step") != _ANY).distinct().withColumn("is_attempt", F.col("step") == BOOKING_START_EVENT)
    # Newest first, and a booking after the attempt of the same instant: the row before is what came next.
    order = [F.col("event_datetime").desc(), F.col("is_attempt").asc()]
    told = lag_and_running_sum(once, ["device_id"], order, lag_of="event_datetime", lag_name="next_step")
    left = told.where(
        F.col("is_attempt")
        & (F.col("event_datetime") + day <= F.lit(latest).cast("timestamp_ntz"))
        & (F.col("next_step").isNull() | (F.col("next_step") >= F.col("event_datetime") + day))
    )
    first_booked = once.where(~F.col("is_attempt")).groupBy("device_id").agg(F.min("event_datetime").alias("first_booked"))
    return lookup_join(left, first_booked, "device_id").select(
        "device_id",
        F.col("event_datetime").alias("started_at"),
        F.coalesce(F.col("first_booked") < F.col("event_datetime"), F.lit(False)).alias("returning"),
    )


def run_abandoned_bookings(spark: SparkSession, folder: str, out_dir: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read the new events, keep their booking steps, and write the table of abandoned attempts anew.

    Only the steps are kept, a small part of all events. A late booking withdraws an attempt in the next table.
    """
    log, table = BatchLog(spark, f"{out_dir}/steps"), VersionedTable(spark, f"{out_dir}/table")
    events = read_stream(spark, folder, "app_events")
    drain(events.writeStream.foreachBatch(lambda df, batch: log.append(booking_steps(df, cfg), batch)), f"{out_dir}/checkpoint")
    return table.read(table.write(abandoned_bookings(log.read(schema=_STEP), cfg)))

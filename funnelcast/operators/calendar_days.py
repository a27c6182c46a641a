"""Results for every day of the calendar, also those on which nothing happened: the order book and the feed check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.dates import day, ts_before, ts_on_or_after
from .merges import crm_batch, crm_latest_key


def days_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row ``date`` for each day from ``first`` to ``last``, both included."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))


def daily_order_book(crm_orders: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many orders stood in each status at the end of every day, what they were worth, and how many had just entered it.

    An order changes the book only on days with rows of its own: it leaves the status that it had and enters
    the new one. These changes are added up over the calendar, so the work grows with the rows and not with
    orders times days. What lies before the history start opens the book as one change.
    """
    first, last = cfg.history_start, cfg.resolved_as_of() - dt.timedelta(days=1)
    opening = first - dt.timedelta(days=1)
    rows = crm_batch(crm_orders.where(ts_before("date", cfg.resolved_as_of())))
    states = rows.groupBy("id", F.greatest(day("date"), F.lit(opening)).alias("date")).agg(F.min(crm_latest_key()).alias("k"))
    # One row for a day at most, so an order's window is never longer than the calendar.
    before = F.lag(F.struct("status", "total")).over(Window.partitionBy("id").orderBy("date"))
    moves = states.select("id", "date", "k.row.status", "k.row.total").withColumn("left", before)
    enters = F.struct("status", "total", F.lit(1).alias("n"), (~F.col("left.status").eqNullSafe(F.col("status"))).cast("int").alias("new"))
    leaves = F.struct(F.col("left.status").alias("status"), F.col("left.total").alias("total"), F.lit(-1).alias("n"), F.lit(0).alias("new"))
    change = F.explode(F.when(F.col("left").isNull(), F.array(enters)).otherwise(F.array(enters, leaves)))
    changes = moves.select("date", change.alias("c")).select("date", "c.*").groupBy("date", "status").agg(
        F.sum("n").alias("orders"),
        F.sum(F.col("total") * F.col("n")).cast("decimal(38,2)").alias("total"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("n"))).alias("priced"),
        F.sum("new").alias("entered"),
    )
    grid = days_between(crm_orders.sparkSession, opening, last).crossJoin(F.broadcast(changes.select("status").distinct()))
    so_far = Window.partitionBy("status").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    book = grid.join(changes, ["date", "status"], "left").select(
        "date",
        "status",
        total("orders").alias("orders"),
        F.when(total("priced") > 0, total("total")).cast("decimal(38,2)").alias("total"),
        F.coalesce("entered", F.lit(0)).cast("long").alias("entered"),
    )
    return book.where((F.col("orders") > 0) & (F.col("date") >= F.lit(first)))


USUAL_DAYS = 28
#: The column that dates the rows of each feed.
FEED_DAYS = {
    "app_events": "event_datetime",
    "installs": "install_datetime",
    "tracker_clicks": "click_datetime",
    "web_sessions": "date",
    "ad_spend": "date",
    "crm_orders": "date",
}


def feed_day_check(feeds: dict[str, DataFrame], cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each feed and day of the report, whether the day looks missing, thin, heavy or ok beside the four weeks before.

    A day is thin below half of the usual number of rows and heavy above one and a half times it. The usual
    number is the median of the 28 days before, on which no rows count as 0. Each feed is read for its dates only.
    """
    spark = next(iter(feeds.values())).sparkSession
    first, last = cfg.report_start, cfg.resolved_as_of() - dt.timedelta(days=1)
    start = first - dt.timedelta(days=USUAL_DAYS)
    days = days_between(spark, start, last).withColumn("table_name", F.explode(F.array(*map(F.lit, feeds))))
    counts = None
    for name, feed in feeds.items():
        column = FEED_DAYS[name]
        dated = feed.where(ts_on_or_after(column, start) & ts_before(column, cfg.resolved_as_of()))
        one = dated.groupBy(day(column).alias("date")).agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        counts = one if counts is None else counts.unionByName(one)
    filled = days.join(counts, ["table_name", "date"], "left").select("table_name", "date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    weeks = Window.partitionBy("table_name").orderBy("date").rowsBetween(-USUAL_DAYS, -1)
    rows = F.col("rows")
    verdict = (
        F.when(rows == 0, "missing").when(rows < F.col("usual_rows") / 2, "thin").when(rows > F.col("usual_rows") * 1.5, "heavy").otherwise("ok")
    )
    # Days before the report only feed the medians; their own windows are too short to index.
    judged = filled.withColumn("sizes", F.sort_array(F.collect_list("rows").over(weeks))).where(F.col("date") >= F.lit(first))
    usual = (F.col("sizes")[USUAL_DAYS // 2 - 1] + F.col("sizes")[USUAL_DAYS // 2]) / F.lit(2.0)
    return judged.withColumn("usual_rows", usual).select("table_name", "date", "rows", "usual_rows", verdict.alias("verdict"))

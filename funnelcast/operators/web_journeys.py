"""Web journeys: hits split into visits, and what visits and installs contribute to orders."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions import rules
from ..functions.dates import day
from .installs import collapsed_installs
from .joins import join_null_safe
from .ledger import NO_CHANNEL
from .sequencing import lag_and_running_sum, session_numbers
from .staging import staged

VISIT_GAP_SECONDS = 1800
TOUCH_DAYS = 30


def web_visits(web_hits: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of each browser: a pause of more than ``gap_seconds`` begins a new one.

    A visit takes its source from its first hit. An order counts as booked in the visit that names it first
    among all hits, so a confirmation page that is opened again adds nothing. Hits without a client id are
    left out. Hits are summed up per client and instant before the visits are numbered.
    """
    hits = web_hits.where("client_id is not null")
    first = hits.where("order_id is not null").groupBy("order_id").agg(F.min(F.struct("hit_datetime", "hit_id", "client_id")).alias("f"))
    booked = first.select("f.client_id", "f.hit_datetime", F.lit(1).alias("booked"))
    opens = F.struct("hit_id", "utm_source", "traffic_source").alias("opens")
    rows = hits.select("client_id", "hit_datetime", F.lit(1).alias("n"), opens, "device_id").unionByName(booked, allowMissingColumns=True)
    moments = rows.groupBy("client_id", "hit_datetime").agg(
        F.sum("n").alias("n"), F.min("opens").alias("opens"), F.min("device_id").alias("device_id"), F.sum("booked").alias("booked")
    )
    numbered = session_numbers(moments, ["client_id"], "hit_datetime", gap_seconds, name="visit_no")
    visits = numbered.groupBy("client_id", "visit_no").agg(
        F.min("hit_datetime").alias("started"),
        F.max("hit_datetime").alias("ended"),
        F.sum("n").alias("hits"),
        F.min(F.struct("hit_datetime", "opens"))["opens"].alias("opens"),
        F.coalesce(F.sum("booked"), F.lit(0)).cast("long").alias("bookings"),
        F.min("device_id").alias("device_id"),
    )
    source = rules.web_visit_source(F.col("opens.utm_source"), F.col("opens.traffic_source"), cfg)
    return visits.select("client_id", "visit_no", "started", "ended", "hits", source.alias("source"), "bookings", "device_id")


def _touches(orders: DataFrame, touches: DataFrame, key: str) -> DataFrame:
    """``touches`` (per ``key``, day, source and platform) that fall in the 30 days up to each order's booking.

    Both sides meet by key and month-long span, so a key with a long history meets an order only around its day.
    """
    span = lambda date: F.floor(F.unix_date(date) / (TOUCH_DAYS + 1))
    near = F.array_distinct(F.array(span(F.date_sub("booked_on", TOUCH_DAYS)), span(F.col("booked_on"))))
    wanted = orders.select("id", "booked_on", key, F.explode(near).alias("span"))
    dated = touches.withColumn("span", span(F.col("day")))
    within = F.col("day").between(F.date_sub("booked_on", TOUCH_DAYS), F.col("booked_on"))
    return wanted.join(dated, [key, "span"]).where(within).select("id", "source", "ad_category", "n")


def order_touch_credit(
    ledger: DataFrame, visits: DataFrame, web_hits: DataFrame, installs: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each closed order's commission, shared equally among the visits and installs of the 30 days that led to it.

    An order's browsers are those that name it or its app device. All orders of a device share what the device's
    browsers did, which is therefore summed up once per device and day; browsers that only name the order
    are added for that order. An order that nothing led to goes to its ledger source.
    """
    orders = staged(
        ledger.where((F.col("status") == cfg.closed_status) & (F.col("channel") != NO_CHANNEL)).select(
            "id", "booked_on", "device_id", "commission", F.struct("source", "ad_category").alias("own")
        )
    )
    daily = visits.groupBy("client_id", day("started").alias("day"), "source").agg(F.count(F.lit(1)).alias("n"))
    daily = staged(daily.withColumn("ad_category", F.lit(cfg.platform_web)))
    named = web_hits.where("client_id is not null")
    of_device = named.where("device_id is not null").select("device_id", "client_id").distinct()
    browsing = of_device.join(daily, "client_id").select("device_id", "day", "source", "ad_category", "n")
    installed = collapsed_installs(installs, cfg).where("device_id is not null").select(
        "device_id",
        day("install_datetime").alias("day"),
        rules.install_source("tracker_name", cfg).alias("source"),
        rules.tracker_platform("tracker_name", cfg).alias("ad_category"),
        F.lit(1).cast("long").alias("n"),
    )
    by_device = browsing.unionByName(installed).groupBy("device_id", "day", "source", "ad_category").agg(F.sum("n").alias("n"))
    of_order = named.where("order_id is not null").select(F.col("order_id").alias("id"), "client_id").distinct().join(orders, "id")
    only_order = of_order.join(of_device, ["device_id", "client_id"], "left_anti")

    found = _touches(orders.where("device_id is not null"), by_device, "device_id").unionByName(_touches(only_order, daily, "client_id"))
    counted = found.groupBy("id", "source", "ad_category").agg(F.sum("n").alias("touches"))
    alone = orders.join(counted.select("id").distinct(), "id", "left_anti").select("id", "own.*", F.lit(1).cast("long").alias("touches"))
    credits = staged(counted.unionByName(alone))
    totals = credits.groupBy("id").agg(F.sum("touches").alias("all"))
    share = F.col("touches") / F.col("all")
    return credits.join(totals, "id").join(orders.select("id", "commission"), "id").select(
        "id", "source", "ad_category", "touches", share.alias("share"), (F.col("commission").cast("double") * share).alias("commission")
    )


def removal_effects(steps: dict[tuple[int, int], int], booked: dict[int, int], started: dict[int, int], leaving: dict[int, int]) -> np.ndarray:
    """For each source, the share of bookings that would be lost if every step into it led nowhere.

    ``steps`` counts steps between sources, ``booked`` those that end in a booking, ``started`` first steps and
    ``leaving`` all steps that leave a source. Expected visits before the end (the inverse of I - Q) give
    the chance of ever reaching a source; times the chance of booking from there, this is what is lost.
    """
    k = len(leaving)
    out = np.array([leaving[i] for i in range(k)], float)
    between = np.zeros((k, k))
    for (a, b), n in steps.items():
        between[a, b] = n
    first = np.array([started.get(i, 0) for i in range(k)], float)
    ends = np.array([booked.get(i, 0) for i in range(k)], float) / out
    expected = np.linalg.inv(np.eye(k) - between / out[:, None])
    reached = first / first.sum() @ expected / expected.diagonal()
    from_there = expected @ ends
    return reached * from_there / (first / first.sum() @ from_there)


def channel_removal_effect(visits: DataFrame) -> DataFrame:
    """How many bookings each source is worth: what would be lost without it, over all web journeys.

    A journey is a browser's visits up to and including one with a booking; what is left after the last booking
    ends without. Steps between sources are counted on Spark. The counts, one for each pair of sources that
    follow each other, go to the driver, where the chain is solved; sources are channels, not single pages.
    """
    booked = F.col("bookings") > 0
    rows = visits.select("client_id", "visit_no", "source", F.struct("source", booked.alias("booked")).alias("visit"))
    told = staged(
        lag_and_running_sum(
            rows, ["client_id"], [F.col("visit_no").asc()], lag_of="visit", sum_of=F.col("visit.booked").cast("long"), lag_name="before", sum_name="ended"
        ).select(
            "client_id",
            "source",
            F.col("visit.booked").alias("booked"),
            (F.col("before").isNull() | F.col("before.booked")).alias("first"),
            F.col("before.source").alias("origin"),
            (F.col("ended") - F.col("visit.booked").cast("long")).alias("journey"),
        )
    )
    per_journey = told.groupBy("source", "client_id", "journey").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("booked").alias("booked"), F.count_if("first").alias("started")
    )
    per_source = staged(
        per_journey.groupBy("source").agg(
            F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("journeys"), F.sum("booked").alias("booked"), F.sum("started").alias("started")
        )
    )
    sources = per_source.collect()
    place = {r["source"]: k for k, r in enumerate(sources)}
    pairs = told.where(~F.col("first")).groupBy("origin", "source").agg(F.count(F.lit(1)).alias("n")).collect()
    all_booked = sum(r["booked"] for r in sources)
    effects = np.zeros(0)
    if all_booked:
        of = lambda column: {place[r["source"]]: r[column] for r in sources}
        effects = removal_effects({(place[r["origin"]], place[r["source"]]): r["n"] for r in pairs}, of("booked"), of("started"), of("visits"))
    weight = effects.sum()
    worth = [(r["source"], float(e), float(all_booked * e / weight)) for r, e in zip(sources, effects, strict=False)]
    found = visits.sparkSession.createDataFrame(worth, "source string, removal_effect double, bookings double")
    return join_null_safe(per_source.select("source", "visits", "journeys"), found, ["source"], "left")

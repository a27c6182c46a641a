"""Chances learned from history: that a new order is cancelled, and that a device books in the next month.

Both learn a logistic regression on Spark from earlier cases whose outcome is known, and describe a case only by
what was known on its day, so that no score looks ahead.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.dates import day, ts_before
from .analytics import BOOKING_START_EVENT
from .attribution import conversion_events, valid_conversions
from .conversions import web_conversions
from .joins import lookup_join
from .ledger import nulls_last
from .merges import crm_batch, crm_latest_key
from .sequencing import number_within
from .staging import staged


STRENGTHS = (10.0, 1.0, 0.1, 0.01, 0.001)  # of regularisation, the strongest first
CLEARLY_BETTER = 0.99  # share of the error that a weaker one must get below


def _model(known: DataFrame, numbers: list[str], kinds: list[str], strength: float) -> PipelineModel:
    stages = []
    if kinds:
        coded, ones = [f"{k}_code" for k in kinds], [f"{k}_is" for k in kinds]
        stages = [StringIndexer(inputCols=kinds, outputCols=coded, handleInvalid="keep"), OneHotEncoder(inputCols=coded, outputCols=ones)]
        numbers = [*numbers, *ones]
    stages += [
        VectorAssembler(inputCols=numbers, outputCol="features"),
        LogisticRegression(regParam=strength, probabilityCol="chances", maxIter=50),
    ]
    return Pipeline(stages=stages).fit(known)


def learned_chance(cases: DataFrame, known: DataFrame, key: str, numbers: list[str], kinds: list[str]) -> DataFrame:
    """``cases`` with ``chance``, learned from ``known`` (whose ``label`` is 0 or 1), and ``base``, the share of 1 in it.

    ``numbers`` and ``kinds`` are the columns that describe a case. A kind that was never learned counts as one of
    its own. How far the model may leave the base share is tried out on a fifth of the known cases, drawn by ``key``: it
    may only as far as that clearly helps. Where all known cases ended alike, the chance is their share;
    without any, both are NULL.
    """
    n, base = known.agg(F.count("label"), F.avg("label")).first()
    if n == 0 or base in (0.0, 1.0):
        share = F.lit(base).cast("double")
        return cases.withColumn("chance", share).withColumn("base", share)
    chance = vector_to_array("chances")[1]
    tried = F.pmod(F.xxhash64(key), F.lit(5)) == 0
    learn, test = known.where(~tried), known.where(tried)
    best, least = STRENGTHS[0], float("inf")
    if learn.select("label").distinct().count() == 2:
        for strength in STRENGTHS:
            error = _model(learn, numbers, kinds, strength).transform(test).agg(F.avg((chance - F.col("label")) ** 2)).first()[0]
            if error is not None and error < least * CLEARLY_BETTER:
                best, least = strength, error
    scored = _model(known, numbers, kinds, best).transform(cases)
    return scored.select(*cases.columns, chance.alias("chance"), F.lit(base).alias("base"))


# -- orders ---------------------------------------------------------------------------------------

NEW_STATUS = 1
NO_SOURCE, OTHER_SOURCE = "none", "other"


def _known_source(source: Column, cfg: FunnelConfig) -> Column:
    """One of the report's source codes; free text would give the model a column for each spelling."""
    codes = [code for code, _ in cfg.source_labels]
    return F.when(source.isin(*codes), source).when(source.isNull(), NO_SOURCE).otherwise(OTHER_SOURCE)


def _origin_at_opening(orders: DataFrame, app_events: DataFrame, web_sessions: DataFrame, first_installs: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """``orders`` (id, opened, ...) with ``app_source`` and ``web_source``, as far as rows up to the opening day tell."""
    booked = valid_conversions(conversion_events(app_events, cfg), cfg).groupBy("id").agg(
        F.min(F.struct("event_datetime", *nulls_last("device_id"))).alias("b")
    )
    web = web_conversions(web_sessions, cfg).groupBy("id").agg(F.min(F.struct("date", *nulls_last("source"))).alias("w"))
    known = orders.join(booked, "id", "left").join(web, "id", "left")
    opened = day("opened")
    known = known.withColumn("device_id", F.when(day("b.event_datetime") <= opened, F.col("b.device_id")))
    # A device whose first install has no timestamp could get another first install later on.
    origin = first_installs.where("install_timestamp is not null").select("device_id", "install_datetime", F.col("source").alias("installed_from"))
    known = lookup_join(known, origin, "device_id")
    app = F.when(day("install_datetime") <= opened, F.col("installed_from"))
    app = F.when(F.col("device_id").isNull(), NO_SOURCE).otherwise(F.coalesce(_known_source(app, cfg), F.lit(OTHER_SOURCE)))
    return known.select(*orders.columns, app.alias("app_source"), _known_source(F.when(F.col("w.date") <= opened, F.col("w.source")), cfg).alias("web_source"))


def order_cancellation_risk(
    crm_orders: DataFrame,
    app_events: DataFrame,
    web_sessions: DataFrame,
    first_installs: DataFrame,
    since: dt.date = dt.date(2023, 1, 1),
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The chance that an order opened on or after ``since`` ends cancelled, from what its opening day tells.

    Learned from orders that were closed or cancelled before ``since``. An order is described by its opening row and by
    the app booking and web session that name it, as far as they are dated up to that day. ``base_share`` is the
    learned orders' share of cancelled ones, ``outcome`` what the order has come to by now.
    """
    opening = F.struct("date", *nulls_last("status", "total", "sourcetype", "basesphere"))
    orders = crm_batch(crm_orders).groupBy("id").agg(
        F.min(opening).alias("o"),
        F.min(F.when(ts_before("date", since), crm_latest_key()))["row"]["status"].alias("then"),
        F.min(crm_latest_key())["row"]["status"].alias("now"),
    )
    ended = lambda status: F.when(F.col(status) == cfg.cancelled_status, 1).when(F.col(status) == cfg.closed_status, 0)
    filled = lambda text: F.when(text != "", text).otherwise(NO_SOURCE)
    orders = orders.where(F.col("o.status") == NEW_STATUS).select(
        "id",
        F.col("o.date").alias("opened"),
        F.col("o.total").alias("total"),
        F.when(ts_before("o.date", since), ended("then")).alias("label"),
        ended("now").alias("outcome"),
        F.log1p(F.greatest(F.coalesce(F.col("o.total").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("size"),
        F.col("o.total").isNull().cast("double").alias("unpriced"),
        filled(F.col("o.sourcetype")).alias("entry"),
        filled(F.lower("o.basesphere")).alias("category"),
        F.dayofweek("o.date").cast("string").alias("weekday"),
        F.floor(F.hour("o.date") / 6).cast("string").alias("quarter"),
    )
    described = staged(_origin_at_opening(orders, app_events, web_sessions, first_installs, cfg))
    kinds = ["entry", "category", "weekday", "quarter", "app_source", "web_source"]
    new = described.where(~ts_before("opened", since))
    scored = learned_chance(new, described.where("label is not null"), "id", ["size", "unpriced"], kinds)
    return scored.select("id", "opened", "total", F.col("chance").alias("risk"), F.col("base").alias("base_share"), F.col("outcome").cast("int").alias("outcome"))


# -- devices --------------------------------------------------------------------------------------

AHEAD_DAYS = 30
LEARNING_MONTHS = 3  # earlier months that are learned from
_LONG_AGO = 90  # days after which it no longer matters how long ago something was


def _device_features(days: DataFrame, installs: DataFrame, on: dt.date) -> DataFrame:
    """Every device known before day ``on``, described by its events and installs before it.

    ``days`` has one row per device, day of the event and day on which it had been received.
    """
    ago = F.datediff(F.lit(on), "day")
    seen = days.where((F.col("day") < F.lit(on)) & (F.col("received") < F.lit(on)))
    count = lambda column, within: F.log1p(F.coalesce(F.sum(F.when(ago <= within, F.col(column))), F.lit(0))).alias(f"{column}_{within}")
    freshness = lambda what: F.exp(-F.least(F.coalesce(F.min(what), F.lit(_LONG_AGO)), F.lit(_LONG_AGO)) / 14.0)
    windows = [count(c, w) for c in ("events", "starts", "bookings") for w in (7, 30, _LONG_AGO)]
    active = seen.groupBy("device_id").agg(
        *windows,
        freshness(ago).alias("seen"),
        freshness(F.when(F.col("bookings") > 0, ago)).alias("booked_lately"),
        freshness(F.when(F.col("starts") > 0, ago)).alias("began_lately"),
    )
    since = F.datediff(F.lit(on), F.min("install_datetime"))
    won = installs.where(ts_before("install_datetime", on)).groupBy("device_id").agg(
        F.exp(-F.least(since, F.lit(_LONG_AGO)) / 14.0).alias("new_install"), F.lit(1.0).alias("installed")
    )
    both = active.join(won, "device_id", "full")
    return both.select("device_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in both.columns if c != "device_id"])


def _booked(bookings: DataFrame, features: DataFrame, on: dt.date) -> DataFrame:
    """``features`` with ``label``: whether the device books within ``AHEAD_DAYS`` from day ``on``."""
    ahead = bookings.where(F.col("day").between(F.lit(on), F.lit(on + dt.timedelta(days=AHEAD_DAYS - 1))))
    ahead = ahead.select("device_id", F.lit(1).alias("label")).distinct()
    return features.join(ahead, "device_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))


def device_booking_score(app_events: DataFrame, installs: DataFrame, on: dt.date = dt.date(2023, 3, 1), cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every device known before day ``on``, with its chance to book in the 30 days from then, and its place by it.

    Learned from the three months before, each seen from its own first day. Events count from the day on which they
    were received, so late ones change no score. ``booked`` tells what came of it.
    """
    valid = valid_conversions(conversion_events(app_events, cfg), cfg).where("device_id is not null")
    bookings = staged(valid.select("device_id", day("event_datetime").alias("day")).distinct())
    events = app_events.where(F.col("device_id").isNotNull() & ts_before("event_receive_datetime", on))
    received = day("event_receive_datetime").alias("received")
    per_day = events.groupBy("device_id", day("event_datetime").alias("day"), received).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == BOOKING_START_EVENT).alias("starts"),
        F.count_if(F.col("event_name") == cfg.conversion_event).alias("bookings"),
    )
    per_day, installs = staged(per_day), installs.where("device_id is not null")
    told = staged(valid_conversions(conversion_events(events, cfg), cfg).select("device_id", day("event_datetime").alias("day")).distinct())
    earlier = [on - dt.timedelta(days=AHEAD_DAYS * k) for k in range(1, LEARNING_MONTHS + 1)]
    known = staged(reduce(DataFrame.unionByName, [_booked(told, _device_features(per_day, installs, d), d) for d in earlier]))
    now = _booked(bookings, _device_features(per_day, installs, on), on)
    numbers = [c for c in known.columns if c not in ("device_id", "label")]
    scored = learned_chance(now, known, "device_id", numbers, []).select("device_id", F.coalesce("chance", F.lit(0.0)).alias("score"), F.col("label").alias("booked"))
    placed = number_within(scored, [], [F.col("score").desc(), F.col("device_id").asc()], name="place")
    return placed.select("device_id", "score", "place", F.col("booked").cast("int").alias("booked"))

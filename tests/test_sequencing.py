"""Block scans and exact quantiles against plain window functions and brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelcast.operators.quantiles import exact_quantiles
from funnelcast.operators.sequencing import lag_and_running_sum, number_within


def skewed_rows(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group holding most rows, a NULL group and many small groups.
    for i in range(3000):
        rows.append(("hot", i * 7 + 3, rnd.randint(0, 9)))
    for i in range(50):
        rows.append((None, i, rnd.randint(0, 9)))
    for g in range(200):
        for i in range(rnd.randint(1, 5)):
            rows.append((f"g{g:03d}", i, rnd.randint(0, 9)))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "g string, t long, v long")


def test_scans_match_windows(spark):
    df = skewed_rows(spark)
    w = Window.partitionBy("g").orderBy("t")
    ref = (
        df.withColumn("num_ref", F.row_number().over(w))
        .withColumn("prev_ref", F.lag("t").over(w))
        .withColumn("run_ref", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    got = number_within(df, ["g"], [F.col("t").asc()], name="num", partitions=6)
    got = lag_and_running_sum(got, ["g"], [F.col("t").asc()], lag_of="t", sum_of=F.col("v"), partitions=5)
    assert got.count() == df.count()
    cond = ref.alias("a").join(
        got.alias("b"), F.col("a.g").eqNullSafe(F.col("b.g")) & (F.col("a.t") == F.col("b.t")), "inner"
    )
    bad = cond.where(
        (F.col("a.num_ref") != F.col("b.num"))
        | ~F.col("a.prev_ref").eqNullSafe(F.col("b.prev"))
        | (F.col("a.run_ref") != F.col("b.running"))
    )
    assert cond.count() == df.count()
    assert bad.count() == 0


def test_exact_quantiles_match_brute_force(spark):
    df = skewed_rows(spark)
    got = {
        r["g"]: (r["n"], r["p50"], r["p90"])
        for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()
    }
    values: dict = {}
    for r in df.collect():
        values.setdefault(r["g"], []).append(r["v"])
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[g] == (n, vs[-(-n // 2) - 1], vs[-(-9 * n // 10) - 1])


def test_lookup_join_with_hot_keys_equals_plain_join(spark):
    from funnelcast.operators.joins import hot_keys, lookup_join

    from .compare import rows_of_spark

    rows = [("hot", i) for i in range(500)] + [(f"k{i % 20}", i) for i in range(200)] + [(None, 1), ("nodim", 2)]
    fact = spark.createDataFrame(rows, "k string, v long")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(20)], "k string, label string")
    assert hot_keys(fact, "k", 100, fraction=1.0) == ["hot"]
    split = lookup_join(fact, dim, "k", how="left", min_rows=100)
    plain = fact.join(dim, on="k", how="left")
    assert rows_of_spark(split.select(*plain.columns))[1] == rows_of_spark(plain)[1]


def test_session_numbers_match_window_definition(spark):
    import datetime as dt

    from funnelcast.operators.sequencing import session_numbers

    rnd = random.Random(3)
    base = dt.datetime(2023, 1, 1)
    rows, t = [], base
    for i in range(2500):
        t = t + dt.timedelta(seconds=rnd.choice([5, 60, 600, 1799, 1800, 1801, 7200]))
        rows.append(("hot", t))
    for g in range(100):
        t = base
        for i in range(rnd.randint(1, 6)):
            t = t + dt.timedelta(seconds=rnd.choice([10, 1900, 40000]))
            rows.append((f"g{g}", t))
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz").distinct()
    w = Window.partitionBy("g").orderBy("ts")
    gap = F.timestamp_diff("SECOND", F.lag("ts").over(w), F.col("ts"))
    ref = df.withColumn("st", (F.lag("ts").over(w).isNull() | (gap > 1800)).cast("int")).withColumn(
        "ref", F.sum("st").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    got = session_numbers(df, ["g"], "ts", 1800, partitions=7)
    j = ref.join(got, on=["g", "ts"])
    assert j.count() == df.count()
    assert j.where(F.col("ref") != F.col("session_no")).count() == 0


def test_carry_forward_matches_last_ignore_nulls(spark):
    from funnelcast.operators.sequencing import carry_forward

    rnd = random.Random(11)
    rows = [("hot", i, rnd.choice([None, None, "a", "b", "c"])) for i in range(2000)]
    rows += [(f"g{g}", i, rnd.choice([None, "x"])) for g in range(80) for i in range(rnd.randint(1, 4))]
    rows += [(None, i, rnd.choice([None, "n"])) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, t long, v string")
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("ref", F.last("v", ignorenulls=True).over(w))
    got = carry_forward(df, ["g"], [F.col("t").asc()], "v", partitions=6)
    j = ref.alias("a").join(got.alias("b"), F.col("a.g").eqNullSafe(F.col("b.g")) & (F.col("a.t") == F.col("b.t")))
    assert j.count() == df.count()
    assert j.where(~F.col("a.ref").eqNullSafe(F.col("b.carried"))).count() == 0


def test_bounded_broadcast_falls_back_above_its_cap(spark):
    from funnelcast.operators.joins import bounded_broadcast

    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(5).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = fact.join(bounded_broadcast(dim, 10), "k")._jdf.queryExecution().executedPlan().toString()
        large = fact.join(bounded_broadcast(dim, 3), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large


def test_a_fraction_over_half_an_hour_is_a_gap(spark):
    from funnelcast.operators.analytics import app_sessions

    from .feeds import event, frame

    for second, sessions in (("10:30:00", 1), ("10:30:00.900000", 2)):
        rows = [event("d", "2023-01-01 10:00:00", None), event("d", f"2023-01-01 {second}", None)]
        assert [r.sessions for r in app_sessions(frame(spark, "app_events", rows)).collect()] == [sessions]


def test_clicks_without_a_tracker_do_not_hide_frequent_ones(spark):
    from funnelcast.operators.analytics import approx_top_trackers

    from .feeds import frame, ts

    # Made-up clicks: 6 of 100 named ones, beside 50 that name no tracker.
    names = ["often"] * 6 + [f"t{k}" for k in range(94)] + [None] * 50
    clicks = [{"click_id": k, "click_datetime": ts("2023-01-01 00:00:00"), "tracker_name": n} for k, n in enumerate(names)]
    assert [r.tracker_name for r in approx_top_trackers(frame(spark, "tracker_clicks", clicks)).collect()] == ["often"]

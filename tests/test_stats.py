"""The bucketed statistics against Spark's direct (one-task-per-group) forms."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankspark.functions.columns import epoch_micros, small_side_key
from bankspark.operators.stats import exact_percentile, trailing_activity

T0 = dt.datetime(2025, 12, 30, 23, 30, 0)
US = dt.timedelta(microseconds=1)
H = dt.timedelta(hours=1)


def _rows():
    rows = [
        # exactly one hour apart, then one hour and a microsecond apart
        ("a1", "A", T0, Decimal("10.00"), "Grocery"),
        ("a2", "A", T0 + H, Decimal("-5.00"), "Gas"),
        ("a3", "A", T0 + 2 * H + US, None, None),
        # tied timestamps, a null category, crossing midnight
        ("a4", "A", T0 + 2 * H + US, Decimal("1.00"), "Gas"),
        ("a5", "A", T0 + 25 * H, Decimal("7.50"), "Grocery"),
        ("a6", "A", T0 + 25 * H + H, Decimal("2.00"), " Retail"),
        ("b1", "B", T0, None, "Grocery"),
        ("b2", "B", T0 + 24 * H, None, "Grocery"),
        ("b3", "B", T0 + 48 * H + US, Decimal("3.00"), "Grocery"),
    ]
    rng = random.Random(7)
    for i in range(300):
        t = T0 + dt.timedelta(seconds=rng.randrange(0, 4 * 24 * 3600))
        amt = None if i % 17 == 0 else Decimal(rng.randrange(-50000, 50000)) / 100
        cat = None if i % 11 == 0 else rng.choice(["Grocery", "Gas", "Crypto", "grocery"])
        rows.append((f"r{i}", rng.choice(["C", "C", "C", "D"]), t, amt, cat))
    return rows


@pytest.mark.parametrize("bucket_hours", [1, 5, 24])
def test_trailing_activity_matches_range_frames(spark, bucket_hours):
    df = spark.createDataFrame(
        _rows(), "row_id string, k string, t timestamp_ntz, a decimal(15,2), m string"
    ).withColumn("a", F.abs("a"))
    got = trailing_activity(df, "k", "t", "a", "m", bucket_hours=bucket_hours)
    us = df.withColumn("_t", epoch_micros("t"))
    hour = 3600 * 10**6
    w1 = Window.partitionBy("k").orderBy("_t").rangeBetween(-hour, 0)
    w24 = Window.partitionBy("k").orderBy("_t").rangeBetween(-24 * hour, 0)
    want = us.select(
        "row_id",
        F.count(F.lit(1)).over(w1).alias("c1"),
        F.count(F.lit(1)).over(w24).alias("c24"),
        F.sum("a").over(w24).alias("s24"),
        F.size(F.collect_set("m").over(w24)).alias("d24"),
    )
    j = want.join(got, "row_id", "full")
    bad = j.filter(~((F.col("c1") == F.col("count_short")) & (F.col("c24") == F.col("count_long"))
                     & (F.col("d24") == F.col("distinct_long"))
                     & F.col("s24").eqNullSafe(F.col("sum_long"))))
    assert j.count() == len(_rows())
    assert bad.count() == 0, bad.collect()[:3]
    # The row exactly one hour later sees its predecessor; a microsecond more does not.
    row = {r["row_id"]: r for r in got.collect()}
    assert row["a2"]["count_short"] == 2
    assert row["a3"]["count_short"] == 2  # itself and its tied twin only
    assert row["b2"]["sum_long"] is None


def test_exact_percentile_matches_percentile(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), rng.choice([1, 2]),
             None if rng.random() < 0.05 else rng.choice([rng.uniform(-1e4, 1e4), 0.0, 5.0, -5.0]))
            for _ in range(2000)]
    rows += [("solo", 1, 42.0), ("nulls", 1, None)]
    df = spark.createDataFrame(rows, "g string, h int, v double")
    for p in (0.5, 0.95, 0.0, 1.0):
        got = exact_percentile(df, ["g", "h"], "v", p, "q")
        want = df.groupBy("g", "h").agg(F.percentile("v", p).alias("w"))
        j = want.join(got, want["g"].eqNullSafe(got["g"]) & (want["h"] == got["h"]), "left")
        diff = j.filter(~(F.abs(F.col("w") - F.col("q")) <= 1e-9) & F.col("w").isNotNull())
        assert diff.count() == 0, (p, diff.collect()[:3])
        assert j.filter(F.col("w").isNotNull()).count() == got.count()


def test_a_hot_key_is_split_in_a_join_with_an_aggregate(spark):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 10 < 8, "hot").otherwise(F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        total = rows.groupBy(F.col("k").alias("_k")).agg(F.sum("v").alias("total"))
        joined = rows.join(total, F.col("k") == small_side_key("_k"))
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_activity_is_spread_over_all_shuffle_partitions(spark):
    df = spark.createDataFrame(_rows(), "row_id string, k string, t timestamp_ntz, a decimal(15,2), m string")
    plan = trailing_activity(df, "k", "t", "a", "m")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan

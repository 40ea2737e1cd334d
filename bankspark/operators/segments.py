"""Behaviour segments of customers, learned by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["total_transactions", "total_credits", "total_debits", "recent_transactions"]


def behaviour_features(behavior: DataFrame) -> DataFrame:
    """(customer_id, features): each measure's ln(1 + x), shifted and scaled over
    all customers to mean 0 and deviation 1; 0 where all customers are alike."""
    logs = behavior.select("customer_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])
    stats = logs.agg(*[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (
        ("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    scaled = [(F.col(c) - stats[f"mean_{c}"]) / stats[f"dev_{c}"]
              if stats[f"low_{c}"] != stats[f"high_{c}"] else F.lit(0.0) for c in FEATURES]
    return logs.select("customer_id", F.array(*scaled).alias("features"))


def customer_segments(features: DataFrame, segments: int = 4, starts: int = 4) -> DataFrame:
    """(customer_id, segment, distance_to_centre) of every customer.

    K-means runs from several ``starts`` and the tightest result with the most
    segments counts. Segments are numbered from the least to the most active. ``features``
    is read many times, so pass a stored table. Only the centres, one row per
    segment, reach the driver.
    """
    rows = features.select("customer_id", "features", array_to_vector("features").alias("vector"))
    if rows.isEmpty():
        return features.select("customer_id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance_to_centre"))
    # The row solver also takes tables with fewer different rows than segments.
    models = [KMeans(k=segments, featuresCol="vector", predictionCol="cluster", seed=seed, maxIter=100, tol=1e-6,
                     solver="row").fit(rows) for seed in range(starts)]
    best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    assigned = best.transform(rows)
    centres = assigned.groupBy("cluster").agg(
        *[F.avg(F.col("features")[i]).alias(f"c{i}") for i in range(len(FEATURES))]).collect()
    centres.sort(key=lambda r: (r["c0"], r["cluster"]))
    named = F.create_map(*[x for n, r in enumerate(centres, 1) for x in (
        F.lit(r["cluster"]), F.struct(F.lit(n).alias("segment"), F.array(*[
            F.lit(r[f"c{i}"]) for i in range(len(FEATURES))]).alias("centre")))])
    squares = F.zip_with("features", "own.centre", lambda x, c: (x - c) * (x - c))
    return assigned.withColumn("own", named[F.col("cluster")]).select(
        "customer_id", F.col("own.segment").alias("segment"),
        F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x)).alias("distance_to_centre"))

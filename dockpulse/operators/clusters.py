"""Station usage profiles and a reproducible k-means over them.

A profile is a station's mean fill level (available bikes over available
bikes plus docks) per UTC minute of a fixed span.  k-means starts from the
profiles of the stations with the smallest ids, so results do not depend on
a random seed.  Each round is one Spark pass over the profiles; only the k
centers travel to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import minute_start
from dockpulse.session import checkpoint_root


def fill_profiles(readings: DataFrame, start: dt.datetime, minutes: int) -> DataFrame:
    """One row per station with a mean fill for each of ``minutes`` minutes from ``start``; others left out."""
    denom = F.col("available_bikes").cast("bigint") + F.col("available_docks")
    r = readings.filter(denom > 0).select(
        "station_id", minute_start("publish_time").alias("_m"), (F.col("available_bikes") / denom).alias("_fill")
    )
    slots = [start + dt.timedelta(minutes=i) for i in range(minutes)]
    r = r.filter((F.col("_m") >= F.lit(slots[0])) & (F.col("_m") <= F.lit(slots[-1])))
    per_min = r.groupBy("station_id", "_m").agg(F.avg("_fill").alias("_f"))
    wide = per_min.groupBy("station_id").agg(
        *[F.max(F.when(F.col("_m") == F.lit(s), F.col("_f"))).alias(f"f{i}") for i, s in enumerate(slots)]
    )
    return wide.dropna()


def _sq_dist(features: list[str], center: list[float]) -> Column:
    return sum((F.pow(F.col(f) - F.lit(c), 2) for f, c in zip(features, center)), F.lit(0.0))


def _assign(profiles: DataFrame, features: list[str], centers: list[list[float]]) -> DataFrame:
    d = [_sq_dist(features, c) for c in centers]
    best = F.least(*d) if len(d) > 1 else d[0]
    cluster = F.lit(len(d) - 1)
    for i in range(len(d) - 2, -1, -1):
        cluster = F.when(d[i] == best, F.lit(i)).otherwise(cluster)
    return profiles.withColumn("_d2", best).withColumn("cluster", cluster.cast("int"))


def kmeans_fixed_start(profiles: DataFrame, k: int = 4, max_rounds: int = 50) -> DataFrame:
    """Lloyd's k-means from the profiles of the ``k`` smallest station ids (binary order)."""
    checkpoint_root(profiles.sparkSession)
    features = [c for c in profiles.columns if c != "station_id"]
    profiles = profiles.checkpoint(eager=True)
    seeds = profiles.orderBy(F.col("station_id").cast("binary")).limit(k).collect()
    centers = [[float(r[f]) for f in features] for r in seeds]
    if not centers:
        return profiles.select("station_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    for _ in range(max_rounds):
        assigned = _assign(profiles, features, centers)
        means = {r["cluster"]: [float(r[f]) for f in features] for r in assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features]).collect()}
        new_centers = [means.get(i, centers[i]) for i in range(len(centers))]
        if new_centers == centers:
            break
        centers = new_centers
    final = _assign(profiles, features, centers)
    return final.select("station_id", "cluster", F.sqrt("_d2").alias("distance"))

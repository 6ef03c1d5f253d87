"""Feed-health reports over the message log: rejects, rates, lateness, approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import minute_start, seconds_between


def reject_reason_summary(decoded: DataFrame) -> DataFrame:
    """Rejected messages per UTC minute of publish time and reason, with their share of the minute."""
    d = decoded.select(minute_start("publish_time").alias("minute_start"), "reject_reason")
    per_reason = d.groupBy("minute_start", "reject_reason").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_reason.groupBy(F.col("minute_start").alias("_m")).agg(F.sum("_n").alias("_all"))
    rej = per_reason.filter(F.col("reject_reason").isNotNull())
    joined = rej.join(totals, F.col("minute_start").eqNullSafe(F.col("_m")))
    return joined.select(
        "minute_start",
        "reject_reason",
        F.col("_n").cast("bigint").alias("rejected"),
        (F.col("_n") / F.col("_all")).cast("double").alias("share"),
    )


def message_rate_per_minute(decoded: DataFrame) -> DataFrame:
    """Per UTC minute: messages, valid messages, reporting stations and the busiest station."""
    d = decoded.filter(F.col("publish_time").isNotNull()).select(
        minute_start("publish_time").alias("minute_start"), "station_id", F.col("reject_reason").isNull().alias("_valid")
    )
    totals = d.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("_valid"), 1)).alias("valid")
    )
    per_station = d.filter(F.col("_valid")).groupBy("minute_start", "station_id").agg(F.count(F.lit(1)).alias("_n"))
    top = per_station.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("stations"),
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("station_id"))).alias("_top"),
    )
    out = totals.join(top, "minute_start", "left")
    return out.select(
        "minute_start",
        "messages",
        "valid",
        F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        F.col("_top.station_id").alias("top_station"),
        (-F.col("_top._neg")).cast("bigint").alias("top_station_messages"),
    )


def message_lateness_profile(messages: DataFrame) -> DataFrame:
    """Per UTC minute of landing: how far landing trails publishing, over every landed row."""
    m = messages.filter(F.col("publish_time").isNotNull()).select(
        minute_start("landed_at").alias("minute_start"), seconds_between("landed_at", "publish_time").alias("_lag")
    )
    return m.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_lag") > 5, 1)).alias("late_5s"),
        F.count(F.when(F.col("_lag") > 60, 1)).alias("late_60s"),
        F.max("_lag").alias("max_lag_seconds"),
        F.avg("_lag").alias("mean_lag_seconds"),
    )


def approx_distinct_stations_per_minute(readings: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reporting stations per UTC minute; small counts come out exact."""
    return readings.groupBy(minute_start("publish_time").alias("minute_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", log_buckets)).alias("stations_estimate")
    )


def approx_availability_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of available bikes per station (mergeable sketches)."""
    q = F.percentile_approx("available_bikes", [0.1, 0.5, 0.9], accuracy)
    out = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select(
        "station_id", "readings", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p10", "p50", "p90"))]
    )


def approx_heavy_stations(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations producing at least ``share`` of all valid messages.

    Counts are map-side combined per station, so the reduce side sees one
    partial count per task and station; the total comes from a scalar
    subquery over the same counts.
    """
    per = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("messages_estimate"))
    total = per.agg(F.sum("messages_estimate")).scalar()
    return per.filter(F.col("messages_estimate") >= F.lit(share) * total)

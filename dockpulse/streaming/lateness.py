"""Which readings arrived too late for windows that the watermark had already closed, and what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import second_start
from dockpulse.operators.messages import COUNT_FIELDS
from dockpulse.operators.sequential import running_over_time
from dockpulse.operators.windows import assign_windows, means_of, partial_sums

METRIC = "late_readings"


def with_watermark(valid: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Each message with ``watermark``: the greatest publish time that landed before it, minus the delay.

    Messages are ordered by landing time, then id; the first one has no watermark.  Only
    the messages of one landing second are ordered in one task; of earlier seconds just
    the greatest publish time is needed.
    """
    landed = valid.withColumn("_landed", second_start("landed_at"))
    greatest = landed.groupBy("_landed").agg(F.max("publish_time").alias("_greatest"))
    earlier = running_over_time(greatest, {"_seen": F.col("_greatest")}, "max", "_landed", earlier_only=True)
    within = Window.partitionBy("_landed").orderBy("landed_at", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    joined = landed.withColumn("_within", F.max("publish_time").over(within)).join(earlier.select("_landed", "_seen"), "_landed")
    seen = F.greatest("_within", "_seen")
    return joined.select(*valid.columns, F.timestamp_micros(F.unix_micros(seen) - F.lit(delay_seconds * 1_000_000)).alias("watermark"))


def late_window_pairs(valid: DataFrame, delay_seconds: int = 5, metric: str | Observation = METRIC) -> DataFrame:
    """One row per valid message and window that was already closed when the message landed.

    A window is closed once it ends at or before the watermark; the message still counts
    in its later windows.  ``valid`` has each message once, with ``message_id``,
    ``station_id``, ``publish_time`` and ``landed_at``.  The number of rows is reported as
    ``windows_missed`` of the observed metric ``metric``.
    """
    # Only messages published before the watermark can miss a window.
    behind = with_watermark(valid, delay_seconds).filter(F.col("publish_time") < F.col("watermark"))
    late = assign_windows(behind).filter(F.col("window.end") <= F.col("watermark"))
    pairs = late.select("message_id", "station_id", F.col("window.start").alias("window_start"))
    return pairs.observe(metric, F.count(F.lit(1)).alias("windows_missed"))


def corrected_averages(valid: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Means of every station window that a late message belongs to, over its late and on-time messages alike.

    ``messages`` counts both, ``late_messages`` only the late ones.
    """
    late = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False)).alias("late")
    windowed = assign_windows(with_watermark(valid, delay_seconds)).select("station_id", F.col("window.start").alias("window_start"), *COUNT_FIELDS, late)
    sums = partial_sums(windowed, late_messages=F.count_if("late"))
    return means_of(sums.filter("late_messages > 0"), "messages", "late_messages")

"""Event-time sliding windows and the per-station window means.

Defaults follow the averaging job: windows of 5 seconds sliding by 1 second
on the publish time, aligned to whole UTC seconds since the epoch, so each
reading lands in five windows ``[s, s + 5 s)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import window_label
from dockpulse.operators.messages import COUNT_FIELDS

WINDOW_LENGTH = "5 seconds"
WINDOW_SLIDE = "1 second"
KEYS = ("station_id", "window_start")
MEAN_COLUMNS = tuple(f"avg_{m}" for m in COUNT_FIELDS)
# Column order of one co-grouped result row, as written to the table and text output.
RESULT_COLUMNS = (
    "station_id",
    "window_start",
    "window_ts",
    "avg_available_bikes",
    "avg_disabled_bikes",
    "avg_available_docks",
    "avg_disabled_docks",
)


def assign_windows(
    readings: DataFrame, time_col: str = "publish_time", length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Add ``window`` (struct of start/end); one output row per reading and window containing it."""
    return readings.withColumn("window", F.window(time_col, length, slide))


def sliding_window_assignment(readings: DataFrame, **kw) -> DataFrame:
    """One row per valid message and window: message_id, station_id, window_start, window_end."""
    return assign_windows(readings, **kw).select(
        "message_id",
        "station_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def key_by_station_window(readings: DataFrame, metric: str = "available_bikes", **kw) -> DataFrame:
    """Key one metric by station and window; the key stays two columns."""
    w = assign_windows(readings, **kw)
    return w.select(
        "station_id",
        F.col("window.start").alias("window_start"),
        window_label("window.end").alias("window_ts"),
        "message_id",
        F.col(metric).alias("metric_value"),
    )


def metric_means(readings: DataFrame, metrics: tuple[str, ...] = COUNT_FIELDS, **kw) -> DataFrame:
    """Plain arithmetic means of ``metrics`` per station and window, in one aggregate.

    All metrics share one grouping so Spark plans a single exchange with
    map-side partial aggregation; a hot station's rows are combined before the
    shuffle, so a skewed key reaches the reducer as one partial row per task.
    """
    w = assign_windows(readings.select("station_id", F.col(kw.get("time_col", "publish_time")), *metrics), **kw)
    agg = w.groupBy("station_id", "window").agg(*[F.avg(m).alias(f"avg_{m}") for m in metrics])
    return agg.select(
        "station_id",
        F.col("window.start").alias("window_start"),
        window_label("window.end").alias("window_ts"),
        *[f"avg_{m}" for m in metrics],
    )


def window_averages(readings: DataFrame, **kw) -> DataFrame:
    """The four window means per station and window, in the result column order."""
    return metric_means(readings, COUNT_FIELDS, **kw).select(*RESULT_COLUMNS)


def window_labels(assignment: DataFrame) -> DataFrame:
    """One row per distinct window start: its end and its label."""
    return (
        assignment.select("window_start", "window_end")
        .distinct()
        .select("window_start", "window_end", window_label("window_end").alias("window_ts"))
    )


def partial_sums(windowed: DataFrame, metrics: tuple[str, ...] = COUNT_FIELDS, **more: Column) -> DataFrame:
    """Partial means per station and window: number of messages, and sum and count of each metric.

    ``windowed`` has ``station_id``, ``window_start`` and the metrics; ``more`` are further
    aggregates.  Partial means of different messages merge by adding them up.
    """
    sums = [c for m in metrics for c in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))]
    return windowed.groupBy(*KEYS).agg(F.count("*").alias("messages"), *sums, *[c.alias(name) for name, c in more.items()])


def window_sums(readings: DataFrame, metrics: tuple[str, ...] = COUNT_FIELDS, **kw) -> DataFrame:
    """Partial means of ``readings``, which are spread over their windows once for all metrics."""
    return partial_sums(assign_windows(readings, **kw).select("station_id", F.col("window.start").alias("window_start"), *metrics), metrics)


def merge_sums(sums: DataFrame) -> DataFrame:
    """One row of partial means per station and window, from those of several batches."""
    return sums.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in KEYS])


def _mean(metric: str) -> Column:
    return F.try_divide(f"sum_{metric}", f"n_{metric}")


def _label(length: str) -> Column:
    return window_label(F.col("window_start") + F.expr(f"INTERVAL {length}")).alias("window_ts")


def means_of(sums: DataFrame, *keep: str, length: str = WINDOW_LENGTH) -> DataFrame:
    """The four window means from partial means, in the result column order, then the columns in ``keep``."""
    means = {f"avg_{m}": _mean(m).alias(f"avg_{m}") for m in COUNT_FIELDS}
    return sums.select(*KEYS, _label(length), *[means[c] for c in RESULT_COLUMNS if c in means], *keep)


def single_means(sums: DataFrame, metrics: tuple[str, ...] = COUNT_FIELDS) -> DataFrame:
    """The single-metric means in one frame, a row per station, window and ``metric``."""
    entries = [F.struct(F.lit(f"avg_{m}").alias("metric"), _mean(m).alias("value")) for m in metrics]
    return sums.select(*KEYS, F.inline(F.array(*entries)))


def cogroup_means(means: DataFrame, names: list[str], strict: bool = False, length: str = WINDOW_LENGTH) -> DataFrame:
    """Full outer co-group of single-metric means, given as rows of ``metric`` and ``value``, on station and window.

    A key without a metric gets NULL for it.  With ``strict`` the job fails when a key
    lacks a metric or has one twice.  Means that come from one set of partial means are
    dealt by the key already and are not shuffled again.
    """
    own = {n: F.when(F.col("metric") == n, F.col("value")) for n in names}
    times = [F.count(F.when(F.col("metric") == n, 1)).alias(f"_n_{n}") for n in names]
    out = means.groupBy(*KEYS).agg(*[F.max(c).alias(n) for n, c in own.items()], *times)
    if strict:
        bad = reduce(Column.__or__, [F.col(f"_n_{n}") != 1 for n in names])
        message = F.concat(F.lit("co-group key not matched exactly once: "), F.coalesce(F.col("station_id"), F.lit("null")))
        out = out.withColumn("station_id", F.when(bad, F.raise_error(message).cast("string")).otherwise(F.col("station_id")))
    return out.select(*KEYS, _label(length), *names)


def cogroup_metrics(sides: dict[str, DataFrame], strict: bool = False, length: str = WINDOW_LENGTH) -> DataFrame:
    """Co-group single-metric means that come as a frame each.

    ``sides`` maps a mean column name to a frame with ``station_id``, ``window_start`` and
    that column; see ``cogroup_means``.
    """
    rows = [df.select(*KEYS, F.lit(name).alias("metric"), F.col(name).alias("value")) for name, df in sides.items()]
    return cogroup_means(reduce(DataFrame.unionByName, rows), list(sides), strict, length)


def drop_null_keys(df: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Drop rows whose key columns are NULL; an empty-string key stays."""
    return df.dropna(subset=list(keys))

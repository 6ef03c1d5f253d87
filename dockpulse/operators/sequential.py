"""Per-key ordered operations (previous row, next row, carry-forward) that survive hot keys.

A window partitioned by station alone would put every reading of a busy
station into one task.  These operators instead partition by station and a
time slice (by default the UTC second of the publish time), do the ordered
work inside each slice, and stitch slice boundaries with a small per-slice
summary: the first or last row of each slice, ranked per station over its
slices.  A station's slice count is bounded by the time span, not by its
message count, so no task holds more than one slice of one station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import floor_to_seconds

ORDER = ("publish_time", "message_id")


def add_slice(df: DataFrame, time_col: str = "publish_time", slice_seconds: int = 1, name: str = "_slice") -> DataFrame:
    return df.withColumn(name, floor_to_seconds(time_col, slice_seconds))


def _order_struct(order: tuple[str, ...], values: list[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])


def with_neighbor(
    df: DataFrame,
    values: list[str],
    key: str = "station_id",
    order: tuple[str, ...] = ORDER,
    direction: str = "previous",
    prefix: str = "prev_",
    slice_seconds: int = 1,
    time_col: str = "publish_time",
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value on the previous (or next) row of the key.

    Rows are ordered by ``order`` within ``key``; the first (or last) row of a
    key gets NULL.  Also adds ``prefix + 'exists'`` telling whether there is such a row.
    """
    prev = direction == "previous"
    sliced = add_slice(df, time_col, slice_seconds)
    w_in = Window.partitionBy(key, "_slice").orderBy(*[F.col(c) for c in order])
    shift = F.lag if prev else F.lead
    carried = _order_struct(order, values)
    inner = sliced.withColumn("_nb", shift(carried, 1).over(w_in))
    # Per slice: its last row (for the next slice) or its first row (for the previous slice).
    agg = F.max(carried) if prev else F.min(carried)
    edges = sliced.groupBy(key, "_slice").agg(agg.alias("_edge"))
    w_sl = Window.partitionBy(key).orderBy("_slice")
    edges = edges.select(key, "_slice", shift("_edge", 1).over(w_sl).alias("_cross"))
    joined = inner.join(edges, [key, "_slice"], "left")
    nb = F.coalesce(F.col("_nb"), F.col("_cross"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[nb[v].alias(prefix + v) for v in values],
        nb.isNotNull().alias(prefix + "exists"),
    )
    return out


def _changes(flagged: DataFrame, key: str) -> DataFrame:
    """Rows whose ``_flag`` differs from the one before (or that have none), with their number ``_n`` of ``_total`` rows of the key."""
    sliced = add_slice(flagged)
    order = Window.partitionBy(key, "_slice").orderBy(*ORDER)
    inner = sliced.withColumns({"_at": F.row_number().over(order), "_before": F.lag("_flag").over(order)})
    slices = sliced.groupBy(key, "_slice").agg(F.count("*").alias("_rows"), F.max(_order_struct(ORDER, ["_flag"]))["_flag"].alias("_last"))
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        key, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_skipped"),
        F.lag("_last").over(whole.orderBy("_slice")).alias("_cross"), F.sum("_rows").over(whole).alias("_total"),
    )
    rows = inner.join(slices, [key, "_slice"])
    changed = ~F.col("_flag").eqNullSafe(F.coalesce("_before", "_cross"))
    return rows.filter(changed).select(*flagged.columns, (F.col("_skipped") + F.col("_at")).alias("_n"), "_total")


def state_intervals(readings: DataFrame, condition: Column, key: str = "station_id") -> DataFrame:
    """Periods during which ``condition`` holds on a key's ordered readings.

    An interval starts at a reading where the condition holds and the previous
    reading did not (or there is none) and ends at the next reading where it
    does not hold; ``ended_at`` is NULL while it is still open.  ``readings``
    counts the readings from the start up to, not including, the end.

    Readings are numbered per key; only those where the condition changes are kept,
    and an interval's length is the difference of two numbers.
    """
    changes = _changes(readings.select(key, *ORDER, F.coalesce(condition, F.lit(False)).alias("_flag")), key)
    runs = with_neighbor(changes, ["publish_time", "_n"], key=key, direction="next", prefix="next_").filter("_flag")
    ended = F.col("next_publish_time")
    return runs.select(
        key,
        F.col("publish_time").alias("started_at"),
        ended.alias("ended_at"),
        (F.coalesce("next__n", F.col("_total") + 1) - F.col("_n")).alias("readings"),
        ((F.unix_micros(ended) - F.unix_micros("publish_time")) / F.lit(1_000_000.0)).alias("duration_seconds"),
    )


def each_second(df: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Every row once for each whole second from ``first`` to ``last``, both included, as column ``name``.

    Spans are cut at full hours, so no row holds more seconds than one hour has.
    """
    a, z = F.unix_seconds(first), F.unix_seconds(last)
    hours = df.withColumn("_hour", F.explode(F.sequence(F.floor(a / 3600) * 3600, F.floor(z / 3600) * 3600, F.lit(3600).cast("bigint"))))
    seconds = F.sequence(F.greatest(a, F.col("_hour")), F.least(z, F.col("_hour") + 3599))
    return hours.withColumn("_second", F.explode(seconds)).withColumn(name, F.timestamp_seconds("_second")).drop("_hour", "_second")


def running_over_time(
    df: DataFrame, measures: dict[str, Column], how: str, time_col: str, earlier_only: bool = False, slice_seconds: int = 3600
) -> DataFrame:
    """Add running sums, minima or maxima (``how``) over all rows up to each row's time.

    ``df`` has one row per ``time_col``.  Rows are ordered within slices of time;
    only one summary row per slice meets those of all other slices.  With
    ``earlier_only`` a row's own values do not count.
    """
    aggregate = {"sum": F.sum, "min": F.min, "max": F.max}[how]
    sliced = add_slice(df.withColumns({f"_v_{n}": m for n, m in measures.items()}), time_col, slice_seconds)
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("_slice").agg(*[aggregate(f"_v_{n}").alias(f"_v_{n}") for n in measures])
    slices = slices.select("_slice", *[aggregate(f"_v_{n}").over(before).alias(f"_b_{n}") for n in measures])
    within = Window.partitionBy("_slice").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1 if earlier_only else 0)
    joined = sliced.withColumns({f"_w_{n}": aggregate(f"_v_{n}").over(within) for n in measures}).join(slices, "_slice")

    def total(name: str) -> Column:
        parts = [F.col(f"_w_{name}"), F.col(f"_b_{name}")]
        if how == "sum":
            return F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))
        return (F.least if how == "min" else F.greatest)(*parts)

    return joined.select(*df.columns, *[total(n).alias(n) for n in measures])

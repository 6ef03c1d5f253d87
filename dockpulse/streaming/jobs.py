"""Streaming jobs over the message log.

All jobs read the log folder with its declared schema, so new files are
picked up as they land and a restart resumes from the checkpoint.  Outputs
go through ``foreachBatch`` writers that replace their own batch or window
on replay, so a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import window_label
from dockpulse.operators import lines as ln
from dockpulse.operators import messages as msg
from dockpulse.operators.windows import WINDOW_LENGTH, WINDOW_SLIDE
from dockpulse.schemas import STATION_MESSAGES
from dockpulse.session import add_folder, names_in, path_exists
from dockpulse.sinks import writers
from dockpulse.sinks.tables import read_current, replace_table
from dockpulse.streaming.progress import SEEN, ProgressLog

WATERMARK_DELAY = "5 seconds"
# Log files read in one micro-batch, by size: it bounds what is open at once when much has landed.
BATCH_BYTES = 1 << 26
# Ids of averaged messages are remembered for at least half of this event time, longer than any of their windows is open.
REMEMBERED, REMEMBERED_STEP = "1 minute", "30 seconds"
# Keeps state on the executors' disks, so its size is not bounded by their heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Redeliveries land up to a few minutes after the first copy; ids are remembered this long.
REDELIVERY_HORIZON = "15 minutes"


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The landed message log as an unbounded stream of envelopes, in landing order of its files."""
    reader = spark.readStream.schema(STATION_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def state_partitions(spark: SparkSession) -> int:
    """State-store partitions for a new stateful query: twice the cluster's cores.

    Spark fixes a stateful query's partition count at its first start (and
    keeps it in the checkpoint), so it is chosen from the cluster size rather
    than inherited from whatever the session's shuffle setting happens to be.
    """
    return max(8, 2 * spark.sparkContext.defaultParallelism)


def run_to_completion(writer, checkpoint: str, spark: SparkSession | None = None, settings: dict[str, str] | None = None):
    """Start a query that processes everything available, wait for it, and return it.

    With ``spark`` given, the query starts with ``state_partitions`` shuffle
    partitions and further ``settings``; the session's own ones are restored once it has started.
    """
    wanted = {} if spark is None else {"spark.sql.shuffle.partitions": str(state_partitions(spark)), **(settings or {})}
    previous = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def valid_message_stream(stream: DataFrame, end_marker_id: int | None = None) -> DataFrame:
    """Decoded valid messages of a stream, with landing time; the end marker is kept for the watermark."""
    return msg.valid_rows(stream, keep=("landed_at",))


def window_average_stream(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per-station sliding-window means, emitted once when the watermark passes the window end.

    The watermark follows the greatest publish time of valid messages minus
    ``delay``.  A repeated message counts once.  A message that is late for a closed
    window is dropped there while it still counts in its open windows.  Of a message only
    its id is remembered, until all its windows are closed, and of a station's window only
    the partial means.  The greatest publish time of each batch is observed as ``SEEN``.
    """
    valid = valid_message_stream(stream).observe(SEEN, F.max(F.unix_micros("publish_time")).alias("greatest")).withWatermark("publish_time", delay)
    # The later one of the two overlapping spans that hold a message ends well after its windows.
    # The reading travels as one column: deduplication takes a single event time, here that of the span.
    spans = valid.select("message_id", F.struct("station_id", "publish_time", *msg.COUNT_FIELDS).alias("reading"), F.window("publish_time", REMEMBERED, REMEMBERED_STEP).alias("span"))
    later = spans.filter(F.col("span.start") > F.col("reading.publish_time") - F.expr(f"INTERVAL {REMEMBERED_STEP}"))
    once = later.dropDuplicates(["message_id", "span"]).select("reading.*")
    windowed = once.withColumn("window", F.window("publish_time", WINDOW_LENGTH, WINDOW_SLIDE))
    agg = windowed.groupBy("station_id", "window").agg(*[F.avg(c).alias(f"avg_{c}") for c in msg.COUNT_FIELDS])
    return agg.select(
        "station_id",
        F.col("window.start").alias("window_start"),
        window_label("window.end").alias("window_ts"),
        "avg_available_bikes",
        "avg_disabled_bikes",
        "avg_available_docks",
        "avg_disabled_docks",
    )


def station_window_averages_job(
    spark: SparkSession,
    source: str,
    table_path: str,
    text_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    delay: str = WATERMARK_DELAY,
    end_marker_station: str | None = None,
    end_marker_path: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> list[dict]:
    """Run the averaging job over everything landed in ``source``; return per-batch progress.

    Files are read in landing order, at most about ``max_bytes_per_trigger`` in one batch,
    so windows close and leave the state while the rest of the log is still to be read.

    Invalid messages go to ``quarantine_path`` with their reason; each
    emitted window is appended once to the table (keyed by query and batch, so a
    replay replaces its batch) and written to its own text file.  Rows of
    ``end_marker_station`` (a control message that closes all windows at
    shutdown) are dropped before the sinks; ``end_marker_path`` may hold that
    message apart from the log.
    """
    if quarantine_path:
        rejected = msg.decode_rows(read_message_stream(spark, source), keep=("landed_at",))
        fenced = rejected.select(F.inline(F.array(F.struct(*rejected.columns))))
        rejects = fenced.filter(F.col("reject_code") != msg.VALID_CODE).select(
            "message_id", "publish_time", "landed_at", msg.reason_text("reject_code").alias("reject_reason")
        )
        run_to_completion(rejects.writeStream.format("parquet").option("path", quarantine_path), checkpoint + "/quarantine")
    # Spread before decoding: a batch may consist of few files.
    stream = read_message_stream(spark, source, max_bytes_per_trigger=max_bytes_per_trigger).repartition("message_id")
    if end_marker_path:
        stream = stream.union(read_message_stream(spark, end_marker_path))
    results = window_average_stream(stream, delay)

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch if end_marker_station is None else batch.filter(F.col("station_id") != end_marker_station)
        out.persist()
        try:
            writers.append_table_batch(ln.to_table_rows(out), table_path, writers.query_id(spark, f"{checkpoint}/averages"), batch_id)
            writers.write_window_files(ln.format_average_lines(out), text_path)
        finally:
            out.unpersist()

    log = ProgressLog()
    spark.streams.addListener(log)
    try:
        return log.of(run_to_completion(results.writeStream.outputMode("append").foreachBatch(sink), checkpoint + "/averages", spark, STATE_ON_DISK))
    finally:
        spark.streams.removeListener(log)


def first_copies(stream: DataFrame) -> DataFrame:
    """Of the copies of a message in one micro-batch, the one that landed first.

    Tasks read a batch side by side, so its rows come in any order.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            rows = pa.Table.from_batches(held)
            order = pc.sort_indices(rows, [("message_id", "ascending"), ("landed_at", "ascending")]).to_numpy()
            ids = rows["message_id"].to_numpy()[order]
            begins = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
            yield from rows.take(np.sort(order[begins])).to_batches()

    return stream.repartition("message_id").mapInArrow(first, stream.schema)


def deduplicated_stream(stream: DataFrame, horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Each message id once, by its first copy in stream order; ids are remembered for ``horizon`` of landing time."""
    return first_copies(stream).withWatermark("landed_at", horizon).dropDuplicatesWithinWatermark(["message_id"])


def reject_count_stream(stream: DataFrame, horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Running counts of valid, malformed and missing-field messages (update mode)."""
    once = deduplicated_stream(stream, horizon)
    rows = msg.decode_rows(once, keep=("landed_at",))
    outcome = F.coalesce(msg.reason_text("reject_code"), F.lit("valid"))
    return rows.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("landed_at").alias("last_landed_at")
    )


def upsert_small_table(batch: DataFrame, path: str, key: str, spark: SparkSession) -> None:
    """Merge a batch of updated rows into a small status table, which is rewritten."""
    old = read_current(spark, path)
    merged = batch if old is None else old.join(batch.select(key), key, "left_anti").unionByName(batch)
    replace_table(spark, merged, path)


def kept_state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The state in ``path`` that the latest batch left, or the latest one ``before`` a batch; None without any."""
    batches = [int(name.removeprefix("batch=")) for name in names_in(spark, path) if name.startswith("batch=")]
    earlier = [n for n in batches if before is None or n < before]
    return spark.read.parquet(f"{path}/batch={max(earlier)}") if earlier else None


def keep_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows to a folder of their own in ``path``; a batch that is there already stays as it is."""
    if not path_exists(rows.sparkSession, f"{path}/batch={batch_id}"):
        add_folder(rows, path, f"batch={batch_id}")


def after_state(readings: DataFrame, state: DataFrame | None) -> DataFrame:
    """Readings of a batch, marked ``arrived``, and each station's state as a row that comes before them."""
    arrived = readings.withColumn("arrived", F.lit(True))
    return arrived if state is None else arrived.unionByName(state.withColumn("arrived", F.lit(False)), allowMissingColumns=True)


STREAM_ORDER = ("arrived", "landed_at", "message_id")


def updated_ewma(readings: DataFrame, state: DataFrame | None, alpha: float = 0.2) -> DataFrame:
    """Each station's moving average, number of readings and last landing after a batch.

    A reading weighs less by ``1 - alpha`` for every later one, so the average is a plain
    sum of weighted readings; the average so far takes part as the first of them.
    """
    own = readings.select("station_id", "message_id", "landed_at", F.col("available_bikes").cast("double").alias("ewma"), F.lit(1).cast("long").alias("readings"))
    latest_first = Window.partitionBy("station_id").orderBy(*[F.desc(c) for c in STREAM_ORDER])
    rows = after_state(own, state).select(
        "*", (F.row_number().over(latest_first) - 1).alias("later"), F.lead("readings").over(latest_first).isNull().alias("first")
    )
    weight = F.pow(F.lit(1 - alpha), "later") * F.when(F.col("first"), 1.0).otherwise(alpha)
    return rows.groupBy("station_id").agg(
        F.sum(weight * F.col("ewma")).alias("ewma"), F.sum("readings").alias("readings"), F.max(F.when(F.col("later") == 0, F.col("landed_at"))).alias("landed_at")
    )


def station_ewma_job(stream: DataFrame, path: str, checkpoint: str, alpha: float = 0.2, horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Per station, an exponentially weighted moving average of available bikes in stream order.

    ``path`` holds the averages after each batch; the next batch and a restarted job go on from them.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        keep_batch(updated_ewma(batch, kept_state(batch.sparkSession, path, batch_id), alpha), path, batch_id)

    valid = msg.valid_rows(deduplicated_stream(stream, horizon), keep=("landed_at",)).select("station_id", "message_id", "landed_at", "available_bikes")
    run_to_completion(valid.writeStream.foreachBatch(update), checkpoint, spark, STATE_ON_DISK)
    return kept_state(spark, path).select("station_id", F.col("ewma").alias("ewma_available_bikes"), "readings", F.col("landed_at").alias("last_landed_at"))


def empty_alerts(readings: DataFrame, state: DataFrame | None) -> DataFrame:
    """Readings of a batch without bikes that follow one with bikes, of this batch or in the state."""
    in_order = Window.partitionBy("station_id").orderBy(*STREAM_ORDER)
    rows = after_state(readings, state).withColumn("previous_available_bikes", F.lag("available_bikes").over(in_order))
    emptied = F.col("arrived") & (F.col("available_bikes") <= 0) & (F.col("previous_available_bikes") > 0)
    return rows.filter(emptied).select("message_id", "station_id", "publish_time", "landed_at", "previous_available_bikes")


def last_bikes(readings: DataFrame, state: DataFrame | None) -> DataFrame:
    """Available bikes in each station's last reading after a batch."""
    return after_state(readings, state).groupBy("station_id").agg(F.max_by("available_bikes", F.struct(*STREAM_ORDER)).alias("available_bikes"))


def empty_alert_job(stream: DataFrame, path: str, state_path: str, checkpoint: str, horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """An alert per transition of a station from having bikes to empty, in stream order.

    ``path`` gets the alerts of each batch, ``state_path`` the stations' last readings after it.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        state = kept_state(batch.sparkSession, state_path, batch_id)
        batch.persist()
        try:
            keep_batch(empty_alerts(batch, state), path, batch_id)
            keep_batch(last_bikes(batch, state), state_path, batch_id)
        finally:
            batch.unpersist()

    columns = ("station_id", "message_id", "publish_time", "landed_at", "available_bikes")
    valid = msg.valid_rows(deduplicated_stream(stream, horizon), keep=("landed_at",)).select(*columns)
    run_to_completion(valid.writeStream.foreachBatch(update), checkpoint, spark, STATE_ON_DISK)
    return spark.read.parquet(path).drop("batch")

"""The whole path of the telemetry: status documents, the message log, and each station's window means.

All steps are streams that run until everything landed is read.  What they have done is
kept in their checkpoints, so a later run goes on with new documents only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import lines as ln
from dockpulse.operators import messages as msg
from dockpulse.operators import windows as win
from dockpulse.plans.outputs import results_from_table
from dockpulse.schemas import ENVELOPE
from dockpulse.session import names_in, new_run_dir
from dockpulse.sinks import tables as kt
from dockpulse.sinks import writers
from dockpulse.sources import tables
from dockpulse.streaming.ingest import ingest_job
from dockpulse.streaming.jobs import run_to_completion


def sums_job(spark: SparkSession, log_path: str, sums_path: str, rejects_path: str, checkpoint: str) -> list[str]:
    """Add partial window means of new messages of the log to ``sums_path``; return the new batches.

    The log's messages have no ids, so equal ones all count.  Those that cannot yield a
    reading go to ``rejects_path`` with their reason.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        tag = f"{writers.query_id(spark, checkpoint)}_{batch_id}"
        decoded = msg.decode_rows(batch.select(F.lit(None).cast("long").alias("message_id"), "value", "publish_time", F.col("value").alias("text")), keep=("text",))
        decoded.persist()
        try:
            valid = F.col("reject_code") == msg.VALID_CODE
            reason = msg.reason_text("reject_code").alias("reject_reason")
            writers.append_batch(decoded.filter(~valid).select(F.col("text").alias("value"), "publish_time", reason), rejects_path, tag)
            writers.append_batch(win.window_sums(decoded.filter(valid)), sums_path, tag)
        finally:
            decoded.unpersist()

    before = names_in(spark, sums_path)
    log = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(log_path)
    run_to_completion(log.writeStream.foreachBatch(add), checkpoint)
    return [f"{sums_path}/{name}" for name in names_in(spark, sums_path) if name.startswith("batch=") and name not in before]


def feed_to_averages_job(spark: SparkSession, source: str, log_path: str, output: str) -> DataFrame | None:
    """Publish new documents of ``source`` to the message log and bring the averages up to date; return their table.

    Windows that new messages belong to are averaged again from the partial means of all
    batches, so it makes no difference in which runs the documents of a window arrive.
    Other windows keep their rows and text files.  Other writers' messages in the log count too.
    """
    ingest_job(spark, source, log_path, f"{output}/rejected_documents", f"{output}/progress/ingest")
    sums = f"{output}/sums"
    new = sums_job(spark, log_path, sums, f"{output}/rejected_messages", f"{output}/progress/sums")
    table, current = f"{output}/averages", kt.read_current(spark, f"{output}/averages")
    if not new:
        return current
    changed = spark.read.parquet(*new).select("window_start").distinct()
    every = spark.read.parquet(sums).drop("batch")
    results = win.means_of(win.merge_sums(every.join(changed, "window_start", "left_semi")))
    if current is not None:
        results = results.unionByName(results_from_table(current).join(changed, "window_start", "left_anti"))
    current = kt.replace_table(spark, ln.to_table_rows(results), table)
    writers.write_window_files(ln.format_average_lines(results_from_table(current).join(changed, "window_start", "left_semi")), f"{output}/text")
    return current


def feed_to_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Window means of all status documents of a folder, by way of a new message log."""
    run = new_run_dir(spark, "feed")
    return results_from_table(feed_to_averages_job(spark, tables.stream_path(folder, "status_snapshots"), f"{run}/log", f"{run}/averages"))

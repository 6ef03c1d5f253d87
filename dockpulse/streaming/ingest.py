"""Streaming ingestion: landed status documents in, station messages appended to the message log.

Documents are read as a stream, so each landed file is published once: the
checkpoint records which files are done, and a restart resumes after them.
Each micro-batch is one batch of the message log, so a replayed one does not
publish twice, and other writers of the log keep their rows.  Unusable documents go to a quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import snapshots as snap
from dockpulse.schemas import STATUS_SNAPSHOTS
from dockpulse.sinks.writers import append_batch, append_envelopes, query_id
from dockpulse.streaming.jobs import run_to_completion


def read_document_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STATUS_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def ingest_job(spark: SparkSession, source: str, log_path: str, rejects_path: str, checkpoint: str) -> None:
    """Publish every newly landed document's station entries to the message log, once."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # The query id keeps batches of another checkpoint apart from these.
            tag = f"{query_id(spark, checkpoint)}_{batch_id}"
            append_envelopes(snap.status_messages(batch), log_path, tag)
            append_batch(snap.rejected_documents(batch).select("snapshot_id", "fetched_at", "http_status", "reason"), rejects_path, tag)
        finally:
            batch.unpersist()

    run_to_completion(read_document_stream(spark, source).writeStream.foreachBatch(publish), checkpoint)

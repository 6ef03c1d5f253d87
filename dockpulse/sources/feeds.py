"""Landed feed documents: one JSON file per fetch, as written by a poller.

``read_snapshot_files`` turns a folder of fetched documents into the
status-document table the feed jobs use: the body as text, the fetch time
from the file's modification time and the HTTP status assumed successful
(a poller that lands files only lands successful fetches).  It works on
batch and streaming reads, so ingestion can pick up new fetches as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshot_files(spark: SparkSession, path: str, streaming: bool = False, cycle_seconds: int = 5) -> DataFrame:
    """Fetched documents under ``path`` as (snapshot_id, cycle_id, fetched_at, http_status, body)."""
    reader = spark.readStream if streaming else spark.read
    docs = reader.format("text").option("wholetext", "true").load(path)
    fetched = F.col("_metadata.file_modification_time")
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        F.floor(F.unix_seconds(fetched) / cycle_seconds).cast("bigint").alias("cycle_id"),
        fetched.alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )

"""Batch readers for the landed tables, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.schemas import TABLES

ROWS_PER_PARTITION = 150_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's path as a stream source takes it: a pattern, since a plain path has to be a folder."""
    return table_path(folder, name)[:-1] + "[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table.  Known tables are read with their declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))


def state_of(table: DataFrame) -> str:
    """A key for the files that a table read from disk consists of; it changes when files are added or replaced."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, mixed = files.agg(F.count("*"), F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()
    return f"{count}-{mixed}"


def partitions_for(table: DataFrame) -> int:
    """Number of partitions of about ``ROWS_PER_PARTITION`` rows for a table read from disk.

    Parquet files tell their row counts, so no column is read.
    """
    return max(1, -(-table.count() // ROWS_PER_PARTITION))


def station_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_messages")


def archived_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archived_messages")


def status_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_snapshots")


def info_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "info_snapshots")


def legacy_average_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_average_lines")

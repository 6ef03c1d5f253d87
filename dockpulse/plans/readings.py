"""Jobs over the message log: decoding, quarantine and the sliding-window means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import messages as msg
from dockpulse.operators import windows as win
from dockpulse.session import checkpoint_root
from dockpulse.sources import tables


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message decoded into typed reading fields, with its reject reason."""
    return msg.decode_messages(tables.station_messages(spark, folder))


def reject_invalid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages set aside because they cannot yield a reading, with the original text."""
    return msg.rejected_messages(tables.station_messages(spark, folder))


def valid_readings(spark: SparkSession, folder: str, with_landed_at: bool = False) -> DataFrame:
    """Valid readings of the message log, in partitions of bounded size.

    The task that drops a message's copies also spreads its readings over their windows
    and holds a partial mean for each station and window, several for every message.
    Spark would size such a task by its compressed input alone.
    """
    messages = tables.station_messages(spark, folder)
    return msg.valid_readings(messages, with_landed_at=with_landed_at, partitions=tables.partitions_for(messages))


def shared_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings decoded once and checkpointed to the shared folder.

    Jobs whose plan reads the readings in several branches (ordered
    per-station work, co-groups) use this so the payloads are parsed once,
    and a lost executor re-reads the checkpoint instead of re-decoding.
    """
    checkpoint_root(spark)
    return valid_readings(spark, folder).checkpoint(eager=True)


def station_window_averages_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Batch backfill of the four per-station sliding-window means over the whole log."""
    return win.window_averages(valid_readings(spark, folder))


def sliding_window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return win.sliding_window_assignment(valid_readings(spark, folder))


def key_by_station_window(spark: SparkSession, folder: str, metric: str = "available_bikes") -> DataFrame:
    return win.key_by_station_window(valid_readings(spark, folder), metric)


def _single_mean(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    return win.metric_means(valid_readings(spark, folder), (metric,))


def avg_available_bikes(spark: SparkSession, folder: str) -> DataFrame:
    return _single_mean(spark, folder, "available_bikes")


def avg_available_docks(spark: SparkSession, folder: str) -> DataFrame:
    return _single_mean(spark, folder, "available_docks")


def avg_disabled_bikes(spark: SparkSession, folder: str) -> DataFrame:
    return _single_mean(spark, folder, "disabled_bikes")


def avg_disabled_docks(spark: SparkSession, folder: str) -> DataFrame:
    return _single_mean(spark, folder, "disabled_docks")


def cogroup_metrics(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Co-group the four single-metric means into one wide row per station and window.

    All four come from one set of partial means, so readings are decoded and spread over
    their windows once.
    """
    means = win.single_means(win.window_sums(valid_readings(spark, folder)))
    return win.cogroup_means(means, list(win.RESULT_COLUMNS[3:]), strict)


def window_label(spark: SparkSession, folder: str) -> DataFrame:
    return win.window_labels(win.sliding_window_assignment(valid_readings(spark, folder)))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return win.drop_null_keys(cogroup_metrics(spark, folder))

"""Jobs that maintain tables across runs: dimension and status upserts, history, logs, quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators import lines as ln
from dockpulse.operators import messages as msg
from dockpulse.operators import snapshots as snap
from dockpulse.operators import station_stats as ss
from dockpulse.operators import stations as st
from dockpulse.session import checkpoint_root
from dockpulse.sinks import tables as kt
from dockpulse.sources import tables
from dockpulse.streaming import lateness


def station_dimension_job(spark: SparkSession, folder: str, table_path: str, rejects_path: str) -> DataFrame:
    """Upsert the current station dimension; unusable documents go to the quarantine with their reason.

    A station keeps its latest listing, also when an older document arrives later;
    first and last sighting widen across runs; stations missing from later documents
    stay.  The table keeps the id of the document that each row's attributes come from.
    """
    docs = tables.info_snapshots(spark, folder)
    kt.write_quarantine(st.rejected_info_documents(docs).select("snapshot_id", "fetched_at", "http_status", "reason"), rejects_path)
    rows = st.sightings(docs)
    current = kt.read_current(spark, table_path)
    merged = rows if current is None else st.merge_sightings(current.unionByName(rows))
    return kt.replace_table(spark, merged, table_path).drop("snapshot_id")


def station_history_job(spark: SparkSession, folder: str, table_path: str, listings_path: str) -> DataFrame:
    """Merge new attribute versions into the history table, closing each station's previous version.

    ``listings_path`` keeps what every document has listed, so a document that arrives
    late and interrupts a version splits it, whatever the order of runs.
    """
    fresh = st.listings(tables.info_snapshots(spark, folder))
    return kt.replace_table(spark, st.versions_from_listings(kt.append_new_keys(spark, fresh, listings_path, "snapshot_id")), table_path)


def current_status_job(spark: SparkSession, folder: str, table_path: str, seen_path: str) -> DataFrame:
    """Upsert each station's most recent valid reading; an older reading never replaces a newer one.

    ``seen_path`` holds the id and station of every message that earlier runs have
    read (no station: rejected), so a message counts once however often it arrives.
    It is written last: a run that stops before that is simply repeated.
    """
    new = msg.decode_messages(tables.station_messages(spark, folder))
    seen = kt.read_if_exists(spark, seen_path)
    if seen is not None:
        new = new.join(seen.select("message_id"), "message_id", "left_anti")
    checkpoint_root(spark)
    new = new.checkpoint()
    valid = F.col("reject_reason").isNull()
    read = new.select("message_id", F.when(valid, F.col("station_id")).alias("station_id"))
    counts = (read if seen is None else seen.unionByName(read)).filter(F.col("station_id").isNotNull()).groupBy("station_id").count()
    status = ss.current_station_status(new.filter(valid))
    current = kt.read_current(spark, table_path)
    latest = kt.latest_rows(status if current is None else current.unionByName(status), "station_id", ["publish_time", "message_id"])
    columns = latest.columns
    counted = latest.drop("message_count").join(counts.withColumnRenamed("count", "message_count"), "station_id").select(columns)
    table = kt.replace_table(spark, counted, table_path)
    read.write.mode("append").parquet(seen_path)
    return table


def deduplicated_log_job(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    """Write the deduplicated message log; later runs add only message ids not written before."""
    dedup = msg.deduplicate_messages(tables.station_messages(spark, folder))
    return kt.append_new_keys(spark, dedup, log_path, "message_id")


def quarantine_status_documents(spark: SparkSession, folder: str, rejects_path: str) -> None:
    """Write rejected status documents with their reason to the quarantine."""
    docs = tables.status_snapshots(spark, folder)
    kt.write_quarantine(snap.rejected_documents(docs), rejects_path)


def quarantine_messages(spark: SparkSession, folder: str, rejects_path: str, strict: bool = False) -> None:
    """Write rejected messages to the quarantine; in strict mode the job fails on the first reject."""
    rejected = msg.rejected_messages(tables.station_messages(spark, folder))
    if strict:
        rejected = msg.fail_on_reject(rejected)
    kt.write_quarantine(rejected, rejects_path)


def corrected_averages_job(spark: SparkSession, folder: str, emitted: DataFrame, table_path: str) -> DataFrame:
    """Merge corrections of late readings into the averages that the stream emitted, one row per station and window.

    ``emitted`` are the stream's rows of the averages table.  The table in ``table_path``
    then equals a backfill; running it again leaves it unchanged.
    """
    checkpoint_root(spark)
    valid = msg.valid_readings(tables.station_messages(spark, folder), with_landed_at=True).checkpoint()
    corrected = ln.to_table_rows(lateness.corrected_averages(valid))
    return kt.replace_table(spark, emitted.join(corrected, ["station_id", "timestamp"], "left_anti").unionByName(corrected), table_path)

"""Station-status feed documents: validation, flattening, conforming and message encoding.

A document is usable when its fetch returned HTTP 200 and its body is one
strict JSON object with an array at ``data.stations``.  Bodies are parsed
once into a VARIANT; entries keep their array position as ``entry_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.functions import conform as cf
from dockpulse.functions import strict_json as sj
from dockpulse.schemas import FEED_STATUS_FIELDS

HTTP_STATUS, MALFORMED, NO_STATIONS = "http_status", "malformed", "no_stations"

# Feed entries read with every declared field as text (numbers keep their JSON spelling).
_ENTRY_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in FEED_STATUS_FIELDS])
# Entries are first read as text each, so that one that is no object does not void its neighbours.
_STATIONS_TEXT = T.StructType(
    [T.StructField("data", T.StructType([T.StructField("stations", T.ArrayType(T.StringType()))]))]
)


def _entries() -> Column:
    """The declared fields of every entry of a parsed document; NULL for an entry that is no object.

    The parsed entry tells its kind, its text how a number was written.
    """
    texts = F.from_json("body", _STATIONS_TEXT, {"allowSingleQuotes": "false"})["data"]["stations"]
    read = lambda text: F.from_json(text, _ENTRY_TEXT, {"allowSingleQuotes": "false"})
    return F.zip_with("_stations", texts, lambda entry, text: F.when(F.schema_of_variant(entry).startswith("OBJECT"), read(text)))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_w`` (parsed body), ``_stations`` (array of VARIANT entries) and ``reason``."""
    parsed = docs.withColumn("_w", sj.wrapped_parse(body))
    ok = sj.is_single_object(F.col(body), F.col("_w"))
    stations = F.try_variant_get("_w", "$[0].data.stations", "array<variant>")
    with_arr = parsed.select(*docs.columns, "_w", ok.alias("_ok"), stations.alias("_stations"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit(HTTP_STATUS))
        .when(~F.col("_ok"), F.lit(MALFORMED))
        .when(F.col("_stations").isNull(), F.lit(NO_STATIONS))
    )
    return with_arr.withColumn("reason", reason)


def snapshot_validation(docs: DataFrame) -> DataFrame:
    p = parse_documents(docs)
    return p.select(
        "snapshot_id",
        F.col("reason").isNull().alias("usable"),
        "reason",
        F.when(F.col("reason").isNull(), F.size("_stations")).cast("int").alias("station_entries"),
    )


def usable_documents(docs: DataFrame) -> DataFrame:
    return parse_documents(docs).filter(F.col("reason").isNull())


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Documents set aside, with their reason, for the quarantine."""
    return parse_documents(docs).filter(F.col("reason").isNotNull()).select(*docs.columns, "reason")


def entry_variants(docs: DataFrame) -> DataFrame:
    """One row per entry of each usable document: ids, ``entry_index`` and the entry as VARIANT."""
    u = usable_documents(docs)
    keep = [c for c in ("snapshot_id", "cycle_id", "fetched_at") if c in docs.columns]
    return u.select(*keep, F.posexplode("_stations").alias("entry_index", "_entry")).withColumn(
        "entry_index", F.col("entry_index").cast("int")
    )


def explode_stations(docs: DataFrame) -> DataFrame:
    """One row per station entry of each usable document, feed scalars kept as their JSON text."""
    u = usable_documents(docs)
    keep = [c for c in ("snapshot_id", "cycle_id", "fetched_at") if c in docs.columns]
    rows = u.select(*keep, F.posexplode(_entries()).alias("entry_index", "_e"))
    return rows.select(
        *keep,
        F.col("entry_index").cast("int").alias("entry_index"),
        *[F.col(f"_e.{f}").alias(f) for f in FEED_STATUS_FIELDS],
    )


def snapshot_scan(docs: DataFrame) -> DataFrame:
    """Usable status documents with their body read into the declared feed schema (scalars as text)."""
    u = usable_documents(docs)
    keep = [c for c in ("snapshot_id", "cycle_id", "fetched_at") if c in docs.columns]
    return u.select(*keep, F.struct(_entries().alias("stations")).alias("data"))


def union_snapshots(docs: DataFrame) -> DataFrame:
    """Per poll cycle and station id text: copies of the entry across the cycle's usable documents."""
    entries = explode_stations(docs)
    per_station = entries.groupBy("cycle_id", "station_id").agg(F.count(F.lit(1)).alias("copies"))
    per_cycle = usable_documents(docs).groupBy("cycle_id").agg(F.count(F.lit(1)).alias("documents"))
    return per_station.join(per_cycle, "cycle_id").select("cycle_id", "station_id", "copies", "documents")


def conform_records(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entries fitted to the declared record types; unknown fields dropped, bad values NULL.

    ``keep`` names columns of the document to carry along.
    """

    def f(name: str):
        return sj.field(F.col("_entry"), f"$.{name}")

    return entry_variants(docs).select(
        "snapshot_id",
        "entry_index",
        cf.to_bigint(f("station_id")).alias("station_id"),
        cf.to_boolean(f("eightd_has_available_keys")).alias("eightd_has_available_keys"),
        *[cf.to_bigint(f(n)).alias(n) for n in ("num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled")],
        cf.to_text(f("is_renting")).alias("is_renting"),
        cf.to_bigint(f("last_reported")).alias("last_reported"),
        *keep,
    )


def normalize_status(conformed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename conformed feed fields to station-status names; ``rent_status`` is the truthiness of is_renting."""
    return conformed.select(
        "snapshot_id",
        "entry_index",
        "station_id",
        F.col("eightd_has_available_keys").alias("available_key_id"),
        F.col("num_bikes_available").alias("available_bikes"),
        F.col("num_bikes_disabled").alias("disabled_bikes"),
        F.col("num_docks_available").alias("available_docks"),
        F.col("num_docks_disabled").alias("disabled_docks"),
        cf.truthy(F.col("is_renting")).alias("rent_status"),
        "last_reported",
        *keep,
    )


STATUS_KEYS = ("station_id", "available_key_id", "available_bikes", "disabled_bikes", "available_docks", "disabled_docks", "rent_status", "last_reported")


def message_text() -> Column:
    """JSON text of a normalized entry, keys in declared order and NULLs written out."""
    return F.to_json(F.struct(*[F.col(k) for k in STATUS_KEYS]), {"ignoreNullFields": "false"})


def encode_messages(status: DataFrame) -> DataFrame:
    return status.select("snapshot_id", "entry_index", message_text().alias("value"))


def status_messages(docs: DataFrame) -> DataFrame:
    """Normalized entries with their encoded message and the document's fetch time as publish time."""
    status = normalize_status(conform_records(docs, ("fetched_at",)), ("fetched_at",))
    return status.select("snapshot_id", "entry_index", "station_id", message_text().alias("value"), F.col("fetched_at").alias("publish_time"))


def feed_freshness(docs: DataFrame, stale_seconds: int = 300) -> DataFrame:
    u = usable_documents(docs)
    upd_t = sj.json_type(F.col("_w"), "$[0].last_updated")
    heads = u.select(
        "snapshot_id",
        "fetched_at",
        F.when(upd_t == "BIGINT", F.try_variant_get("_w", "$[0].last_updated", "bigint")).alias("last_updated"),
    )
    entries = conform_records(docs, ("fetched_at",))
    cutoff = F.unix_micros("fetched_at") / F.lit(1_000_000.0) - F.lit(float(stale_seconds))
    per_doc = entries.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("last_reported") < cutoff, 1)).alias("stale_entries"),
        F.count(F.when(F.col("last_reported").isNull(), 1)).alias("unknown_entries"),
    )
    out = heads.join(per_doc, "snapshot_id", "left")
    return out.select(
        "snapshot_id",
        "fetched_at",
        "last_updated",
        (F.unix_micros("fetched_at") / F.lit(1_000_000.0) - F.col("last_updated")).alias("feed_age_seconds"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("entries", "stale_entries", "unknown_entries")],
    )


def cycle_copy_consistency(docs: DataFrame) -> DataFrame:
    p = parse_documents(docs).select("cycle_id", "fetched_at", "body", F.col("reason").isNull().alias("_usable"))
    return p.groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("_usable"), 1)).alias("usable"),
        F.count_distinct(F.when(F.col("_usable"), F.col("body"))).alias("distinct_bodies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).select(
        "cycle_id", "documents", "usable", "distinct_bodies",
        (F.col("distinct_bodies") <= 1).alias("identical"), "first_fetched_at", "last_fetched_at",
    )


def schema_drift_fields(docs: DataFrame, declared: tuple[str, ...] = FEED_STATUS_FIELDS) -> DataFrame:
    """Undeclared fields of feed entries and how widely they occur; declared fields and how often they are missing."""
    ev = entry_variants(docs)
    objs = ev.select(
        "snapshot_id", "entry_index", F.map_keys(F.try_variant_get("_entry", "$", "map<string,variant>")).alias("_keys")
    ).filter(F.col("_keys").isNotNull())
    declared_arr = F.array(*[F.lit(d) for d in declared])
    extra = objs.select("snapshot_id", F.explode(F.array_except("_keys", declared_arr)).alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("snapshot_id").alias("documents")
    ).select("field", F.lit(False).alias("declared"), "entries", "documents")
    lacking = objs.select("snapshot_id", F.explode(F.array_except(declared_arr, "_keys")).alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("snapshot_id").alias("documents")
    )
    # Every declared field gets a row, zero when no entry lacks it.
    spark = docs.sparkSession
    names = spark.createDataFrame([(d,) for d in declared], "field string")
    known = names.join(lacking, "field", "left").select(
        "field",
        F.lit(True).alias("declared"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
    )
    return extra.unionByName(known)

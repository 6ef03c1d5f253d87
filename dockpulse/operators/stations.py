"""Station-information documents: declared attributes, the current dimension and its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import conform as cf
from dockpulse.functions import strict_json as sj
from dockpulse.operators.snapshots import entry_variants, rejected_documents
from dockpulse.schemas import STATION

ATTRIBUTES = ("name", "short_name", "lat", "lon", "region_id", "external_id", "rental_methods", "capacity")


def station_dimension(docs: DataFrame) -> DataFrame:
    """One row per entry of each usable document, projected onto the nine declared attributes."""
    ev = entry_variants(docs)
    e = F.col("_entry")

    def f(name: str) -> Column:
        return sj.field(e, f"$.{name}")

    return ev.select(
        "snapshot_id",
        "entry_index",
        cf.to_text(f("name")).alias("name"),
        cf.to_text(f("short_name")).alias("short_name"),
        cf.to_double(f("lat")).alias("lat"),
        cf.to_double(f("lon")).alias("lon"),
        cf.to_bigint(f("region_id")).alias("region_id"),
        cf.to_bigint(f("station_id")).alias("station_id"),
        cf.to_text(f("external_id")).alias("external_id"),
        F.try_variant_get(e, "$.rental_methods", "array<string>").alias("rental_methods"),
        cf.to_bigint(f("capacity")).alias("capacity"),
    )


def override_columns(stations: DataFrame, values: dict) -> DataFrame:
    """Replace declared attributes with constants; an undeclared name is an error."""
    types = {fld.name: fld.dataType for fld in STATION.fields}
    unknown = [k for k in values if k not in types]
    if unknown:
        raise ValueError(f"not declared station attributes: {unknown}")
    return stations.withColumns({k: F.lit(v).cast(types[k]) for k, v in values.items()})


def listings(docs: DataFrame) -> DataFrame:
    """Each station's listing per usable document (its last entry there), with the fetch time."""
    dim = station_dimension(docs).filter(F.col("station_id").isNotNull())
    times = docs.select("snapshot_id", "fetched_at")
    rows = dim.join(times, "snapshot_id")
    best = F.max(F.struct("entry_index", *ATTRIBUTES)).alias("_b")
    per_doc = rows.groupBy("station_id", "snapshot_id", "fetched_at").agg(best)
    return per_doc.select("station_id", "snapshot_id", "fetched_at", *[F.col(f"_b.{a}").alias(a) for a in ATTRIBUTES])


def merge_sightings(rows: DataFrame) -> DataFrame:
    """One row per station: attributes of its latest listing, with that document's id, and its first and last sighting.

    ``rows`` are listings or rows merged earlier, whose attributes date from
    ``last_seen``; merging in any order gives the same result.
    """
    latest = F.max(F.struct("last_seen", "snapshot_id", *ATTRIBUTES)).alias("_b")
    out = rows.groupBy("station_id").agg(latest, F.min("first_seen").alias("first_seen"))
    return out.select("station_id", *[F.col(f"_b.{a}").alias(a) for a in ATTRIBUTES], "first_seen", "_b.last_seen", "_b.snapshot_id")


def sightings(docs: DataFrame) -> DataFrame:
    """Listings of all stations merged into one row per station."""
    return merge_sightings(listings(docs).withColumns({"first_seen": F.col("fetched_at"), "last_seen": F.col("fetched_at")}))


def load_station_dimension(docs: DataFrame) -> DataFrame:
    """Current attributes of every listed station, from its latest listing, with first and last sighting."""
    return sightings(docs).drop("snapshot_id")


def versions_from_listings(lst: DataFrame) -> DataFrame:
    """Versions of station attributes from listings ordered by fetch time then document id."""
    lst = lst.withColumn("_attrs", F.struct(*ATTRIBUTES))
    w = Window.partitionBy("station_id").orderBy("fetched_at", "snapshot_id")
    marked = lst.withColumn("_prev", F.lag("_attrs").over(w)).withColumn("_n", F.row_number().over(w))
    versions = marked.filter((F.col("_n") == 1) | ~F.col("_attrs").eqNullSafe(F.col("_prev")))
    return versions.select(
        "station_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        *ATTRIBUTES,
    )


def station_dimension_history(docs: DataFrame) -> DataFrame:
    """One row per station and period during which its listed attributes stayed the same."""
    return versions_from_listings(listings(docs))


def station_capacity_changes(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("station_id").orderBy("valid_from")
    h = history.select("station_id", "valid_from", "capacity", F.lag("capacity").over(w).alias("old_capacity"), F.row_number().over(w).alias("_n"))
    return h.filter((F.col("_n") > 1) & ~F.col("capacity").eqNullSafe(F.col("old_capacity"))).select(
        "station_id", F.col("valid_from").alias("changed_at"), "old_capacity", F.col("capacity").alias("new_capacity")
    )


def rejected_info_documents(docs: DataFrame) -> DataFrame:
    return rejected_documents(docs)

"""Nearest-neighbour search on great-circle distance without comparing all pairs.

Points lie on the unit sphere and are bucketed into cubes by their x, y and z,
so neither poles nor the 180th meridian matter.  A source point compares itself
only with targets in its own and the 26 surrounding cubes, which hold every point
nearer than the edge of a cube.  A source is settled once ``k`` candidates lie
within that distance; the others go on to cubes of twice the size.  The largest
cubes cover the sphere, so every source is settled exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.session import checkpoint_root

EARTH_RADIUS_M = 6371008.8
# Edge of the smallest cubes: about as far as neighbouring stations of a city are apart.
FIRST_EDGE_M = 1000.0
AXES = ("_x", "_y", "_z")


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6371008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _on_sphere(points: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def within(sources: DataFrame, targets: DataFrame, radius_m: float) -> DataFrame:
    """Every source with each target at most ``radius_m`` away: their columns but the targets' position, and ``distance_m``.

    Both have ``lat`` and ``lon``.  With cubes as large as the radius, all such targets lie
    in the source's own and the surrounding cubes.
    """
    edge = radius_m / EARTH_RADIUS_M
    cubes = [F.floor(F.col(axis) / edge) for axis in AXES]
    probes = _on_sphere(sources).withColumns({f"c{i}": c for i, c in enumerate(cubes)}).drop(*AXES)
    for i in range(3):
        probes = probes.withColumn("_step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(f"c{i}", F.col(f"c{i}") + F.col("_step")).drop("_step")
    placed = _on_sphere(targets).withColumns({f"c{i}": c for i, c in enumerate(cubes)}).drop(*AXES)
    pairs = probes.join(placed.withColumnsRenamed({"lat": "_lat", "lon": "_lon"}), ["c0", "c1", "c2"])
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    return pairs.withColumn("distance_m", distance).filter(F.col("distance_m") <= radius_m).drop("c0", "c1", "c2", "_lat", "_lon")


def nearest(sources: DataFrame, targets: DataFrame, k: int, first_edge_m: float = FIRST_EDGE_M, exclude_same_id: bool = True) -> DataFrame:
    """The ``k`` nearest targets of every source, ranked by distance then target id.

    ``sources`` and ``targets`` have ``id``, ``lat`` and ``lon``; targets may
    carry more columns, which are passed through.  Returns ``id``, ``rank``,
    ``neighbor_id``, ``distance_m`` and the extra target columns.
    """
    checkpoint_root(sources.sparkSession)
    extra = [c for c in targets.columns if c not in ("id", "lat", "lon")]
    # Every size of cubes reads both inputs again; they are computed once.
    targets = _on_sphere(targets).checkpoint()
    pending = _on_sphere(sources.select("id", "lat", "lon")).checkpoint()
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    edge = first_edge_m / EARTH_RADIUS_M
    results = []
    while not pending.isEmpty():
        last = edge >= 2
        cubes = [F.floor(F.col(axis) / edge) for axis in AXES]
        probes = pending.select(F.col("id").alias("src"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), *[c.alias(f"c{i}") for i, c in enumerate(cubes)])
        for i in range(3):
            probes = probes.withColumn("_step", F.explode(around)).withColumn(f"c{i}", F.col(f"c{i}") + F.col("_step")).drop("_step")
        placed = targets.select("id", "lat", "lon", *extra, *[c.alias(f"c{i}") for i, c in enumerate(cubes)])
        pairs = probes.join(placed, ["c0", "c1", "c2"])
        if exclude_same_id:
            pairs = pairs.filter(F.col("src") != F.col("id"))
        distance = haversine_m(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon"))
        pairs = pairs.select("src", F.col("id").alias("neighbor_id"), *extra, distance.alias("distance_m"))
        ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("src").orderBy("distance_m", "neighbor_id")))
        # An arc is longer than its chord, so arcs up to the edge stay within the surrounding cubes.
        near = ranked.filter((F.col("rank") <= k) & (F.lit(last) | (F.col("distance_m") <= edge * EARTH_RADIUS_M))).checkpoint()
        if last:
            results.append(near)
            break
        settled = near.filter(F.col("rank") == k).select("src")
        results.append(near.join(settled, "src", "left_semi"))
        pending = pending.join(settled, pending.id == settled.src, "left_anti").checkpoint()
        edge *= 2
    columns = [F.col("src").alias("id"), F.col("rank").cast("int").alias("rank"), "neighbor_id", "distance_m", *extra]
    if not results:
        empty = targets.limit(0).select(F.col("id").alias("src"), F.lit(0).alias("rank"), F.col("id").alias("neighbor_id"), F.lit(0.0).alias("distance_m"), *extra)
        return empty.select(columns)
    return reduce(DataFrame.unionByName, results).select(columns)

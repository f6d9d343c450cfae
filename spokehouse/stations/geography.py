"""Geospatial analyses of trip destinations and station locations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import usable_point
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.kmeans import kmeans
from spokehouse.operators.nearest import with_nearest_site
from spokehouse.operators.polygons import with_zone
from spokehouse.operators.ranking import collect_rows_at_positions
from spokehouse.sources.scratch import materialise_with_metrics
from spokehouse.stations.directory import station_positions

# A grid cell's id is cell_y * _GRID_ROW_STRIDE + cell_x, which sorts cells in row-major order.
_GRID_ROW_STRIDE = 1 << 32


def _filter_valid_destinations(trips: DataFrame) -> DataFrame:
    return trips.filter(usable_point("end_lat", "end_lng"))


def zone_destinations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count arrivals per year and postal zone, with their share of the yearly total. Unmatched trips get a null zone."""
    points = _filter_valid_destinations(trips).select("year", "end_lat", "end_lng")
    zoned_points = with_zone(
        points, "end_lat", "end_lng", zones, expected_points=trips.count()
    )
    arrivals = zoned_points.groupBy("year", "zone_id").agg(
        F.count("*").alias("arrivals")
    )
    share = F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy("year"))
    enriched_arrivals = arrivals.join(
        zones.select("zone_id", "zone_name"), "zone_id", "left"
    )
    return enriched_arrivals.select(
        "year", "zone_id", "zone_name", "arrivals", share.alias("share")
    )


def nearest_station_for_dockless(trips: DataFrame, radius_m: float = 200) -> DataFrame:
    """Return rides with no end station, each with the nearest station within ``radius_m`` and its distance."""
    dockless_rides = (
        _filter_valid_destinations(trips)
        .filter(F.isnull("end_station_id"))
        .select("feed", "ride_id", "end_lat", "end_lng")
    )
    stations = station_positions(trips).withColumnRenamed("station_id", "site_id")
    return with_nearest_site(
        dockless_rides, "end_lat", "end_lng", stations, radius_m
    ).select(
        *dockless_rides.columns,
        F.col("site_id").alias("station_id"),
        F.round("distance_m").cast("int").alias("distance_m"),
    )


def destination_hotspots(trips: DataFrame, cells_per_degree: int = 512) -> DataFrame:
    """Return the grid cells with at least the mean arrival count, grouping adjacent cells into hotspots.

    A hotspot is identified by its cell with the lowest ``cell_y``, then the lowest ``cell_x``.
    """
    cell_y, cell_x = (
        F.floor(F.col(axis) * cells_per_degree).cast("int")
        for axis in ("end_lat", "end_lng")
    )
    cells = _filter_valid_destinations(trips).groupBy(
        cell_y.alias("cell_y"), cell_x.alias("cell_x")
    )
    cells, metrics = materialise_with_metrics(
        cells.agg(F.count("*").alias("arrivals")),
        cells=F.count("*"),
        arrivals=F.sum("arrivals"),
    )
    min_arrivals = (
        -(-metrics["arrivals"] // metrics["cells"]) if metrics["cells"] else 0
    )
    dense_cells = cells.filter(F.col("arrivals") >= min_arrivals).withColumn(
        "node", F.col("cell_y") * _GRID_ROW_STRIDE + F.col("cell_x")
    )

    forward_neighbours = F.array(
        *(
            F.col("node") + offset
            for offset in (
                1,
                _GRID_ROW_STRIDE - 1,
                _GRID_ROW_STRIDE,
                _GRID_ROW_STRIDE + 1,
            )
        )
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(forward_neighbours).alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )

    assignments = dense_cells.join(connected_components(edges), "node", "left")
    assignments = assignments.withColumn("component", F.coalesce("component", "node"))
    hotspots = assignments.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("hotspot_y"),
        F.min_by("cell_x", "node").alias("hotspot_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("arrivals").alias("hotspot_arrivals"),
    )
    return (
        LookupTable(hotspots, ["component"])
        .attach(assignments)
        .drop("component", "node")
    )


def station_geo_clusters(
    trips: DataFrame, num_clusters: int = 8, iterations: int = 20
) -> DataFrame:
    """Cluster stations by position with k-means, returning each station's cluster id, centroid and cluster size.

    Centroids are initialised from stations evenly spaced in id order, so the result is deterministic. Longitude is
    scaled to the length of a degree at the stations' mean latitude.
    """
    stations, metrics = materialise_with_metrics(
        station_positions(trips), count=F.count("*"), lat=F.avg("lat")
    )
    lng_scale = math.cos(math.radians(metrics["lat"] or 0))
    stations = stations.select(
        "station_id", F.col("lat").alias("y"), (F.col("lng") * lng_scale).alias("x")
    )
    initial_centroids = [[0.0, 0.0]] * num_clusters
    if metrics["count"]:
        seed_indexes = [
            cluster * metrics["count"] // num_clusters
            for cluster in range(num_clusters)
        ]
        initial_centroids = [
            [row["y"], row["x"]]
            for row in collect_rows_at_positions(stations, "station_id", seed_indexes)
        ]

    clustering = kmeans(stations, ["y", "x"], initial_centroids, iterations)
    cluster_id = F.col("cluster_id")
    return clustering.points.select(
        "station_id",
        "cluster_id",
        F.lit([y for y, _ in clustering.centres])[cluster_id].alias("centre_lat"),
        F.lit([x / lng_scale for _, x in clustering.centres])[cluster_id].alias(
            "centre_lng"
        ),
        F.lit(clustering.sizes)[cluster_id].cast("long").alias("cluster_size"),
    )

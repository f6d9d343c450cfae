"""Point-in-polygon as an equi-join on grid cells, treating longitude and latitude as planar coordinates.

Each cell lists its candidate zones, keeping only the edges that an eastward ray from the cell can intersect.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import LookupTable

# Target points per cell, subject to (min, max) cells per zone. A finer grid takes longer to build, but more of its
# cells lie entirely inside a zone, where the point-in-polygon test is skipped.
_POINTS_PER_CELL = 40
_CELLS_PER_ZONE = (100, 1024)


def _polygon_edges(boundary: Column) -> Column:
    next_vertices = F.concat(
        F.slice(boundary, 2, F.size(boundary)), F.slice(boundary, 1, 1)
    )
    return F.zip_with(
        boundary,
        next_vertices,
        lambda start, end: F.struct(
            start["lng"].alias("x1"),
            start["lat"].alias("y1"),
            end["lng"].alias("x2"),
            end["lat"].alias("y2"),
        ),
    )


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Build a ray-casting SQL predicate: the point is on an edge, or its eastward ray crosses an odd number of them."""
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    crosses = f"(e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    in_bbox = " AND ".join(
        f"{value} >= least(e.{axis}1, e.{axis}2) AND {value} <= greatest(e.{axis}1, e.{axis}2)"
        for axis, value in (("x", x), ("y", y))
    )
    return f"(size(filter({edges}, e -> {crosses})) % 2 = 1 OR exists({edges}, e -> {in_bbox} AND {cross_product} = 0))"


def _estimate_cell_size(zones: DataFrame, expected_points: int) -> float:
    """Return a cell size at which zone bounding boxes of any shape cover roughly the target number of cells."""
    width, height = (
        F.array_max(f"boundary.{axis}") - F.array_min(f"boundary.{axis}")
        for axis in ("lng", "lat")
    )
    zone_count, avg_area, avg_extent = zones.agg(
        F.count("*"), F.avg(width * height), F.avg(width + height)
    ).first()
    if not avg_extent:
        return 1.0
    min_cells, max_cells = _CELLS_PER_ZONE
    target_cells = min(
        max(expected_points / _POINTS_PER_CELL / zone_count, min_cells), max_cells
    )
    return max(math.sqrt(avg_area / target_cells), avg_extent / target_cells)


def _grid(zones: DataFrame, cell_size: float) -> DataFrame:
    """Return each cell's candidate ``zones``, sorted by id. Edges are null for a zone that covers the whole cell."""

    def cell_sql(value: str) -> str:
        return f"floor({value} / {cell_size!r}D)"

    def cell_range_sql(axis: str) -> str:
        return f"sequence({cell_sql(f'array_min(boundary.{axis})')}, {cell_sql(f'array_max(boundary.{axis})')})"

    overlaps_row = f"{cell_sql('least(e.y1, e.y2)')} <= cell_y AND cell_y <= {cell_sql('greatest(e.y1, e.y2)')}"
    centre_inside = _point_in_polygon_sql(
        "edges",
        f"((cell_x + 0.5D) * {cell_size!r}D)",
        f"((cell_y + 0.5D) * {cell_size!r}D)",
    )
    cells = (
        zones.repartition(zones.sparkSession.sparkContext.defaultParallelism)
        .withColumn("edges", _polygon_edges(F.col("boundary")))
        .selectExpr(
            "zone_id",
            "edges",
            f"{cell_range_sql('lng')} AS columns",
            f"explode({cell_range_sql('lat')}) AS cell_y",
        )
        .withColumn("edges", F.expr(f"filter(edges, e -> {overlaps_row})"))
        .selectExpr("zone_id", "edges", "cell_y", "explode(columns) AS cell_x")
        .withColumn(
            "edges",
            F.expr(f"filter(edges, e -> {cell_sql('greatest(e.x1, e.x2)')} >= cell_x)"),
        )
        .withColumn(
            "on_border",
            F.expr(f"exists(edges, e -> {cell_sql('least(e.x1, e.x2)')} <= cell_x)"),
        )
        .filter(f"on_border OR {centre_inside}")
    )
    candidate = F.struct(
        "zone_id", F.when(F.col("on_border"), F.col("edges")).alias("edges")
    )
    return cells.groupBy("cell_y", "cell_x").agg(
        F.sort_array(F.collect_list(candidate)).alias("zones")
    )


def with_zone(
    points: DataFrame, lat: str, lng: str, zones: DataFrame, expected_points: int
) -> DataFrame:
    """Add the lowest ``zone_id`` whose ``boundary`` contains the point, edges included; null if none does.

    ``expected_points`` only tunes the grid and needn't be exact.
    """
    cell_size = _estimate_cell_size(zones, expected_points)
    indexed_points = points.withColumns(
        {
            "cell_y": F.floor(F.col(lat) / cell_size),
            "cell_x": F.floor(F.col(lng) / cell_size),
        }
    )
    grid = _grid(zones, cell_size).selectExpr(
        "cell_y",
        "cell_x",
        "if(zones[0].edges IS NULL, zones[0].zone_id, NULL) AS covering_zone",
        "if(zones[0].edges IS NULL, NULL, zones) AS zones",
    )
    containing_zones = f"filter(zones, zone -> zone.edges IS NULL OR {_point_in_polygon_sql('zone.edges', lng, lat)})"
    zone_id = f"coalesce(covering_zone, get({containing_zones}, 0).zone_id) AS zone_id"
    return (
        LookupTable(grid, ["cell_y", "cell_x"])
        .attach(indexed_points)
        .selectExpr(*points.columns, zone_id)
    )

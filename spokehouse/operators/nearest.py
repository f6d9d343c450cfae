"""Exact nearest-neighbour join of points to sites within a radius, at any location and any site density.

Space is divided into a grid of cubes, each listing the candidate sites for the points inside it. Cubes with too many
candidates are subdivided, and each child cube prunes the sites that are farther than a reference site from all of its
points (the filtering test of Kanungo et al., "An efficient k-means clustering algorithm", 2002). Each point is
therefore compared with only a few sites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import to_cartesian_m, haversine_distance_m
from spokehouse.operators.joins import LookupTable
from spokehouse.session import preserve_shuffle_parallelism
from spokehouse.sources.scratch import materialise

SITES_PER_CUBE = 32
_SPLITS_PER_AXIS = 4
# Candidates left in a cube this small are practically equidistant, so subdividing further wouldn't prune them.
_MIN_CUBE_SIDE_M = 0.01
# Well above the floating-point error of a position, so rounding never causes a site to be pruned.
_TOLERANCE_M = 1e-6

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]


def _cube_coordinates(lat: str, lng: str, side_m: float) -> dict[str, Column]:
    return {
        name: F.floor(coord / side_m)
        for name, coord in zip(_CUBE_COLUMNS, to_cartesian_m(lat, lng))
    }


def _explode_cubes_in_radius(
    sites: DataFrame, radius_m: float, side_m: float
) -> DataFrame:
    """Pair each ``site`` with every cube within the radius. Co-located sites are deduplicated to the lowest id."""
    coords = (
        value.alias(axis) for axis, value in zip(_AXES, to_cartesian_m("lat", "lng"))
    )
    unique_sites = sites.groupBy("lat", "lng").agg(F.min("site_id").alias("id"))
    candidates = unique_sites.select(
        F.struct("id", "lat", "lng", *coords).alias("site")
    )
    search_radius_m = radius_m + _TOLERANCE_M
    for axis in _AXES:
        first, last = (
            f"floor((site.{axis} {sign} {search_radius_m!r}D) / {side_m!r}D)"
            for sign in "-+"
        )
        candidates = candidates.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    gaps_sq = (
        f"pow(greatest(abs(site.{axis} - {_cube_centre_sql(axis, side_m)}) - {side_m / 2!r}D, 0), 2)"
        for axis in _AXES
    )
    return candidates.filter(f"{' + '.join(gaps_sq)} <= {search_radius_m**2!r}D")


def _cube_centre_sql(axis: str, side_m: float) -> str:
    return f"((cube_{axis} + 0.5D) * {side_m!r}D)"


def _prune_dominated_sites(candidates: DataFrame, side_m: float) -> DataFrame:
    """Drop sites farther than the cube's most central site from all eight corners, and so from any point inside."""
    centre_dist_sq = " + ".join(
        f"pow(site.{axis} - {_cube_centre_sql(axis, side_m)}, 2)" for axis in _AXES
    )
    central_sites = LookupTable(
        candidates.groupBy(_CUBE_COLUMNS).agg(
            F.expr(f"min_by(site, {centre_dist_sq}) AS rival")
        ),
        _CUBE_COLUMNS,
    )
    min_dist_sq_diff = " + ".join(
        f"(site.{axis} - rival.{axis}) * (site.{axis} + rival.{axis} - 2 * {_cube_centre_sql(axis, side_m)})"
        f" - {side_m!r}D * abs(site.{axis} - rival.{axis})"
        for axis in _AXES
    )
    margin = f"{_TOLERANCE_M!r}D * (sqrt({centre_dist_sq}) + {side_m!r}D)"
    return (
        central_sites.match(candidates)
        .filter(f"{min_dist_sq_diff} <= {margin}")
        .drop("rival")
    )


def _select_nearest_site(
    points: DataFrame, lat: str, lng: str, radius_m: float
) -> DataFrame:
    def with_distance(site: Column) -> Column:
        distance = haversine_distance_m(
            F.col(lat), F.col(lng), site["lat"], site["lng"]
        )
        return F.struct(distance.alias("distance_m"), site["id"].alias("site_id"))

    in_radius = F.filter(
        F.transform("sites", with_distance), lambda site: site["distance_m"] <= radius_m
    )
    return (
        points.withColumn("nearest", F.array_min(in_radius))
        .select("*", "nearest.*")
        .drop("sites", "nearest", *_CUBE_COLUMNS)
    )


def with_nearest_site(
    points: DataFrame,
    lat: str,
    lng: str,
    sites: DataFrame,
    radius_m: float,
    sites_per_cube: int = SITES_PER_CUBE,
) -> DataFrame:
    """Add ``site_id`` and ``distance_m`` for the nearest site in ``sites`` (``site_id``, ``lat``, ``lng``).

    Ties are broken by lowest id. Both columns are null if no site is within ``radius_m`` by great-circle distance.
    """
    side_m = 2.0 * radius_m
    with preserve_shuffle_parallelism(points.sparkSession):
        candidates = materialise(_explode_cubes_in_radius(sites, radius_m, side_m))
    points = points.withColumns(_cube_coordinates(lat, lng, side_m))
    resolved_dfs = []
    while True:
        needs_split = (F.col("count") > sites_per_cube) & F.lit(
            side_m > _MIN_CUBE_SIDE_M
        )
        dense_cubes = LookupTable(
            candidates.groupBy(_CUBE_COLUMNS).count().filter(needs_split), _CUBE_COLUMNS
        )
        sites_agg = F.collect_list(F.struct("site.id", "site.lat", "site.lng")).alias(
            "sites"
        )
        sites_by_cube = LookupTable(
            dense_cubes.exclude(candidates).groupBy(_CUBE_COLUMNS).agg(sites_agg),
            _CUBE_COLUMNS,
        )
        resolved_dfs.append(sites_by_cube.attach(dense_cubes.exclude(points)))
        if not dense_cubes.row_count:
            return _select_nearest_site(
                reduce(DataFrame.unionByName, resolved_dfs), lat, lng, radius_m
            )

        side_m /= _SPLITS_PER_AXIS
        points, child_coords = materialise(dense_cubes.keep(points)), _cube_coordinates(
            lat, lng, side_m
        )
        child_cube = F.struct(
            *(index.alias(name) for name, index in child_coords.items())
        ).alias("part")
        occupied_cubes = (
            points.select(*_CUBE_COLUMNS, child_cube)
            .distinct()
            .groupBy(_CUBE_COLUMNS)
            .agg(F.collect_list("part").alias("parts"))
        )
        child_candidates = (
            LookupTable(occupied_cubes, _CUBE_COLUMNS)
            .match(candidates)
            .select("site", F.inline("parts"))
        )
        candidates = materialise(_prune_dominated_sites(child_candidates, side_m))
        points = points.withColumns(child_coords)

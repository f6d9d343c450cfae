"""Compare operators with brute-force results, using low size thresholds to exercise the large-scale code paths."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.kmeans import kmeans
from spokehouse.operators.nearest import with_nearest_site
from spokehouse.operators.pagerank import pagerank
from spokehouse.operators.partitioning import partition_by_month
from spokehouse.operators.polygons import with_zone
from spokehouse.operators.ranking import (
    exact_percentiles,
    collect_rows_at_positions,
    with_dense_position,
)
from spokehouse.operators.series import split_into_three_segments
from spokehouse.schema import POSTAL_ZONES_SCHEMA
from spokehouse.session import session_settings
from tests.support import assert_same_rows, make_df


def skewed_rows(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(900, numPartitions=12).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize(
    "method, how",
    dict(attach="left", match="inner", keep="left_semi", exclude="left_anti").items(),
)
def test_salted_lookup_matches_plain_join(spark, without_broadcast, method, how):
    df = skewed_rows(spark)
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "string(id) AS label")
    assert_same_rows(
        getattr(LookupTable(lookup_df, ["key"]), method)(df),
        df.join(lookup_df, "key", how),
    )


def test_lookup_filter_applies_to_join_and_row_count(spark):
    lookup = LookupTable(spark.range(10).toDF("key"), ["key"], where=F.col("key") < 3)
    assert (lookup.row_count, lookup.stored.count()) == (3, 10)
    assert sorted(lookup.keep(spark.range(1, 20).toDF("key")).collect()) == [(1,), (2,)]


def test_salted_lookup_spreads_hot_and_null_keys(spark, without_broadcast):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = LookupTable(spark.range(600).toDF("key"), ["key"]).attach(
            skewed_rows(spark)
        )
        tasks_per_key = dict(
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("key")
            .agg(F.count_distinct("task"))
            .collect()
        )
    assert tasks_per_key[0] > 3 and tasks_per_key[None] > 3


def test_partition_by_month_spreads_duplicate_rows_across_tasks(spark):
    df = spark.range(3000, numPartitions=20).selectExpr(
        "2020 AS year", "int(if(id % 3 = 0, 6, id % 11 + 1)) AS month"
    )
    rows = (
        partition_by_month(df, rows_per_task=200)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(rows) == 3000
    assert max(Counter(row["task"] for row in rows).values()) <= 1.25 * 200
    assert len({row["task"] for row in rows if row["month"] == 6}) >= 6


def test_dense_position(spark, without_broadcast):
    rng = random.Random(3)
    numbers = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        62,
        63,
        64,
        2**20,
        2**63 - 1,
        *rng.choices(range(500), k=400),
    ]
    rows = [(rng.choice("ab"), number) for number in numbers * 2]
    ranked_df = with_dense_position(
        spark.createDataFrame(rows, "file string, line long"),
        "file",
        "line",
        "position",
    )
    expected = [
        (
            file,
            line,
            len({other for name, other in rows if name == file and other < line}),
        )
        for file, line in rows
    ]
    assert sorted(ranked_df.select("file", "line", "position").collect()) == sorted(
        expected
    )


def test_exact_percentiles(spark):
    rng = random.Random(4)
    groups = {
        "one": [2.5],
        "ties": [7.0] * 99 + [1.0],
        "wide": [rng.uniform(-5, 5) for _ in range(2000)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [(None, 1.0)]
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    actual = exact_percentiles(
        spark.createDataFrame(rows, "name string, value double"),
        ["name"],
        "value",
        percents,
        1,
    )
    expected = [
        {"name": name, "row_count": len(values)}
        | {
            label: sorted(values)[math.ceil(Fraction(percent * len(values), 100)) - 1]
            for label, percent in percents.items()
        }
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_collect_rows_at_positions_across_range_partitions(spark):
    positions = [0, 0, 124, 125, 500, 999]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_rows_at_positions(
            spark.range(1000).selectExpr("string(id) AS name"), "name", positions
        )
    assert [row["name"] for row in actual] == [
        sorted(map(str, range(1000)))[position] for position in positions
    ]


def test_split_into_three_segments_finds_earliest_optimal_change_points(spark):
    rng = random.Random(5)
    series = {
        key: [rng.choice([0, 1, 1, 3]) for _ in range(rng.randint(8, 16))]
        for key in range(60)
    } | {60: [1] * 12}

    def sse(segment):
        return sum(
            (value - Fraction(sum(segment), len(segment))) ** 2 for value in segment
        )

    expected = []
    for key, values in series.items():
        candidate_splits = [
            (a, b) for a, b in combinations(range(3, len(values) - 2), 2) if b - a >= 3
        ]
        if candidate_splits:
            _, a, b = min(
                (sse(values[:a]) + sse(values[a:b]) + sse(values[b:]), a, b)
                for a, b in candidate_splits
            )
            expected += [
                (key, step, 1 + (step >= a) + (step >= b))
                for step in range(len(values))
            ]
    rows = [
        (key, step, 10.1 + value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    segments_df = split_into_three_segments(
        spark.createDataFrame(rows, "key int, step int, value double"),
        "key",
        "step",
        "value",
        3,
    )
    assert sorted(segments_df.drop("value").collect()) == sorted(expected)


@pytest.mark.parametrize("chunk_edges", [40, 1_000_000])
def test_connected_components_on_long_chain_star_and_disjoint_pairs(spark, chunk_edges):
    nodes = [f"n{number}" for number in random.Random(6).sample(range(10_000), 320)]
    chain = nodes[:200]
    star = nodes[200:300]
    pairs = list(zip(nodes[300::2], nodes[301::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assignments = connected_components(
            spark.createDataFrame(edges, "a string, b string"), chunk_edges
        ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in assignments:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def exact_pagerank(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


PAGERANK_GRAPHS = {
    "loop": [(1, 1, 5)],
    "chain_into_a_dead_end": [(node, node + 1, 1) for node in range(12)],
    "hub_trap_and_cycle": [(0, node, node) for node in range(1, 40)]
    + [(node, 0, 3) for node in range(1, 30)]
    + [(39, 39, 1), (50, 51, 1), (51, 52, 1), (52, 50, 1), (5, 50, 1)],
}


@pytest.mark.parametrize("edges", PAGERANK_GRAPHS.values(), ids=PAGERANK_GRAPHS)
def test_pagerank_is_within_tolerance_for_every_node(spark, edges):
    ranks = pagerank(
        spark.createDataFrame(edges, "source int, target int, weight long"),
        slice_edges=7,
    ).collect()
    assert {node: score for node, _, score in ranks} == pytest.approx(
        exact_pagerank(edges), rel=1e-3
    )
    assert all(
        out_weight == sum(weight for source, _, weight in edges if source == node)
        for node, out_weight, _ in ranks
    )


def test_kmeans_ties_and_empty_clusters(spark):
    points_df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (9.0,)], "x double")
    clusters = kmeans(points_df, ["x"], [[0.0], [2.0], [99.0]], iterations=1)
    assert (clusters.centres, clusters.sizes) == ([[0.5], [5.5], [99.0]], [2, 2, 0])
    assert (
        0
        not in kmeans(
            points_df, ["x"], [[0.0], [2.0], [99.0]], iterations=9, refill_empty=True
        ).sizes
    )


def contains(vertices, x, y):
    """Return whether the point is inside or on the polygon, using the winding number with exact arithmetic."""
    winding = 0
    for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1]):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if (
            cross_product == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return True
        winding += (y1 <= y < y2 and cross_product > 0) - (
            y2 <= y < y1 and cross_product < 0
        )
    return winding != 0


@pytest.mark.parametrize("expected_points", [0, 10**12])
def test_with_zone_handles_vertices_edges_concavities_and_overlaps(
    spark, expected_points
):
    zones = {
        5: [
            (-4, -4),
            (4, -4),
            (4, 4),
            (2, 4),
            (2, -2),
            (0, 3),
            (-2, -2),
            (-2, 4),
            (-4, 4),
        ],
        2: [(3, 0), (5, 2), (7, 0), (5, -2)],
        9: [(-8, -8), (-8, 8), (0, 0)],
    }
    rows = [
        {"zone_id": key, "boundary": [{"lat": y, "lng": x} for x, y in polygon]}
        for key, polygon in zones.items()
    ]
    points = [(x / 4, y / 4) for x in range(-34, 34) for y in range(-34, 34)]
    zones_df = make_df(spark, rows, POSTAL_ZONES_SCHEMA)
    actual = with_zone(
        spark.createDataFrame(points, "x double, y double"),
        "y",
        "x",
        zones_df,
        expected_points,
    )
    expected = [
        (x, y, min((key for key in zones if contains(zones[key], x, y)), default=None))
        for x, y in points
    ]
    assert sorted(actual.collect()) == sorted(expected)


def haversine_metres(lat1, lng1, lat2, lng2):
    dlat = math.radians(lat2 - lat1)
    dlng = math.radians(lng2 - lng1)
    haversine = (
        math.sin(dlat / 2) ** 2
        + math.cos(math.radians(lat1))
        * math.cos(math.radians(lat2))
        * math.sin(dlng / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def test_nearest_site_handles_dense_clusters_pole_and_antimeridian(spark):
    rng = random.Random(8)

    def sample_near(count, lat, lng, spread):
        return [
            (
                lat + rng.uniform(-spread, spread),
                (lng + rng.uniform(-spread, spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    def sample_near_pole(count):
        return [
            (90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)) for _ in range(count)
        ]

    site_coords = (
        sample_near(300, 44, -33, 0.003)
        + sample_near(200, 45, 7, 0.00005)
        + sample_near(5, 0, 180, 0.002)
        + sample_near_pole(6)
    )
    sites = [
        (f"s{i}", *coord)
        for i, coord in enumerate(
            site_coords + site_coords[::10] + [(20.0, 0.001), (20.0, -0.001)]
        )
    ]
    points = (
        sample_near(300, 44, -33, 0.006)
        + sample_near(200, 45, 7, 0.002)
        + sample_near(99, 0, 180, 0.004)
        + sample_near_pole(99)
    )
    points += site_coords[::7] * 2 + [(20.0, 0.0)]

    expected = []
    for lat, lng in points:
        distance, site_id = min(
            (haversine_metres(lat, lng, *coord), name) for name, *coord in sites
        )
        nearest = {"distance_m": distance, "site_id": site_id}
        expected.append(
            {"y": lat, "x": lng}
            | (nearest if distance <= 200 else dict.fromkeys(nearest))
        )
    sites = spark.createDataFrame(sites, "site_id string, lat double, lng double")
    assert_same_rows(
        with_nearest_site(
            spark.createDataFrame(points, "y double, x double"),
            "y",
            "x",
            sites,
            200,
            12,
        ),
        expected,
    )

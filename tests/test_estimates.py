"""Compare sketches, rankings and clusterings with exact or brute-force reference results."""

import math

import numpy as np
import pytest

from spokehouse.reports import queries as reports
from spokehouse.stations import flows, geography
from spokehouse.stations import queries as stations
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, make_trip
from tests.test_operators import exact_pagerank

FROM_DOCKED_TRIPS = (
    "FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL"
)


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT year, month, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)) AS seconds
        FROM trips WHERE ended_at >= started_at GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(reports.approx_duration_quantiles(spark, data_dir).collect())
    for (year, month, count, *estimates), expected in zip(
        estimated, exact, strict=True
    ):
        assert (year, month, count) == (
            expected["year"],
            expected["month"],
            len(expected["seconds"]),
        )
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                expected["seconds"][low - 1]
                <= estimate
                <= expected["seconds"][high - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT label, count(*) AS trips, count(DISTINCT start_station_id) AS stations,
            count(DISTINCT (start_station_id, end_station_id)) AS routes
        FROM (SELECT *, unnest([printf('%d-%02d', year, month), year::VARCHAR, 'all']) AS label {FROM_DOCKED_TRIPS})
        GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        sorted(stations.approx_distinct_counts(spark, data_dir).collect()),
        exact,
        strict=True,
    ):
        assert actual[:2] == (expected["label"], expected["trips"])
        assert actual[2:] == pytest.approx(
            (expected["stations"], expected["routes"]), rel=0.05
        )


def test_distinct_counts_stay_accurate_in_sketch_estimation_mode(spark):
    high_cardinality_df = spark.range(600_000).selectExpr(
        "2020 AS year",
        "int(id % 2 + 1) AS month",
        "string(id % 100001) AS start_station_id",
        "string(id % 7) AS end_station_id",
    )
    totals = (
        flows.approx_distinct_counts(high_cardinality_df)
        .filter("period_label = 'all'")
        .first()
    )
    assert totals[1:] == pytest.approx((600_000, 100_001, 600_000), rel=0.03)


def test_flow_rank_matches_exact_pagerank(spark, data_dir):
    routes = run_sql(
        data_dir,
        f"SELECT start_station_id, end_station_id, count(*) {FROM_DOCKED_TRIPS} GROUP BY ALL",
    )
    scores = {
        station: score
        for station, _, score in stations.station_flow_rank(spark, data_dir).collect()
    }
    assert scores == pytest.approx(
        exact_pagerank([tuple(route.values()) for route in routes]), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_geo_clusters_match_reference_kmeans(spark, data_dir):
    positions = run_sql(
        data_dir,
        """SELECT start_station_id AS id, avg(start_lat) AS lat, avg(start_lng) AS lng FROM trips
        WHERE id IS NOT NULL AND abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
        GROUP BY id ORDER BY id""",
    )
    lng_scale = math.cos(math.radians(np.mean([row["lat"] for row in positions])))
    points = np.array([[row["lat"], row["lng"] * lng_scale] for row in positions])
    centroids = points[[cluster * len(points) // 8 for cluster in range(8)]]
    for _ in range(20):
        labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                (
                    points[labels == label].mean(axis=0)
                    if label in labels
                    else centroids[label]
                )
                for label in range(8)
            ]
        )
    expected = [
        {
            "station_id": row["id"],
            "cluster_id": int(cluster),
            "centre_lat": centroids[cluster, 0],
            "centre_lng": centroids[cluster, 1] / lng_scale,
            "cluster_size": int((labels == cluster).sum()),
        }
        for row, cluster in zip(positions, labels)
    ]
    assert_same_rows(stations.station_geo_clusters(spark, data_dir), expected)


def test_usage_clusters_are_compact_and_labelled_by_peak_hour(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    actual = collect_rows(
        stations.station_usage_clusters(spark, data_dir).orderBy("station_id")
    )
    exact = run_sql(
        data_dir,
        """SELECT start_station_id AS id, list(hour(started_at)) AS hours FROM trips
        WHERE id IS NOT NULL AND started_at IS NOT NULL GROUP BY id HAVING count(*) >= 20 ORDER BY id""",
    )
    counts = np.array([np.bincount(row["hours"], minlength=24) for row in exact])
    assert [tuple(row.values())[:3] for row in actual] == [
        (row["id"], n.sum(), n.argmax()) for row, n in zip(exact, counts)
    ]

    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = np.array([row["cluster_id"] for row in actual])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (
        np.square(profiles[:, None] - centroids).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert (
        np.square(profiles - centroids[labels]).sum()
        <= 0.7 * np.square(profiles - profiles.mean(axis=0)).sum()
    )
    home_peak_hour, office_peak_hour, leisure_peak_hour = centroids.argmax(axis=1)
    assert home_peak_hour < leisure_peak_hour < office_peak_hour


def test_hotspots_merge_diagonally_across_zero_but_not_across_the_date_line(spark):
    cells = [(-1, -1), (0, 0), (1, -1), (5, 92159), (5, -92160)]
    rows = [
        make_trip(end_lat=(y + 0.5) / 512, end_lng=(x + 0.5) / 512)
        for y, x in cells * 2 + [(2, -1)]
    ]
    hotspots_df = (
        geography.destination_hotspots(make_df(spark, rows))
        .select("hotspot_y", "hotspot_x", "hotspot_cells")
        .distinct()
    )
    assert sorted(hotspots_df.collect()) == [(-1, -1, 3), (5, -92160, 1), (5, 92159, 1)]

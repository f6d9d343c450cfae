"""Clustering of stations into usage types by hourly departure profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.kmeans import kmeans
from spokehouse.sources.scratch import materialise

# The peak hours that seed each usage type's centroid, in cluster id order.
USAGE_TYPES = {"home": range(6, 10), "office": range(16, 20), "leisure": range(11, 15)}

_HOURLY_SHARE_COLUMNS = [f"share_{hour}" for hour in range(24)]


def station_usage_clusters(
    trips: DataFrame, min_departures: int = 20, iterations: int = 50
) -> DataFrame:
    """Return each station's departures, peak hour and usage type, using k-means on its 24 hourly departure shares.

    Seeding the centroids from :data:`USAGE_TYPES`, not at random, keeps each cluster id's meaning stable across runs.
    """
    hourly_counts = (
        trips.filter(F.isnotnull("start_station_id") & F.isnotnull("started_at"))
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.expr(
                f"array({', '.join(f'count_if(hour(started_at) = {hour})' for hour in range(24))}) AS hours"
            )
        )
        .selectExpr(
            "*", "aggregate(hours, 0L, (total, count) -> total + count) AS departures"
        )
        .filter(F.col("departures") >= min_departures)
    )
    profiles = hourly_counts.selectExpr(
        "station_id",
        "departures",
        "int(array_position(hours, array_max(hours))) - 1 AS peak_hour",
        *(
            f"hours[{hour}] / departures AS {column}"
            for hour, column in enumerate(_HOURLY_SHARE_COLUMNS)
        ),
    )
    initial_centroids = [
        [(hour in peak_hours) / len(peak_hours) for hour in range(24)]
        for peak_hours in USAGE_TYPES.values()
    ]
    return kmeans(
        materialise(profiles),
        _HOURLY_SHARE_COLUMNS,
        initial_centroids,
        iterations,
        refill_empty=True,
    ).points.drop(*_HOURLY_SHARE_COLUMNS)

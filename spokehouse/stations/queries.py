"""Entry points that run the station analyses on a dataset directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.dataset import read_table, read_trips
from spokehouse.stations import directory, flows, geography, usage


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per station, derived from the trips."""
    return directory.station_directory(read_trips(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of station names."""
    return directory.station_name_history(read_trips(spark, data_dir))


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with missing or invalid coordinates backfilled from station positions."""
    return directory.backfill_coordinates(read_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly net flow of bikes."""
    return flows.station_net_flow(read_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten busiest routes for members and for casual riders."""
    return flows.top_routes(read_trips(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct start stations and routes per month, per year and overall."""
    return flows.approx_distinct_counts(read_trips(spark, data_dir))


def approx_busy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with at least 1% of a year's departures."""
    return flows.busy_stations(read_trips(spark, data_dir))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's long-run share of bikes using PageRank weighted by trip count."""
    return flows.station_flow_rank(read_trips(spark, data_dir))


def station_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of stations that exchange bikes mainly with each other."""
    return flows.station_flow_communities(read_trips(spark, data_dir))


def zone_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per year and postal zone."""
    return geography.zone_destinations(
        read_trips(spark, data_dir), read_table(spark, data_dir, "postal_zones")
    )


def nearest_station_for_dockless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 200 metres for each ride with no end station."""
    return geography.nearest_station_for_dockless(read_trips(spark, data_dir))


def destination_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of arrivals."""
    return geography.destination_hotspots(read_trips(spark, data_dir))


def station_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into eight geographic areas."""
    return geography.station_geo_clusters(read_trips(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into three usage types by hourly departure profile."""
    return usage.station_usage_clusters(read_trips(spark, data_dir))

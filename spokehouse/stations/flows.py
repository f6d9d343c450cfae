"""Bike flows between stations. A route is an ordered pair of start and end station, which may be the same station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.labels import MAIN_RIDER_TYPES, rider_type
from spokehouse.functions.periods import month_label
from spokehouse.functions.times import DEFAULT_DURATION_RANGE, DurationRange
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.pagerank import pagerank
from spokehouse.reports.ridership import total_trips
from spokehouse.sources.scratch import materialise
from spokehouse.stations.directory import extract_station_events

_ROUTE_KEY = ["start_station_id", "end_station_id"]


def _filter_station_to_station(trips: DataFrame) -> DataFrame:
    return trips.filter(F.isnotnull("start_station_id") & F.isnotnull("end_station_id"))


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Return each station's monthly departures, arrivals, net flow (arrivals minus departures) and running net flow."""
    cumulative_window = (
        Window.partitionBy("station_id")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        extract_station_events(trips, "year", "month")
        .groupBy("station_id", "year", "month")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net_flow", F.sum("net_flow").over(cumulative_window))
    )


def top_routes(
    trips: DataFrame,
    top_n: int = 10,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
) -> DataFrame:
    """Return each year's ``top_n`` busiest routes for members and for casual riders; ties go to the lowest station ids.

    Spark applies a small rank limit in each task before the window's shuffle, so no task sees all the routes of a year.
    """
    rank_window = Window.partitionBy("year", "rider_type").orderBy(
        F.desc("total_trips"), *_ROUTE_KEY
    )
    return (
        _filter_station_to_station(trips)
        .withColumn("rider_type", rider_type())
        .filter(F.col("rider_type").isin(*MAIN_RIDER_TYPES))
        .groupBy("year", "rider_type", *_ROUTE_KEY)
        .agg(total_trips(), duration_range.mean_minutes().alias("avg_duration_min"))
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select(
            "year",
            "rider_type",
            "route_rank",
            *_ROUTE_KEY,
            "total_trips",
            "avg_duration_min",
        )
    )


def approx_distinct_counts(trips: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimate the number of distinct start stations and routes per month, per year and overall.

    HyperLogLog sketches are built per month and merged for the longer periods. The default sketch size has a standard
    error of 0.6%.
    """
    hashed_keys = {
        "start_stations": F.xxhash64("start_station_id"),
        "routes": F.xxhash64(*_ROUTE_KEY),
    }
    sketches = (
        F.hll_sketch_agg(value, lg_config_k).alias(name)
        for name, value in hashed_keys.items()
    )
    monthly_sketches = (
        _filter_station_to_station(trips)
        .groupBy("year", "month")
        .agg(total_trips(), *sketches)
    )
    periods = F.array(month_label(), F.format_string("%04d", "year"), F.lit("all"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashed_keys
    )
    return (
        monthly_sketches.withColumn("period_label", F.explode(periods))
        .groupBy("period_label")
        .agg(F.sum("total_trips").alias("total_trips"), *estimates)
    )


def busy_stations(trips: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the stations with at least ``min_percent`` percent of a year's departures.

    The counts are exact and need no sketch: partial aggregation shuffles one count per station and year from each task.
    """
    station_counts = (
        trips.filter(F.isnotnull("start_station_id"))
        .groupBy("year", F.col("start_station_id").alias("station_id"))
        .agg(F.count("*").alias("departures"))
    )
    # Safe to broadcast: there is at most one row per four-digit year.
    yearly_totals = station_counts.groupBy("year").agg(
        F.sum("departures").alias("year_departures")
    )
    is_busy = F.col("departures") * 100 >= F.col("year_departures") * min_percent
    return station_counts.join(F.broadcast(yearly_totals), "year").filter(is_busy)


def station_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Estimate each station's long-run share of bikes using PageRank weighted by trip count."""
    edges = (
        _filter_station_to_station(trips)
        .groupBy(_ROUTE_KEY)
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, damping, tolerance).toDF("station_id", "departures", "score")


def station_flow_communities(trips: DataFrame, max_degree: int = 20) -> DataFrame:
    """Group stations into communities (connected components of the flow graph), identified by their lowest station id.

    Two stations share an edge if the trips between them are at least ``1 / max_degree`` of each station's traffic.
    Round trips are excluded.
    """
    pair_counts = materialise(
        trips.filter(F.col("start_station_id") != F.col("end_station_id"))
        .groupBy(F.least(*_ROUTE_KEY).alias("a"), F.greatest(*_ROUTE_KEY).alias("b"))
        .count()
    )
    endpoints = pair_counts.withColumn("node", F.explode(F.array("a", "b")))
    traffic_lookup = LookupTable(
        endpoints.groupBy("node").agg(F.sum("count").alias("traffic")), ["node"]
    )
    candidate_edges = traffic_lookup.match(endpoints).filter(
        F.col("count") * max_degree >= F.col("traffic")
    )
    edges = materialise(
        candidate_edges.groupBy("a", "b")
        .count()
        .filter(F.col("count") == 2)
        .select("a", "b")
    )

    assignments = traffic_lookup.table.join(connected_components(edges), "node", "left")
    assignments = assignments.withColumn("component", F.coalesce("component", "node"))
    communities = assignments.groupBy("component").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    labelled_stations = LookupTable(communities, ["component"]).attach(assignments)
    return labelled_stations.select(
        F.col("node").alias("station_id"), "traffic", "community_id", "community_size"
    )

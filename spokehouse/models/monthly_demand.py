"""Year-ahead monthly demand forecasts per station and per feed. Both models are fitted using only aggregations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.periods import (
    month_index,
    year_month_from_index,
    year_month_from_time,
)
from spokehouse.models.evaluation import BacktestResult, evaluate_predictions
from spokehouse.models.history import forecast_next_year
from spokehouse.sources.scratch import materialise

# Each month's weight relative to the following month, giving a half-life of about a year and a half.
_MONTHLY_DECAY = 0.96


def _compute_month_weights(
    totals: dict[int, int], outlier_weights: dict[int, float], test_start: int
) -> pa.Table:
    """Return the combined recency and outlier ``weight`` for each month ``index``.

    ``since`` is the sum of weighted departures from that month onwards; ``after`` is the number of later active months.
    """
    index = np.array(sorted(totals, reverse=True), np.int32)
    trips = np.array([totals[month] for month in index], np.int64)
    weight = _MONTHLY_DECAY ** (test_start - 1 - index) * [
        outlier_weights[month] for month in index
    ]
    cumulative_trips = np.cumsum(weight * trips)
    months_after = np.arange(len(index))
    return pa.table(
        {
            "index": index,
            "weight": weight,
            "since": cumulative_trips,
            "after": months_after,
        }
    )


def _has_closed(stations: DataFrame) -> Column:
    """Flag stations whose inactivity since their last departure is more likely a closure than a normal gap.

    The monthly closure probability is estimated from the stations with no departures in the previous year.
    """
    closures, months = stations.agg(
        F.count_if(F.array_max("baseline") == 0), F.zeroifnull(F.sum("lifetime"))
    ).first()
    p_active = (F.col("months_used") + 1) / (F.col("lifetime") + 2)
    p_gap = F.pow(1 - p_active, "silence")
    return (closures + 1) / (months + 2) * (1 - p_gap) / p_active > p_gap


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median (Choi, 1994), which minimises the expected absolute error."""
    return (
        F.when(mean > 0.5, F.floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )


def station_demand_forecast(trips: DataFrame, test_year: int) -> BacktestResult:
    """Predict monthly departures in ``test_year`` for stations active the year before, training on earlier trips.

    Per-station series are too noisy to estimate seasonality and growth, so both come from the whole network. That
    forecast is scaled by each station's recency-weighted share of departures since it opened. The predictions have
    ``station_id``, ``month``, ``actual_trips``, ``predicted_trips`` and ``baseline_trips`` (same month a year earlier).
    """
    counts = materialise(
        trips.filter(F.isnotnull("start_station_id") & F.isnotnull("started_at"))
        .withColumns(year_month_from_time())
        .groupBy(
            F.col("start_station_id").alias("station_id"), month_index().alias("index")
        )
        .agg(F.count("*").alias("trips"))
    )
    # Safe to collect and broadcast: there is only one row per month.
    test_start = test_year * 12
    totals = dict(
        counts.filter(F.col("index") < test_start)
        .groupBy("index")
        .agg(F.sum("trips"))
        .collect()
    )
    network_forecast, outlier_weights = forecast_next_year(totals, test_year)
    month_weights = trips.sparkSession.createDataFrame(
        _compute_month_weights(totals, outlier_weights, test_start)
    )

    def sum_trips_by_month(start: int) -> Column:
        return F.expr(
            f"array({', '.join(f'sum(if(index = {start + month}, trips, 0))' for month in range(12))})"
        )

    stations = materialise(
        counts.join(F.broadcast(month_weights), "index", "left")
        .groupBy("station_id")
        .agg(
            F.try_divide(F.sum(F.col("weight") * F.col("trips")), F.max("since")).alias(
                "share"
            ),
            F.count("after").alias("months_used"),
            (F.max("after") - F.min("after") + 1).alias("lifetime"),
            F.min("after").alias("silence"),
            sum_trips_by_month(test_start).alias("actual"),
            sum_trips_by_month(test_start - 12).alias("baseline"),
        )
        .filter(F.col("months_used") > 0)
    )
    share = F.when(_has_closed(stations), 0.0).otherwise(F.col("share"))
    month_offset = F.col("place")
    active_stations = stations.filter(F.array_max("baseline") > 0)
    predictions = active_stations.select(
        "*", F.posexplode(F.lit(network_forecast)).alias("place", "network")
    ).select(
        "station_id",
        (month_offset + 1).alias("month"),
        F.col("actual")[month_offset].alias("actual_trips"),
        F.col("baseline")[month_offset].alias("baseline_trips"),
        _poisson_median(share * F.col("network")).alias("predicted_trips"),
    )
    return evaluate_predictions("station demand", predictions)


def monthly_ridership_forecast(
    trips: DataFrame, since_year: int = 2022, min_months: int = 24
) -> DataFrame:
    """Forecast the next twelve months of trips for each feed with enough history to cover every calendar month.

    Log monthly trips are modelled as a per-calendar-month intercept plus a shared linear trend. Least squares has a
    closed form here: the slope is computed from the deviations from each calendar month's means.
    """
    x, y = F.col("x"), F.col("y")
    calendar_month_stats = (
        trips.filter(F.col("year") >= since_year)
        .groupBy("feed", "year", "month")
        .agg(month_index().alias("x"), F.log(F.count("*")).alias("y"))
        .groupBy("feed", "month")
        .agg(
            F.count("*").alias("months"),
            F.max(x).alias("latest"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.regr_sxx(y, x).alias("sxx"),
            F.regr_sxy(y, x).alias("sxy"),
        )
    )
    feed_window = Window.partitionBy("feed")
    fitted_df = calendar_month_stats.withColumns(
        {
            "qualifies": (F.sum("months").over(feed_window) >= min_months)
            & (F.count("*").over(feed_window) == 12),
            "slope": F.try_divide(
                F.sum("sxy").over(feed_window), F.sum("sxx").over(feed_window)
            ),
            "next": F.max("latest").over(feed_window) + 1,
        }
    )
    next_occurrence = F.col("next") + F.pmod(F.col("month") - 1 - F.col("next"), 12)
    forecast_df = fitted_df.filter("qualifies").withColumn(
        "month_index", next_occurrence
    )
    return forecast_df.withColumns(year_month_from_index()).select(
        "feed",
        "year",
        "month",
        F.exp(
            F.col("mean_y") + F.col("slope") * (F.col("month_index") - F.col("mean_x"))
        ).alias("forecast_trips"),
        F.exp(12 * F.col("slope")).alias("yearly_factor"),
    )

"""Entry points that run the models on a dataset directory. Each takes ``(spark, data_dir)``; test errors are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import daily_demand, monthly_demand, rider_type, station_arimax
from spokehouse.sources.dataset import read_table, read_trips

TEST_YEAR = 2025


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Predict daily demand in a held-out year from calendar and weather features."""
    weather = read_table(spark, data_dir, "daily_weather")
    return daily_demand.daily_demand_forecast(
        read_trips(spark, data_dir), weather, test_year
    ).predictions


def station_demand_forecast(
    spark: SparkSession, data_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Predict each station's monthly departures in a held-out year from earlier years."""
    return monthly_demand.station_demand_forecast(
        read_trips(spark, data_dir), test_year
    ).predictions


def monthly_ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each feed's monthly trips for the next twelve months."""
    return monthly_demand.monthly_ridership_forecast(read_trips(spark, data_dir))


def station_arimax_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ARIMA model with weather covariates per station and forecast two weeks with prediction intervals."""
    weather = read_table(spark, data_dir, "daily_weather")
    return station_arimax.station_arimax_models(read_trips(spark, data_dir), weather)


def rider_type_classifier(
    spark: SparkSession, data_dir: str, test_year: int = TEST_YEAR
) -> DataFrame:
    """Predict the probability of a casual rider for unlabelled rides and for rides in a held-out year."""
    return rider_type.rider_type_classifier(
        read_trips(spark, data_dir), test_year
    ).rides

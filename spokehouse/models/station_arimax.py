"""Per-station ARIMA models of daily departures with weather covariates."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spokehouse.models.arima import ArimaFitter
from spokehouse.models.weather import impute_weather
from spokehouse.schema import DOUBLE, INT, STRING, struct
from spokehouse.sources.scratch import materialise_with_metrics

# Exogenous regressors as SQL expressions over the date and weather columns.
COVARIATES = {
    "weekend": "double(weekday(trip_date) >= 5)",
    "temp_c": "temp_c",
    "log_precip_mm": "log1p(precip_mm)",
    "wind_kph": "wind_kph",
}

_DOUBLE_ARRAY = ArrayType(DOUBLE)
_MODEL_SCHEMA = struct(
    station_id=STRING,
    fitted_days=INT,
    d=INT,
    ar=_DOUBLE_ARRAY,
    ma=_DOUBLE_ARRAY,
    beta=_DOUBLE_ARRAY,
    sigma2=DOUBLE,
    bic=DOUBLE,
    forecast=_DOUBLE_ARRAY,
    standard_error=_DOUBLE_ARRAY,
)


def _count_daily_departures(
    trips: DataFrame, last_day: date | None
) -> tuple[DataFrame, date, date]:
    """Return ``departures`` per station and ``day`` (offset from the first date), and the date range to model."""
    trip_date = F.to_date("started_at")
    departures = trips.where(
        F.isnotnull("start_station_id") & F.isnotnull("started_at")
    )
    if last_day:
        departures = departures.where(trip_date <= last_day)
    grouped = departures.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.unix_date(trip_date).alias("day"),
    )
    counts, metrics = materialise_with_metrics(
        grouped.agg(F.count("*").alias("departures")),
        first=F.zeroifnull(F.min("day")),
        last=F.zeroifnull(F.max("day")),
    )
    min_date, max_date = (
        date(1970, 1, 1) + timedelta(metrics[bound]) for bound in ("first", "last")
    )
    return (
        counts.withColumn("day", F.col("day") - metrics["first"]),
        min_date,
        last_day or max_date,
    )


def _fit_stations(series: DataFrame, covariates: np.ndarray, horizon: int) -> DataFrame:
    """Fit a model to each station's daily ``departures``. The date range bounds the series and covariate sizes."""
    spark = series.sparkSession
    num_days = len(covariates) - horizon

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitter = ArimaFitter(num_days)
        for batch in batches:
            models = []
            for station_id, days, departures in batch.itertuples(index=False):
                start_offset = days.min()
                counts = np.bincount(
                    days - start_offset, departures, num_days - start_offset
                )
                models.append(
                    (
                        station_id,
                        len(counts),
                        *vars(fitter.fit(counts, covariates[start_offset:])).values(),
                    )
                )
            yield pd.DataFrame(models, columns=_MODEL_SCHEMA.names)

    # Set the partition count explicitly: fitting costs far more per byte than adaptive query execution assumes.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        series.repartition(num_partitions, "station_id")
        .groupBy("station_id")
        .agg(F.collect_list(F.struct("day", "departures")).alias("days"))
        .select("station_id", "days.day", "days.departures")
        .mapInPandas(fit_partition, _MODEL_SCHEMA)
    )


def station_arimax_models(
    trips: DataFrame,
    weather: DataFrame,
    horizon: int = 14,
    coverage: float = 0.95,
    last_day: date | None = None,
) -> DataFrame:
    """Fit each station's daily departures and forecast ``horizon`` days, with one row per station and forecast day.

    Each series runs from the station's first departure to ``last_day`` (default: the last trip date). Missing weather,
    including for future dates, is imputed with the monthly mean. The differencing order ``d`` is selected by the KPSS
    test and the orders ``p`` and ``q`` by BIC. Each row includes the model's coefficients (null if not identifiable)
    and a prediction interval, ``lower_trips`` to ``upper_trips``, with probability ``coverage``.
    """
    if horizon < 1:
        raise ValueError("the horizon is at least one day")
    series, first_day, last_day = _count_daily_departures(trips, last_day)
    daily_weather = impute_weather(
        weather, first_day, last_day + timedelta(horizon), known_until=last_day
    )
    covariates = (
        daily_weather.orderBy("trip_date").selectExpr(*COVARIATES.values()).toArrow()
    )
    models = _fit_stations(series, np.column_stack(covariates.columns), horizon)

    margin = (
        NormalDist().inv_cdf((1 + coverage) / 2)
        * F.col("standard_error")[F.col("step")]
    )
    forecast_cols = {
        "forecast_trips": F.col("mean"),
        "lower_trips": F.col("mean") - margin,
        "upper_trips": F.col("mean") + margin,
    }
    return models.select("*", F.posexplode("forecast").alias("step", "mean")).select(
        "station_id",
        F.date_add(F.lit(last_day), F.col("step") + 1).alias("forecast_date"),
        *(
            F.greatest(value, F.lit(0.0)).alias(name)
            for name, value in forecast_cols.items()
        ),
        F.size("ar").alias("p"),
        "d",
        F.size("ma").alias("q"),
        "ar",
        "ma",
        F.col("beta")[0].alias("intercept"),
        *(
            F.nanvl(F.col("beta")[i], F.lit(None)).alias(f"coef_{name}")
            for i, name in enumerate(COVARIATES, start=1)
        ),
        "sigma2",
        "bic",
        "fitted_days",
    )

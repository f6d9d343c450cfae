"""Daily demand forecast across all feeds, using calendar and weather features."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.periods import month_index
from spokehouse.models.evaluation import BacktestResult, evaluate_predictions
from spokehouse.models.history import OUTLIER_RATIO, YEARLY_DECAY, forecast_next_year
from spokehouse.models.weather import impute_weather
from spokehouse.sources.scratch import materialise, materialise_with_metrics

# Model features as SQL expressions over the date and weather columns, scaled to roughly [-1, 1].
FEATURES = {
    "saturday": "double(weekday(trip_date) = 5)",
    "sunday": "double(weekday(trip_date) = 6)",
    "year_sine": "sin(2 * pi() * dayofyear(trip_date) / 365.25D)",
    "year_cosine": "cos(2 * pi() * dayofyear(trip_date) / 365.25D)",
    "half_year_sine": "sin(4 * pi() * dayofyear(trip_date) / 365.25D)",
    "half_year_cosine": "cos(4 * pi() * dayofyear(trip_date) / 365.25D)",
    "warmth": "(temp_c - 15) / 15",
    "warmth_squared": "pow((temp_c - 15) / 15, 2)",
    "rain": "log1p(precip_mm) / 3",
    "heavy_rain": "least(precip_mm, 30) / 30",
    "wind": "least(wind_kph, 80) / 40",
}


def _with_outlier_weights(daily_df: DataFrame) -> DataFrame:
    """Add an outlier weight (``trust``), which is below 1 only for days far above their month's 75th percentile."""
    month_window = Window.partitionBy("year", F.month("trip_date"))
    monthly_p75 = F.percentile(F.nullifzero("actual_trips"), 0.75).over(month_window)
    return daily_df.withColumn(
        "trust",
        F.least(F.try_divide(OUTLIER_RATIO * monthly_p75, "actual_trips"), F.lit(1.0)),
    )


def _fit_relative_demand(history_df: DataFrame, test_year: int) -> Column:
    """Fit a Poisson regression of daily trips relative to the year's daily mean, which removes the growth trend."""
    year_window = Window.partitionBy("year")
    outlier_weight = F.col("trust")
    year_mean = F.sum(outlier_weight * F.col("actual_trips")).over(year_window) / F.sum(
        outlier_weight
    ).over(year_window)
    weight = outlier_weight * F.pow(
        F.lit(YEARLY_DECAY), F.least(test_year - 1 - F.col("year"), F.lit(20))
    )
    train_df = history_df.withColumns({"offset": F.log(year_mean), "weight": weight})
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual_trips",
        offsetCol="offset",
        weightCol="weight",
        regParam=1e-4,
        tol=1e-3,
    )
    model = regression.fit(
        assembler.transform(materialise(train_df.filter(F.isnotnull("offset"))))
    )
    terms = (
        f"{float(coef)!r}D * {name}" for coef, name in zip(model.coefficients, FEATURES)
    )
    # Cap a day's prediction at a full year of trips, in case its weather is far outside the training range.
    return F.expr(
        f"exp(least({model.intercept!r}D + {' + '.join(terms)}, {math.log(366)!r}D))"
    )


def daily_demand_forecast(
    trips: DataFrame, weather: DataFrame, test_year: int
) -> BacktestResult:
    """Predict daily trips in ``test_year`` from each day's weather, training on trips that start before that year.

    The predictions have ``trip_date``, ``actual_trips``, ``predicted_trips`` and ``baseline_trips`` (the daily mean of
    the same month a year earlier). The trips are scanned once and aggregated to one row per day before fitting.
    """
    counts = trips.groupBy(F.col("started_at").cast("date").alias("trip_date")).agg(
        F.count("*").alias("actual_trips")
    )
    counts, metrics = materialise_with_metrics(
        counts, first_year=F.min(F.year("trip_date"))
    )
    first_year = metrics["first_year"] or test_year
    first_day = date(min(first_year, test_year - 1), 1, 1)
    daily_df = materialise(
        impute_weather(
            weather,
            first_day,
            date(test_year, 12, 31),
            known_until=date(test_year - 1, 12, 31),
        )
        .join(counts, "trip_date", "left")
        .selectExpr(
            "trip_date",
            "year(trip_date) AS year",
            "zeroifnull(actual_trips) AS actual_trips",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )

    predicted = F.lit(0.0)
    if first_year < test_year:
        history_df = _with_outlier_weights(daily_df.filter(F.col("year") < test_year))
        relative_demand = _fit_relative_demand(history_df, test_year)
        weight = F.col("trust")
        # Estimate each month's weather-adjusted demand level, then project it forward using seasonality and growth.
        level = F.zeroifnull(
            F.try_divide(
                F.sum(weight * F.col("actual_trips")), F.sum(weight * relative_demand)
            )
        )
        levels = history_df.groupBy(month_index("year", F.month("trip_date"))).agg(
            level
        )
        predicted = (
            relative_demand
            * F.lit(forecast_next_year(dict(levels.collect()), test_year)[0])[
                F.month("trip_date") - 1
            ]
        )

    prior_year_trips = F.when(F.col("year") < test_year, F.col("actual_trips"))
    predictions = (
        daily_df.filter(F.col("year") >= test_year - 1)
        .withColumn(
            "baseline_trips",
            F.avg(prior_year_trips).over(Window.partitionBy(F.month("trip_date"))),
        )
        .filter(F.col("year") == test_year)
        .select(
            "trip_date",
            "actual_trips",
            "baseline_trips",
            predicted.alias("predicted_trips"),
        )
    )
    return evaluate_predictions("daily demand", predictions)

"""Test the models on held-out data and on synthetic series with known parameters."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.models import queries as models
from spokehouse.models.arima import ArimaFitter
from spokehouse.models.daily_demand import daily_demand_forecast
from spokehouse.models.history import forecast_next_year
from spokehouse.models.monthly_demand import station_demand_forecast
from spokehouse.models.rider_type import rider_type_classifier
from spokehouse.models.station_arimax import station_arimax_models
from spokehouse.sources.dataset import read_table, read_trips
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    read_stored_rows,
    make_trip,
)


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return read_trips(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def weather(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.1", "daily_weather")


def read_trips_with_start_time(data_dir):
    return [row for row in read_stored_rows(data_dir, "trips") if row["started_at"]]


def test_daily_forecast_beats_baseline_without_data_leakage(trips, weather):
    result = daily_demand_forecast(trips, weather, 2025)
    assert result.model_error <= 0.6 * result.baseline_error
    train_only_result = daily_demand_forecast(
        trips.where(F.year("started_at") < 2025), weather, 2025
    )
    assert_same_rows(
        train_only_result.predictions.drop("actual_trips"),
        result.predictions.drop("actual_trips"),
    )


def test_daily_forecast_covers_every_day(spark, data_dir):
    demand = Counter(
        row["started_at"].date() for row in read_trips_with_start_time(data_dir)
    )
    prior_year_days = [
        date.fromordinal(date(2024, 1, 1).toordinal() + day) for day in range(366)
    ]
    rows = models.daily_demand_forecast(spark, data_dir).collect()
    assert len({day for day, *_ in rows if day.year == 2025}) == len(rows) == 365
    for day, actual, baseline, predicted in rows:
        assert actual == demand[day] and 0 <= predicted < 1e6
        assert baseline == pytest.approx(
            np.mean(
                [
                    demand[prior_day]
                    for prior_day in prior_year_days
                    if prior_day.month == day.month
                ]
            )
        )


def test_station_forecast_beats_baseline_without_data_leakage(trips):
    result = station_demand_forecast(trips, 2025)
    assert result.model_error <= 0.85 * result.baseline_error
    train_only_result = station_demand_forecast(
        trips.where(F.year("started_at") < 2025), 2025
    )
    assert_same_rows(
        train_only_result.predictions.drop("actual_trips"),
        result.predictions.drop("actual_trips"),
    )


def test_station_forecast_covers_stations_active_in_prior_year(spark, data_dir):
    counts = Counter(
        (row["start_station_id"], row["started_at"].year, row["started_at"].month)
        for row in read_trips_with_start_time(data_dir)
    )
    active_stations = {
        station for station, year, _ in counts if year == 2024 and station is not None
    }
    expected = [
        (station, month, counts[station, 2025, month], counts[station, 2024, month])
        for station in active_stations
        for month in range(1, 13)
    ]
    rows = models.station_demand_forecast(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row["predicted_trips"] < 1e6 for row in rows)


def test_forecasts_are_robust_to_duplicate_trip_spike(spark, trips, weather):
    trip_df = make_df(spark, [make_trip("2023-05-05", start_station_id="70000")])
    with_duplicates_df = trips.unionByName(
        trip_df.selectExpr("*", "explode(sequence(1, 75000)) AS copy").drop("copy")
    )
    daily_result = daily_demand_forecast(with_duplicates_df, weather, 2025)
    station_result = station_demand_forecast(with_duplicates_df, 2025)
    assert daily_result.model_error <= 0.6 * daily_result.baseline_error
    assert station_result.model_error <= 0.85 * station_result.baseline_error


def test_forecasts_preserve_large_seasonal_peak(spark, weather):
    days = [
        f"{year}-{month:02d}-{day}"
        for year in range(2021, 2026)
        for month in range(1, 13)
        for day in (10, 20)
    ]
    trips_df = make_df(spark, [make_trip(day, start_station_id="a") for day in days])
    seasonal_df = trips_df.selectExpr(
        "*", "explode(sequence(1, if(month = 7, 1000, 100))) AS copy"
    )
    station_forecast_df = station_demand_forecast(
        seasonal_df, 2025
    ).predictions.orderBy("month")
    assert [row["predicted_trips"] for row in station_forecast_df.collect()] == [
        200
    ] * 6 + [2000] + [200] * 5
    july_forecast_df = daily_demand_forecast(
        seasonal_df, weather.limit(0), 2025
    ).predictions.where("month(trip_date) = 7")
    assert july_forecast_df.agg(F.sum("predicted_trips")).first()[0] == pytest.approx(
        2000, rel=0.1
    )


def test_growth_rate_is_uncapped_and_not_biased_by_partial_year():
    doubling_series = {
        12 * year + month: 2.0 ** (year - 2021)
        for year in range(2021, 2025)
        for month in range(12)
    }
    assert forecast_next_year(doubling_series | {12 * 1970: 1}, 2025)[
        0
    ] == pytest.approx([16] * 12)
    assert sum(
        forecast_next_year(dict.fromkeys(range(12 * 2023 + 4, 12 * 2025), 5), 2025)[0]
    ) == pytest.approx(60)


def test_station_models_infer_date_range_from_trips(spark, weather):
    rides = [
        make_trip(f"2025-03-{day:02d}", start_station_id="young")
        for day in range(1, 21)
        for _ in range(day % 4)
    ]
    rides = make_df(spark, rides + [make_trip("2025-03-19", start_station_id="new")])
    rows = collect_rows(
        station_arimax_models(
            rides, weather.where("year(weather_date) < 2020"), horizon=1
        )
    )
    actual = {
        row["station_id"]: (
            row["forecast_date"],
            row["coef_weekend"] is None,
            row["coef_temp_c"],
        )
        for row in rows
    }
    assert actual == {
        "young": (date(2025, 3, 20), False, None),
        "new": (date(2025, 3, 20), True, None),
    }


@pytest.mark.parametrize("days", [1, 2, 3, 5, 8, 12, 20])
def test_arima_fits_only_identifiable_coefficients_on_short_series(days):
    rng = np.random.default_rng(days)
    covariates = rng.normal(size=(days + 3, 1))
    fit = ArimaFitter(days).fit(
        20 + 3 * covariates[:days, 0] + rng.normal(0, 0.1, days), covariates
    )
    assert (
        np.isfinite([*fit.forecast, fit.bic]).all() and (fit.standard_error > 0).all()
    )
    assert fit.beta[1] == pytest.approx(
        3 if days >= 5 else np.nan, abs=0.3, nan_ok=True
    )


def test_monthly_forecast_matches_least_squares(spark, data_dir):
    counts_by_feed = defaultdict(Counter)
    expected = []
    for row in read_stored_rows(data_dir, "trips"):
        if row["year"] >= 2022:
            counts_by_feed[row["feed"]][
                (row["year"] - 2022) * 12 + row["month"] - 1
            ] += 1
    for feed, counts in counts_by_feed.items():
        if len(counts) >= 24 and len({step % 12 for step in counts}) == 12:
            design_matrix = [[*np.eye(12)[step % 12], step] for step in counts]
            *intercepts, slope = np.linalg.lstsq(
                design_matrix, np.log(list(counts.values()))
            )[0]
            for step in range(max(counts) + 1, max(counts) + 13):
                forecast = dict(
                    forecast_trips=np.exp(intercepts[step % 12] + slope * step),
                    yearly_factor=np.exp(12 * slope),
                )
                expected.append(
                    dict(
                        feed=feed,
                        year=2022 + step // 12,
                        month=step % 12 + 1,
                        **forecast,
                    )
                )
    assert expected
    assert_same_rows(models.monthly_ridership_forecast(spark, data_dir), expected)


def test_classifier_meets_held_out_auc_threshold_without_label_or_id_leakage(trips):
    result = rider_type_classifier(trips, 2025)
    labelled_pdf = result.rides.dropna(subset="actual_type").toArrow().to_pandas()
    is_casual = labelled_pdf["actual_type"] == "casual"
    ranks = labelled_pdf["casual_probability"].rank()
    auc = (ranks[is_casual].mean() - (is_casual.sum() + 1) / 2) / (~is_casual).sum()
    assert auc >= 0.9 and result.held_out_auc == pytest.approx(auc, abs=1e-3)

    masked_label = F.when(F.col("year") >= 2025, "member").otherwise(
        F.col("member_casual")
    )
    masked_result = rider_type_classifier(
        trips.withColumns({"member_casual": masked_label, "ride_id": F.lit("x")}), 2025
    )
    scores, masked_scores = (
        np.sort(output.rides.toArrow()["casual_probability"])
        for output in (result, masked_result)
    )
    assert scores == pytest.approx(masked_scores, abs=1e-6)


def test_classifier_scores_exactly_the_rides_excluded_from_training(spark, awkward_dir):
    expected = []
    for row in read_trips_with_start_time(awkward_dir):
        label = (row["member_casual"] or "").lower().strip()
        label = label if label in ("member", "casual") else None
        if row["ended_at"] and not (label and row["year"] < 2025):
            expected.append(
                {
                    name: row[name]
                    for name in ("feed", "ride_id", "started_at", "ended_at")
                }
                | {"actual_type": label}
            )
    scored_df = models.rider_type_classifier(spark, awkward_dir)
    assert_same_rows(
        scored_df.where(F.col("casual_probability").between(0, 1)).drop(
            "casual_probability"
        ),
        expected,
    )


@pytest.mark.parametrize("labels", [["member"], ["member", "casual"]])
def test_models_handle_minimal_training_data(spark, weather, labels):
    trips_df = make_df(
        spark,
        [
            make_trip(start, member_casual=label, start_station_id="a")
            for label in labels
            for start in ("2024-12-31", "2025-01-02")
        ],
    )
    assert all(
        0 < row["casual_probability"] < 1
        for row in rider_type_classifier(trips_df, 2025).rides.collect()
    )
    assert all(
        0 <= row["predicted_trips"] < 10
        for row in daily_demand_forecast(trips_df, weather, 2025).predictions.collect()
    )
    assert all(
        0 <= row["lower_trips"] <= row["upper_trips"] < 10
        for row in station_arimax_models(trips_df, weather).collect()
    )


@pytest.mark.parametrize(
    "ar, differences, ma",
    [
        ([], 0, []),
        ([0.6], 0, []),
        ([0.5, -0.3], 0, []),
        ([], 0, [0.4, 0.35]),
        ([], 0, [0.6, 0.45]),
        ([0.7], 0, [0.4]),
        ([], 1, [-0.8]),
    ],
)
def test_arima_recovers_known_orders_and_coefficients(ar, differences, ma):
    rng = np.random.default_rng(0)
    shocks = rng.normal(0, 2, 3000)
    covariates = rng.normal(size=(3003, 2))
    errors = np.zeros(3000)
    for day in range(2, 3000):
        errors[day] = (
            shocks[day]
            + np.dot(ar, errors[day - len(ar) : day][::-1])
            + np.dot(ma, shocks[day - len(ma) : day][::-1])
        )
    fit = ArimaFitter(3000).fit(
        50 + covariates[:3000] @ [3, -1] + (errors.cumsum() if differences else errors),
        covariates,
    )
    assert fit.differences == differences
    assert list(fit.ar) == pytest.approx(ar, abs=0.06) and list(
        fit.ma
    ) == pytest.approx(ma, abs=0.06)
    assert list(fit.beta[1:]) == pytest.approx([3, -1], abs=0.15)
    assert (
        fit.standard_error[0] == pytest.approx(2, rel=0.05)
        and (np.diff(fit.standard_error) >= 0).all()
    )

    next_error = (
        np.dot(ar, errors[::-1][: len(ar)])
        + np.dot(ma, shocks[::-1][: len(ma)])
        + differences * errors.sum()
    )
    assert fit.forecast[0] == pytest.approx(
        50 + covariates[3000] @ [3, -1] + next_error, abs=0.5
    )


def test_arima_fits_a_constant_series():
    fit = ArimaFitter(100).fit(np.full(100, 4.0), np.zeros((103, 2)))
    assert list(fit.forecast) == pytest.approx([4, 4, 4])


def test_station_prediction_intervals_cover_held_out_days(trips, weather):
    forecast_df = station_arimax_models(
        trips, weather, horizon=7, last_day=date(2025, 7, 10)
    )
    group_keys = [
        F.col("start_station_id").alias("station_id"),
        F.col("started_at").cast("date").alias("forecast_date"),
    ]
    actual_df = trips.groupBy(group_keys).count()
    prior_week_df = actual_df.select(
        "station_id",
        F.date_add("forecast_date", 7).alias("forecast_date"),
        F.col("count").alias("naive"),
    )
    joined_df = forecast_df.join(
        actual_df, ["station_id", "forecast_date"], "left"
    ).join(prior_week_df, ["station_id", "forecast_date"], "left")
    rows = collect_rows(joined_df.fillna(0, ["count", "naive"]))
    assert (
        np.mean(
            [row["lower_trips"] <= row["count"] <= row["upper_trips"] for row in rows]
        )
        >= 0.9
    )
    model_sse, naive_sse = (
        sum((row[name] - row["count"]) ** 2 for row in rows)
        for name in ("forecast_trips", "naive")
    )
    assert model_sse <= 0.7 * naive_sse
    peak_forecast = max(rows, key=lambda row: row["forecast_trips"])
    assert peak_forecast["coef_temp_c"] > 0 > peak_forecast["coef_log_precip_mm"]

"""Classify rides as casual or member from their start time, stations, duration and bike type.

Features are encoded as weight of evidence (WoE), the shift in the log-odds of a casual rider. This takes a single
aggregation regardless of station cardinality. A logistic regression then weights the features, as they are correlated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.labels import MAIN_RIDER_TYPES, rider_type
from spokehouse.functions.times import duration_us, has_both_times, micros_to_seconds
from spokehouse.models.evaluation import area_under_roc
from spokehouse.operators.joins import LookupTable
from spokehouse.outcomes import log
from spokehouse.sources.scratch import materialise, materialise_with_metrics

# Model features as SQL expressions over the trip columns and the duration in seconds.
FEATURES = {
    "hour_of_week": "hour(started_at) + if(weekday(started_at) >= 5, 24, 0)",
    "duration": "floor(2 * log2(greatest(seconds, 1)))",
    "month": "month(started_at)",
    "bike_and_loop": "concat_ws(' ', rideable_type, start_station_id = end_station_id)",
    "start_station": "start_station_id",
    "end_station": "end_station_id",
}

# Pseudo-count of rides added to each feature value at the overall class ratio, shrinking rare values towards the prior.
_SMOOTHING_RIDES = 10
# Bin width in log-odds. Aggregating training rows into bins bounds the training set size regardless of input size.
_CELL_WIDTH = 0.5


@dataclass(frozen=True)
class RiderTypePredictions:
    """The scored rides and the ROC AUC on the labelled subset."""

    rides: DataFrame
    held_out_auc: float | None


def _hash_feature(feature: str) -> Column:
    return F.expr(f"xxhash64('{feature}', {FEATURES[feature]})")


def _count_feature_values(
    train_df: DataFrame,
) -> tuple[dict[str, LookupTable], int, int]:
    """Return per-feature lookups of total (``seen``) and ``casual`` rides by value, plus both totals, in one pass.

    The station features use a separate lookup table, because only that one can grow too large to broadcast.
    """
    keyed = train_df.select(
        "is_casual",
        F.posexplode(F.array(*map(_hash_feature, FEATURES))).alias("feature", "key"),
    )
    counts = keyed.groupBy("feature", "key").agg(
        F.sum("is_casual").alias("casual"), F.count("*").alias("seen")
    )
    counts, metrics = materialise_with_metrics(
        counts, seen=F.sum("seen"), casual=F.sum("casual")
    )
    is_station = F.col("feature").isin(
        [i for i, name in enumerate(FEATURES) if name.endswith("_station")]
    )
    stations, others = (
        LookupTable(counts.filter(cond).drop("feature"), ["key"])
        for cond in (is_station, ~is_station)
    )
    lookups = {
        name: stations if name.endswith("_station") else others for name in FEATURES
    }
    return (
        lookups,
        (metrics["seen"] or 0) // len(FEATURES),
        (metrics["casual"] or 0) // len(FEATURES),
    )


def _with_weight_of_evidence(
    rides: DataFrame,
    counts: dict[str, LookupTable],
    casual_prior: float,
    *,
    leave_own_out: bool,
) -> DataFrame:
    """Add a WoE column per feature. For training, ``leave_own_out`` excludes each ride's own label from its counts."""
    casual, total = (
        ("casual - is_casual", "seen - 1")
        if leave_own_out
        else ("zeroifnull(casual)", "zeroifnull(seen)")
    )
    casual_evidence = f"({casual}) / {casual_prior!r}D + {_SMOOTHING_RIDES}"
    member_evidence = (
        f"(({total}) - ({casual})) / {1 - casual_prior!r}D + {_SMOOTHING_RIDES}"
    )
    for feature in FEATURES:
        joined_df = counts[feature].attach(
            rides.withColumn("key", _hash_feature(feature))
        )
        woe_expr = f"ln(({casual_evidence}) / ({member_evidence})) AS shift_{feature}"
        rides = joined_df.selectExpr("* EXCEPT (key, casual, seen)", woe_expr)
    return rides


def _fit_and_score(train_df: DataFrame, rides: DataFrame) -> DataFrame:
    """Fit the classifier on ``train_df`` and add ``casual_probability`` to ``rides``."""
    counts, total_count, casual_count = _count_feature_values(train_df)
    casual_prior = (casual_count + 1) / (total_count + 2)
    if casual_count in (0, total_count):
        return rides.withColumn("casual_probability", F.lit(casual_prior))

    woe_cols = [f"shift_{feature}" for feature in FEATURES]
    binned_df = (
        _with_weight_of_evidence(train_df, counts, casual_prior, leave_own_out=True)
        .selectExpr(
            "is_casual",
            *(
                f"rint({name} / {_CELL_WIDTH}D) * {_CELL_WIDTH}D AS {name}"
                for name in woe_cols
            ),
        )
        .groupBy("is_casual", *woe_cols)
        .count()
    )
    regression = LogisticRegression(
        labelCol="is_casual", weightCol="count", regParam=1e-4, tol=1e-4
    )
    model = regression.fit(
        VectorAssembler(inputCols=woe_cols, outputCol="features").transform(
            materialise(binned_df)
        )
    )

    terms = " + ".join(
        f"{float(coef)!r}D * {name}" for coef, name in zip(model.coefficients, woe_cols)
    )
    encoded_df = _with_weight_of_evidence(
        rides, counts, casual_prior, leave_own_out=False
    )
    return encoded_df.withColumn(
        "casual_probability",
        F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {terms})))"),
    )


def rider_type_classifier(trips: DataFrame, test_year: int) -> RiderTypePredictions:
    """Train on labelled rides in partitions before ``test_year`` and score all other rides that have both timestamps.

    The output includes ``actual_type`` (member, casual or null) and ``casual_probability``. To prevent leakage, scored
    rides are excluded from training, and neither the label nor the ride id is a feature.
    """
    label = rider_type()
    rides = trips.filter(has_both_times()).withColumns(
        {
            "actual_type": F.when(label.isin(*MAIN_RIDER_TYPES), label),
            "seconds": micros_to_seconds(duration_us()),
        }
    )
    is_casual = F.col("actual_type") == "casual"
    is_training = F.isnotnull("actual_type") & (F.col("year") < test_year)
    scored_df = _fit_and_score(
        rides.filter(is_training).withColumn("is_casual", is_casual.cast("int")),
        rides.filter(~is_training),
    )
    scored_df = materialise(
        scored_df.select(
            "feed",
            "ride_id",
            "started_at",
            "ended_at",
            "actual_type",
            "casual_probability",
        )
    )
    auc = area_under_roc(scored_df, "casual_probability", is_casual)
    log.info("rider type: area under the ROC curve %s on the held-out labels", auc)
    return RiderTypePredictions(scored_df, auc)

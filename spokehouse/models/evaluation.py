"""Model evaluation metrics for held-out data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.outcomes import log
from spokehouse.sources.scratch import materialise_with_metrics


@dataclass(frozen=True)
class BacktestResult:
    """Predictions for a held-out year, with the mean absolute error of the model and of the baseline."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def evaluate_predictions(name: str, predictions: DataFrame) -> BacktestResult:
    """Compute and log the MAE of ``predicted_trips`` and ``baseline_trips`` against ``actual_trips``."""
    errors = {
        kind: F.avg(F.abs(F.col(f"{kind}_trips") - F.col("actual_trips")))
        for kind in ("predicted", "baseline")
    }
    predictions, metrics = materialise_with_metrics(predictions, **errors)
    log.info(
        "%s: mean absolute error %s, against %s for the baseline",
        name,
        metrics["predicted"],
        metrics["baseline"],
    )
    return BacktestResult(predictions, metrics["predicted"], metrics["baseline"])


def area_under_roc(df: DataFrame, probability_col: str, label: Column) -> float | None:
    """Return the ROC AUC, or None if either class is missing. Rows where the boolean ``label`` is null are ignored.

    Probabilities are aggregated into 10,001 bins, so only the bins need a global sort.
    """
    bins = df.groupBy(F.floor(F.col(probability_col) * 10_000).alias("bin")).agg(
        F.count_if(label).cast("double").alias("positives"),
        F.count_if(~label).cast("double").alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    concordant_pairs = bins.withColumn("wins", F.col("positives") * negatives_below)
    return concordant_pairs.agg(
        F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    ).first()[0]

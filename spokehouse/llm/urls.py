"""URL filtering with rules and a likelihood ratio of character language models, using only DataFrame operations.

One Markov model is trained on allowed URLs and one on blocked URLs. Each predicts a character from the longest
sufficiently frequent context, interpolated with the shorter ones (Witten and Bell, "The zero-frequency problem",
1991). A URL's score is the per-character log-likelihood ratio of the two models, calibrated to a probability on
held-out URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.corpus import nested_literal, lower_ascii
from spokehouse.operators.joins import LookupTable
from spokehouse.sources.scratch import materialise, materialise_with_metrics

ALLOW, BLOCK = VERDICTS = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5

# Log-likelihoods are summed in fixed point, so scores don't depend on summation order.
_FIXED_POINT_UNIT = 2.0**-30

# Variance floor for calibration, in case the held-out URLs are few or have near-identical scores.
_MIN_VARIANCE = 0.01


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host after the first ``://`` and the path. A null URL or no ``://`` gives empty strings."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def find_longest_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct, or null if none matches. Ties are broken by rule order."""
    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    host, path = extract_host_and_path(url)

    def matches_url(rule: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(
            F.concat(F.lit("."), rule["host"])
        ) & path.startswith(rule["path"])

    return F.get(
        F.filter(
            nested_literal(
                sorted_rules, "array<struct<verdict string, host string, path string>>"
            ),
            matches_url,
        ),
        0,
    )


def _char_ngrams(order: int) -> Column:
    """Explode ``url`` into n-grams: each character, and the end marker, with the ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), lower_ascii(F.col("url")), F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _ngram_suffixes(order: int) -> Column:
    """Explode ``gram`` into its suffixes, one for each context length from 0 to ``order``."""
    return F.explode(
        F.array(*(F.right("gram", F.lit(length + 1)) for length in range(order + 1)))
    ).alias("ending")


def _ngram_context() -> Column:
    return F.left("ending", F.length("ending") - 1).alias("context")


@dataclass(frozen=True)
class UrlModel:
    """N-gram and context counts for both Markov models. The log-odds of a block are ``slope * (ratio - midpoint)``."""

    order: int
    endings: LookupTable
    contexts: LookupTable
    slope: float = 0.0
    midpoint: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Add the log-likelihood ``ratio`` and calibrated ``risk`` to materialised rows that are unique by ``url``."""
        ngrams = urls.select("*", _char_ngrams(self.order))
        suffixes = (
            ngrams.select("gram")
            .distinct()
            .select("gram", _ngram_suffixes(self.order))
            .select("*", _ngram_context())
        )
        suffix_counts = self.endings.attach(self.contexts.match(suffixes))
        sorted_counts = F.sort_array(
            F.collect_list(
                F.struct(F.length("context"), *suffix_counts.drop("gram").columns)
            )
        )

        def compute_log_prob(verdict: str) -> Column:
            def interpolate(lower_order_prob: Column, counts: Column) -> Column:
                total = counts[f"{verdict}_total"]
                n_distinct = counts[f"{verdict}_kinds"]
                return F.coalesce(
                    (F.zeroifnull(counts[verdict]) + n_distinct * lower_order_prob)
                    / (total + n_distinct),
                    lower_order_prob,
                )

            return F.log(
                F.aggregate(sorted_counts, F.lit(_UNSEEN_PROBABILITY), interpolate)
            )

        fixed_point_ratio = F.round(
            (compute_log_prob(BLOCK) - compute_log_prob(ALLOW)) / _FIXED_POINT_UNIT
        ).cast("long")
        ngram_scores = LookupTable(
            suffix_counts.groupBy("gram").agg(fixed_point_ratio.alias("units")),
            ["gram"],
        )
        ratio = F.zeroifnull(F.sum("units")) * _FIXED_POINT_UNIT / F.count("*")
        risk = 1 / (1 + F.exp(self.slope * (self.midpoint - ratio)))
        return (
            ngram_scores.attach(ngrams)
            .groupBy(*urls.columns)
            .agg(ratio.alias("ratio"), risk.alias("risk"))
        )


def _calibrate_model(model: UrlModel, held_out: DataFrame) -> UrlModel:
    """Calibrate by fitting a Gaussian to the ratios of each class, with a shared variance and equal priors."""
    moments = (
        model.score(held_out)
        .groupBy("verdict")
        .agg(F.avg("ratio"), F.var_pop("ratio"))
        .collect()
    )
    means = {verdict: round(mean, 9) for verdict, mean, _ in moments}
    if len(means) < 2:
        return replace(model, slope=1.0)
    variance = max(
        _MIN_VARIANCE, round(sum(variance for _, _, variance in moments) / 2, 9)
    )
    mean_diff = means[BLOCK] - means[ALLOW]
    return replace(
        model,
        slope=max(0.0, mean_diff / variance),
        midpoint=means[ALLOW] + mean_diff / 2,
    )


def fit_url_model(
    labelled: DataFrame, order: int = 4, min_context_count: int = 2
) -> UrlModel:
    """Train on all distinct ``url`` and ``verdict`` pairs, ignoring rows with a null URL or an unknown verdict.

    URLs are split 80/20 for training and calibration. If the calibration set lacks either class, the ratio is used as
    the log-odds. Contexts have up to ``order`` characters, and each model uses those it saw ``min_context_count`` times
    or more. If the training set lacks either class, every URL gets a risk of 0.5.
    """
    labelled = labelled.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(*VERDICTS)
    ).select("url", "verdict")
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    count_exprs = {
        verdict: F.count_if(F.col("verdict") == verdict) for verdict in VERDICTS
    }
    labelled, training_counts = materialise_with_metrics(
        labelled.distinct(),
        **{
            verdict: F.count_if((F.col("verdict") == verdict) & ~is_held_out)
            for verdict in VERDICTS
        },
    )
    suffix_counts = LookupTable(
        labelled.filter(~is_held_out)
        .select("verdict", _char_ngrams(order))
        .groupBy("gram")
        .agg(
            *(count_expr.alias(verdict) for verdict, count_expr in count_exprs.items())
        )
        .select(*VERDICTS, _ngram_suffixes(order))
        .groupBy("ending")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS)),
        ["ending"],
    )
    context_counts = suffix_counts.table.groupBy(_ngram_context()).agg(
        *(
            F.when(F.sum(name) >= min_context_count, F.sum(name)).alias(f"{name}_total")
            for name in VERDICTS
        ),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in VERDICTS),
    )
    model = UrlModel(order, suffix_counts, LookupTable(context_counts, ["context"]))
    return (
        _calibrate_model(model, labelled.filter(is_held_out))
        if all(training_counts.values())
        else model
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    max_risk: float = 0.9,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``ratio``, ``risk`` and ``verdict`` of each row's ``url``.

    The longest matching rule applies. If none matches, a URL is blocked when its risk exceeds ``max_risk``. Without a
    ``model``, one is trained on all rule-labelled URLs. Null URLs are treated as empty, and URLs are never truncated.
    Duplicate rows are preserved but count only once in training. Existing columns of the same name are replaced.
    """
    if model is None:
        model = fit_url_model(
            pages.select(
                "url",
                find_longest_matching_rule(F.col("url"), rules)["verdict"].alias(
                    "verdict"
                ),
            )
        )
    packed_pages = pages.select(
        F.coalesce("url", F.lit("")).alias("url"), F.struct("*").alias("row")
    )
    scores = LookupTable(
        model.score(materialise(packed_pages.select("url").distinct())), ["url"]
    )

    host, path = extract_host_and_path(F.col("url"))
    model_verdict = F.when(F.col("risk") > max_risk, BLOCK).otherwise(ALLOW)
    classification = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.concat("rule.host", "rule.path").alias("rule"),
        "ratio",
        "risk",
        F.coalesce("rule.verdict", model_verdict).alias("verdict"),
    )
    pages_with_rules = scores.attach(packed_pages).withColumn(
        "rule", find_longest_matching_rule(F.col("url"), rules)
    )
    classified = pages_with_rules.select("row", classification.alias("new"))
    added_cols = classified.schema["new"].dataType.names
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return classified.select(*passthrough_cols, "new.*")

"""Weighted PageRank with a guaranteed relative error bound for every node.

With A the damped transition matrix, the scores are proportional to the solution of x = 1 + Ax, which needs no special
handling of dangling nodes. If no entry of the residual 1 + Ax - x exceeds e, every entry of x has a relative error of
at most e. Each cycle propagates the residual along the edges for a few steps, then takes the linear combination of
those steps that minimises it (reduced rank extrapolation). This needs far fewer shuffles than plain power iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import LookupTable
from spokehouse.session import preserve_shuffle_parallelism
from spokehouse.sources.scratch import materialise, materialise_with_metrics

EDGES_PER_SLICE = 100_000
_STEPS_PER_CYCLE = 8
_TERM_COLUMNS = [f"term_{step}" for step in range(_STEPS_PER_CYCLE + 1)]


def _combine_terms(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{float(weight)!r}D * {term}"
            for weight, term in zip(weights, _TERM_COLUMNS)
        )
    )


def _with_krylov_terms(state: DataFrame, links: DataFrame) -> DataFrame:
    """Add the remaining Krylov terms, each A times the previous one. ``stay`` self-loops carry node state forward."""
    query = "SELECT * FROM {state}"
    for step in range(1, len(_TERM_COLUMNS)):
        state_aggs = ", ".join(
            f"max({name}) FILTER (WHERE stay) AS {name}"
            for name in ["slices", "x", *_TERM_COLUMNS[:step]]
        )
        query = f"""
            SELECT target AS node, {state_aggs}, sum(share * {_TERM_COLUMNS[step - 1]}) AS {_TERM_COLUMNS[step]}
            FROM (SELECT *, explode(sequence(0, slices - 1)) AS slice FROM ({query})) JOIN {{links}} USING (node, slice)
            GROUP BY target
        """
    return state.sparkSession.sql(query, state=state, links=links)


def _solve_min_norm_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the norm of the combined terms."""
    ridge = 1e-15 * np.trace(gram) * np.eye(len(gram))
    weights = np.linalg.solve(gram + ridge, np.ones(len(gram)))
    return weights / weights.sum()


def _run_cycle(state: DataFrame, links: DataFrame) -> tuple[DataFrame, float, float]:
    """Run one cycle and return the new state, its maximum absolute residual and the sum of x."""
    inner_products = ", ".join(
        f"sum({min(left, right)} * {max(left, right)})"
        for left in _TERM_COLUMNS
        for right in _TERM_COLUMNS
    )
    with preserve_shuffle_parallelism(state.sparkSession):
        state, metrics = materialise_with_metrics(
            _with_krylov_terms(state, links), gram=F.expr(f"array({inner_products})")
        )

    # Power iteration (last term only) always reduces the residual, so fall back to it if extrapolation does worse.
    candidate_weights = [
        _solve_min_norm_weights(np.reshape(metrics["gram"], (len(_TERM_COLUMNS), -1))),
        np.eye(len(_TERM_COLUMNS))[-1],
    ]
    residuals = [_combine_terms(weights) for weights in candidate_weights]
    solutions = [
        F.col("x") + _combine_terms(1 - np.cumsum(weights))
        for weights in candidate_weights
    ]
    stat_aggs = [
        F.array(F.sum(F.abs(r)), F.max(F.abs(r)), F.sum(x))
        for r, x in zip(residuals, solutions)
    ]
    stats = list(state.agg(*stat_aggs).first())
    best = stats.index(min(stats))
    state = state.select(
        "node",
        "slices",
        solutions[best].alias("x"),
        residuals[best].alias(_TERM_COLUMNS[0]),
    )
    return state, stats[best][1], stats[best][2]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    slice_edges: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Compute PageRank on ``(source, target, weight)`` edges, returning ``node``, ``out_weight`` and ``score``.

    Scores sum to 1 and each has a relative error of at most ``tolerance``. To avoid skew, the edges of a high-degree
    node are salted into slices of about ``slice_edges``, which are spread across tasks.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("PageRank needs 0 <= damping < 1 and a positive tolerance")
    edges = materialise(edges.withColumnRenamed("source", "node"))
    endpoints = edges.selectExpr(
        "stack(2, node, bigint(weight), 1, target, 0L, 0) AS (node, weight, edges)"
    )
    num_slices = (F.floor(F.sum("edges") / slice_edges) + 1).cast("int")
    nodes = LookupTable(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"), num_slices.alias("slices")
        ),
        ["node"],
    )
    if not nodes.row_count:
        return nodes.table.select("node", "out_weight", F.lit(0.0).alias("score"))

    transitions = nodes.match(edges).select(
        "node",
        F.pmod(F.hash("target"), "slices").alias("slice"),
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
        F.lit(False).alias("stay"),
    )
    links = materialise(
        transitions.union(nodes.table.selectExpr("node", "0", "node", "0D", "true"))
    )

    state = nodes.table.selectExpr(
        "node", "slices", "0D AS x", f"1D AS {_TERM_COLUMNS[0]}"
    )
    while True:
        state, residual, total = _run_cycle(state, links)
        # Normalising by the total can double the relative error.
        if residual <= tolerance / (2 + tolerance):
            scores = state.select("node", (F.col("x") / total).alias("score"))
            return nodes.match(scores).select("node", "out_weight", "score")

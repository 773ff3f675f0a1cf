"""Impute usage for months without a valid reading as a connection's level times a monthly factor.

Levels and factors must reproduce the observed total of every connection and every month. Given the factors, a
level is the connection's total divided by the sum of its observed months' factors, so only the factors are fitted.
Connections with the same observed months are grouped into one pattern. Newton's method converges in a few passes
over these patterns, each of which collects one months-by-months matrix.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.months import month_index
from gridtally.operators.records import current_usage
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import checkpoint

_MAX_ITERATIONS = 200
_MAX_STEP_SIZE = 1.0
_STEP_TOLERANCE = 1e-6
_RESIDUAL_TOLERANCE = 1e-14


def estimate_missing_usage(usage: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``estimated_kwh`` for each missing month between a connection's first and last observed months.

    The estimate is null if no chain of overlapping observations links the connection to that month.
    """
    months = rules.months
    observations = checkpoint(_aggregate_observations(usage, months))
    factors, group_ids = _fit_month_factors(observations, len(months))

    factor_array = F.lit(factors.tolist())
    group_id_array = F.lit(group_ids.tolist())
    first_month = F.array_min("observed")
    last_month = F.array_max("observed")
    month = F.col("month")
    estimate = F.col("kwh") / _sum_over_observed(factor_array) * factor_array[month]
    return observations.withColumn(
        "month",
        F.explode(F.array_except(F.sequence(first_month, last_month), "observed")),
    ).select(
        "icp_id",
        F.lit(months)[month].alias("billing_month"),
        F.when(group_id_array[month] == group_id_array[first_month], estimate).alias(
            "estimated_kwh"
        ),
    )


def _aggregate_observations(usage: DataFrame, months: list[str]) -> DataFrame:
    """Return each connection's usage ``cells`` (at most one per month), ``observed`` month indices and total kWh."""
    return (
        current_usage(usage)
        .filter(F.col("billing_month").isin(months) & (F.col("total_kwh") > 0))
        .groupBy("icp_id", month_index(months).alias("month"))
        .agg(F.sum("total_kwh").alias("kwh"))
        .groupBy("icp_id")
        .agg(
            F.collect_list(F.struct("month", "kwh")).alias("cells"),
            F.sum("kwh").alias("kwh"),
        )
        .withColumn("observed", F.sort_array("cells.month"))
    )


def _fit_month_factors(
    observations: DataFrame, num_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's fitted factor and group id (the lowest month index connected to it by observations)."""
    observed_totals = np.zeros(num_months)
    factors = np.ones(num_months)
    monthly_stats = (
        observations.select(F.inline("cells"))
        .groupBy("month")
        .agg(F.sum("kwh"), F.avg("kwh"))
    )
    for month, kwh, mean_kwh in monthly_stats.collect():
        observed_totals[month], factors[month] = kwh, mean_kwh
    patterns = checkpoint(
        observations.groupBy("observed").agg(F.sum("kwh").cast("double").alias("kwh"))
    )

    for _ in range(_MAX_ITERATIONS):
        overlap = _compute_overlap_matrix(patterns, factors)
        fitted_totals = overlap.sum(axis=1)
        group_ids = _label_connected_months(overlap > 0)
        # Estimates are invariant to scaling a connected group's factors, so fix the factor of its earliest month.
        free_mask = group_ids != np.arange(num_months)
        hessian = (np.diag(fitted_totals) - overlap)[np.ix_(free_mask, free_mask)]
        step = np.linalg.solve(hessian, (observed_totals - fitted_totals)[free_mask])
        step_norm = np.abs(step).max(initial=0.0)
        factors[free_mask] *= np.exp(step / max(1.0, step_norm / _MAX_STEP_SIZE))
        if step_norm < _STEP_TOLERANCE or np.allclose(
            fitted_totals, observed_totals, rtol=_RESIDUAL_TOLERANCE, atol=0
        ):
            return factors, group_ids
    raise ArithmeticError(
        f"The monthly factors did not settle in {_MAX_ITERATIONS} steps"
    )


def _compute_overlap_matrix(patterns: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Sum kWh x month i's share x month j's share for each pair (i, j). Row i sums to month i's fitted total."""
    weighted_patterns = patterns.withColumn(
        "weight", F.col("kwh") / F.pow(_sum_over_observed(F.lit(factors.tolist())), 2)
    )
    sum_exprs = [
        F.sum(F.when(F.array_contains("observed", other_month), F.col("weight")))
        for other_month in range(len(factors))
    ]
    weights = np.zeros((len(factors), len(factors)))
    for month, *row in (
        weighted_patterns.withColumn("month", F.explode("observed"))
        .groupBy("month")
        .agg(*sum_exprs)
        .collect()
    ):
        weights[month] = [weight or 0.0 for weight in row]
    return weights * np.outer(factors, factors)


def _label_connected_months(adjacency: np.ndarray) -> np.ndarray:
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(adjacency), dtype=bool), len(adjacency)
    )
    return reachable.argmax(axis=1)


def _sum_over_observed(factor_array: Column) -> Column:
    return F.aggregate(
        "observed", F.lit(0.0), lambda acc, month: acc + factor_array[month]
    )

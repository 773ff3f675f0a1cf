"""Prediction of over- or under-billing from bill lines alone, before usage data is available.

Each signal is the monetary amount of one type of suspected billing error. Weights fitted to past audits estimate how
much of each is a real error: a duplicate line for a component nearly always is, while a short month is usually a
legitimate partial period.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.components import BANDS, COMPONENTS, FIXED, Component
from gridtally.functions.logic import is_true
from gridtally.functions.money import sum_columns, or_zero
from gridtally.functions.months import inclusive_days
from gridtally.models.features import (
    aggregate_billed_components,
    has_category_mismatch,
    expand_per_component,
)
from gridtally.operators.rating import attach_rates, enrich_usage

SIGNALS = (
    "arithmetic",
    "other_category",
    "other_year",
    "other_rate",
    "extra_days",
    "fewer_days",
    "foreign_charge",
    "double_charge",
    "missing_fixed",
    "missing_bands",
)

_REGISTER_COLUMNS = (
    "price_category_code",
    "connection_start_date",
    "connection_end_date",
)
_MIN_SIGNAL = 0.005


def compute_bill_signals(
    lines: DataFrame, connections: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row of ``SIGNALS`` per bill in ``lines``, using the billing month as the billing period.

    If a bill's lines have conflicting connections or months, the group with the most components is used.
    """
    period_start = F.col("billing_period_start")
    active_days = inclusive_days(
        F.greatest(period_start, "connection_start_date"),
        F.least(F.last_day(period_start), "connection_end_date"),
    )
    billed_components = aggregate_billed_components(
        lines, ["consumption_id", "icp_id", "billing_month"]
    )
    enriched_bills = (
        enrich_usage(billed_components, connections, _REGISTER_COLUMNS)
        .withColumn("billing_period_start", F.col("billing_month").try_cast("date"))
        .withColumn("active_days", F.when(active_days > 0, active_days))
    )
    return (
        attach_rates(enriched_bills, prices)
        .withColumns(
            {name: or_zero(signal) for name, signal in _signal_expressions().items()}
        )
        .groupBy("consumption_id")
        .agg(*[F.max_by(name, "components_billed").alias(name) for name in SIGNALS])
    )


def fit_weights(training_bills: DataFrame) -> dict[str, float]:
    """Fit a weight per signal from bills with ``SIGNALS`` and an ``audited_financial_impact``.

    Each weight is the median impact-to-signal ratio over the bills where that signal has the largest magnitude, or 0
    if there are none. Medians are robust to mislabelled audits and rough estimates, and are all computed in one pass.
    """
    signal_structs = [
        F.struct(F.abs(name).alias("size"), F.lit(name), F.col(name).alias("amount"))
        for name in SIGNALS
    ]
    dominant_signals = training_bills.select(
        "audited_financial_impact", F.inline(F.array(F.greatest(*signal_structs)))
    )
    medians = (
        dominant_signals.toDF("impact", "size", "signal", "amount")
        .filter(F.col("size") > _MIN_SIGNAL)
        .groupBy("signal")
        .agg(F.percentile_approx(F.col("impact") / F.col("amount"), 0.5))
    )
    return dict.fromkeys(SIGNALS, 0.0) | dict(medians.collect())


def predicted_impact(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of a bill's signals. Positive values indicate overbilling."""
    return sum_columns(F.col(signal) * weight for signal, weight in weights.items())


def build_error_report(predictions: DataFrame) -> DataFrame:
    """Report the mean absolute error of ``predicted_impact`` and of a baseline that always predicts 0."""
    actual_impact = F.col("audited_financial_impact").cast("double")
    return predictions.agg(
        F.count("*").alias("test_bills"),
        F.avg(F.abs(F.col("predicted_impact") - actual_impact)).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(actual_impact)).alias("mean_absolute_error_of_zero"),
    )


def _signal_expressions() -> dict[str, Column]:
    def sum_components(
        sql_template: str, components: Sequence[Component] = COMPONENTS
    ) -> Column:
        return F.expr(
            " + ".join(expand_per_component(f"coalesce({sql_template}, 0)", components))
        )

    rate_discrepancy = sum_components(
        "billed_quantities[{i}] * (billed_rates[{i}] - rates[{i}])"
    )
    day_discrepancy = sum_components(
        "(billed_quantities[{i}] - active_days) * rates[{i}]", [FIXED]
    )
    unbilled_rate = "if(is_billed[{i}], 0, double(rates[{i}]))"
    mean_band_quantity = F.try_divide(
        sum_components("billed_quantities[{i}]", BANDS),
        sum_components("int(is_billed[{i}])", BANDS),
    )
    category_mismatch = is_true(has_category_mismatch())
    year_mismatch = is_true(F.col("applied_price_year") != F.col("price_year"))
    return {
        "other_category": F.when(category_mismatch, rate_discrepancy),
        "other_year": F.when(~category_mismatch & year_mismatch, rate_discrepancy),
        "other_rate": F.when(~category_mismatch & ~year_mismatch, rate_discrepancy),
        "extra_days": F.when(day_discrepancy > 0, day_discrepancy),
        "fewer_days": F.when(day_discrepancy < 0, day_discrepancy),
        "double_charge": sum_components(
            "if(is_repeated[{i}], billed_quantities[{i}] * billed_rates[{i}], 0)"
        ),
        "missing_fixed": -sum_components(unbilled_rate, [FIXED]) * F.col("active_days"),
        "missing_bands": -sum_components(unbilled_rate, BANDS) * mean_band_quantity,
    }

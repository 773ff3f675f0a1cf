"""Train a root-cause classifier on audit labels, including causes that no existing rule covers.

The features compare a bill's billed and expected lines. The model is a decision tree, so its splits can be
interpreted as candidate rules.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.components import BANDS, COMPONENTS, FIXED
from gridtally.functions.charges import quantity_array
from gridtally.functions.logic import is_true
from gridtally.functions.money import or_zero
from gridtally.functions.months import price_year_of
from gridtally.models.features import (
    aggregate_billed_components,
    has_category_mismatch,
    expand_per_component,
)
from gridtally.rules import DEFAULT_RULES, Rules

FEATURES = (
    "arithmetic_gap",
    "day_gap",
    "quantity_gap",
    "rate_gap",
    "wrong_year",
    "wrong_category",
    "has_usage",
    "has_rate",
    "repeated_lines",
    "missing_components",
    "foreign_lines",
)


def build_bill_features(
    lines: DataFrame, rated: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one row of ``FEATURES`` for each bill with billed lines. Null features default to zero.

    The expected price year is derived from the date, so billing a withdrawn category at its last rates is a wrong year.
    """
    expected_price_year = price_year_of(
        F.col("billing_period_start"), rules.price_year_start_month
    ).alias("price_year")
    expected = rated.select(
        "consumption_id",
        "price_category_code",
        expected_price_year,
        "rates",
        quantity_array().alias("usage"),
    )
    day_diff, *band_diffs = map(
        F.expr,
        expand_per_component(
            "abs(billed_quantities[{i}] - usage[{i}])", [FIXED, *BANDS]
        ),
    )
    rate_diffs = map(
        F.expr, expand_per_component("abs(billed_rates[{i}] - rates[{i}])")
    )
    has_year_mismatch = F.col("applied_price_year") != F.col("price_year")
    feature_exprs = {
        "arithmetic_gap": F.abs("arithmetic"),
        "day_gap": day_diff,
        "quantity_gap": F.greatest(*band_diffs),
        # A year or category mismatch already implies different rates, so the rate difference adds no information.
        "rate_gap": F.when(
            ~is_true(has_year_mismatch | has_category_mismatch()),
            F.greatest(*rate_diffs),
        ),
        "wrong_year": has_year_mismatch,
        "wrong_category": has_category_mismatch(),
        "has_usage": F.isnotnull("usage"),
        "has_rate": F.isnotnull("rates"),
        "repeated_lines": F.array_max("is_repeated"),
        "missing_components": len(COMPONENTS) - F.col("components_billed"),
        "foreign_lines": F.col("has_foreign_line"),
    }
    bills = aggregate_billed_components(lines, ["consumption_id"]).join(
        expected, "consumption_id", "left"
    )
    return bills.select(
        "consumption_id",
        *[or_zero(feature_exprs[name].cast("double")).alias(name) for name in FEATURES],
    )


def train(labelled_bills: DataFrame) -> PipelineModel:
    """Fit the decision tree on bills with ``FEATURES`` and an ``audited_exception_type`` label."""
    label_indexer = StringIndexer(inputCol="audited_exception_type", outputCol="label")
    tree = DecisionTreeClassifier(
        impurity="entropy", maxDepth=12, minInstancesPerNode=3, minInfoGain=0.02, seed=0
    )
    return Pipeline(stages=[label_indexer, tree]).fit(
        _with_feature_vector(labelled_bills)
    )


def predict(model: PipelineModel, bills: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence``, the fraction of training bills in the same leaf with that type."""
    label_indexer, tree = model.stages
    return tree.transform(_with_feature_vector(bills)).select(
        *bills.columns,
        F.get(F.lit(label_indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def accuracy_by_cause(predictions: DataFrame) -> DataFrame:
    """Return the test bill count and prediction accuracy for each audited exception type."""
    is_correct = is_true(F.col("predicted_type") == F.col("audited_exception_type"))
    return predictions.groupBy("audited_exception_type").agg(
        F.count("*").alias("test_bills"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def _with_feature_vector(bills: DataFrame) -> DataFrame:
    return bills.withColumn(
        "features", array_to_vector(F.array(*map(or_zero, FEATURES)))
    )

"""Modelling jobs: predictions from audit labels, and usage forecasting, imputation and segmentation."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.logic import first_matching_label
from gridtally.models import (
    audit_impact,
    forecast,
    load_profiles,
    missing_usage,
    root_cause,
)
from gridtally.operators.root_causes import NO_ISSUE
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize
from gridtally.sources.datasets import get_next_version_path
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables


def learn_root_cause(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a root cause classifier on audits before the holdout date and score every issued bill.

    Saves the model, reloads it for scoring, and writes its accuracy per cause on the holdout set.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "learn_root_cause")
    features = root_cause.build_bill_features(
        tables.billed_lines, stages.rated_bills(tables), rules
    )
    labels = tables.audits.select(
        "consumption_id", "audited_exception_type", "audited_at"
    )
    bills = materialize(
        _with_audit_split(
            features.join(labels, "consumption_id", "full"), rules, "unaudited"
        )
    )
    training_set = bills.filter("audit_split = 'train'")
    scoring_set = bills.dropna(subset=root_cause.FEATURES)

    if training_set.isEmpty():
        scored = scoring_set.withColumns(
            {"predicted_type": F.lit(NO_ISSUE), "confidence": F.lit(0.0)}
        )
    else:
        model_path = get_next_version_path(folder.location / "model")
        root_cause.train(training_set).save(model_path)
        scored = root_cause.predict(PipelineModel.load(model_path), scoring_set)

    folder.write(
        Output(
            "accuracy",
            root_cause.accuracy_by_cause(scored.filter("audit_split = 'test'")),
            "csv",
        )
    )
    return scored.select(
        "consumption_id", "audit_split", "predicted_type", "confidence"
    )


def learn_audit_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each issued bill's over- or under-billing from audits before the holdout date, without usage data.

    Writes the holdout error, the error of a baseline that always predicts 0, and the fitted weights.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "learn_audit_impact")
    signals = audit_impact.compute_bill_signals(
        tables.billed_lines, tables.connections, tables.prices
    )
    labels = tables.audits.select(
        "consumption_id", "audited_financial_impact", "audited_at"
    ).dropna()
    bills = materialize(
        _with_audit_split(
            signals.join(labels, "consumption_id", "left"), rules, "unlabelled"
        )
    )

    weights = audit_impact.fit_weights(bills.filter("audit_split = 'train'"))
    scored = bills.withColumn(
        "predicted_impact", audit_impact.predicted_impact(weights)
    )
    errors = audit_impact.build_error_report(scored.filter("audit_split = 'test'"))
    weight_columns = {
        f"{signal}_weight": F.lit(weight) for signal, weight in weights.items()
    }
    folder.write(Output("evaluation", errors.withColumns(weight_columns), "csv"))
    return scored.select("consumption_id", "audit_split", "predicted_impact")


def forecast_consumption(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast each connection's usage for the last month of the control period, as a baseline for its readings."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_consumption(tables.usage, tables.connections, rules)


def estimate_missing_usage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute usage for months without a usable reading to estimate the unbilled volume."""
    return missing_usage.estimate_missing_usage(Tables(spark, data_dir).usage, rules)


def segment_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment connections by usage distribution across time bands to identify those affected by time-of-use prices."""
    return load_profiles.segment_load_profiles(Tables(spark, data_dir).usage)


def _with_audit_split(bills: DataFrame, rules: Rules, default_split: str) -> DataFrame:
    audit_date = F.col("audited_at").cast("date")
    splits = {"train": audit_date < rules.holdout_from, "test": audit_date.isNotNull()}
    return bills.withColumn("audit_split", first_matching_label(splits, default_split))

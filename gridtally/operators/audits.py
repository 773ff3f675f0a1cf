"""Sample bills for manual audit and evaluate reconciliation results against the audit labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.logic import is_true
from gridtally.functions.money import round_to_5dp
from gridtally.operators.joins import BOTH, broadcast_if_small, join_null_safe
from gridtally.operators.ordering import compute_bucket_offsets
from gridtally.operators.reconciliation import needs_review
from gridtally.operators.root_causes import NO_ISSUE, has_detected_cause
from gridtally.operators.work_queue import with_serial_id
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize

_STRATUM_COLUMNS = ("retailer_id", "validation_status")
_BUCKET_DIGITS = 3


def is_labelled_faulty() -> Column:
    """True if the auditors labelled the bill as faulty."""
    return is_true(F.col("audited_exception_type") != NO_ISSUE)


def matches_audited_cause() -> Column:
    """True if the detected root cause matches the audit label."""
    return is_true(F.col("detected_issue_type") == F.col("audited_exception_type"))


def matches_audited_impact() -> Column:
    """True if the variance, rounded to five decimal places, equals the audited financial impact."""
    return is_true(
        round_to_5dp("billing_variance_unrounded") == F.col("audited_financial_impact")
    )


def is_false_positive() -> Column:
    """True if the rules detected a fault in a bill that the auditors labelled as having no issue."""
    return (F.col("audited_exception_type") == NO_ISSUE) & has_detected_cause()


def is_false_negative() -> Column:
    """True if the rules detected no fault in a bill that the auditors labelled as faulty."""
    return is_labelled_faulty() & ~has_detected_cause()


def get_labelled_impact(reconciled: DataFrame, audits: DataFrame) -> DataFrame:
    """Return a serial id and the ``financial_impact`` for each matched bill that the auditors labelled as faulty."""
    columns = (
        "consumption_id",
        "icp_id",
        "retailer_id",
        "billing_month",
        "audited_exception_type",
        "expected_delivery_charge_unrounded",
        "system_billed_amount_unrounded",
        "financial_impact",
    )
    faulty_bills = (
        reconciled.filter(F.col("match_status") == BOTH)
        .join(audits.filter(is_labelled_faulty()), "consumption_id")
        .withColumn("financial_impact", round_to_5dp("billing_variance_unrounded"))
        .select(*columns, "billing_period_start")
    )
    return with_serial_id(faulty_bills, "exception_id", "INJ").select(
        "exception_id", *columns
    )


def score_detection(reconciled: DataFrame, audits: DataFrame) -> DataFrame:
    """Count how often detected root causes and variances match the audit results, per audited exception type."""
    return (
        audits.join(reconciled, "consumption_id", "left")
        .groupBy("audited_exception_type")
        .agg(
            F.count("*").alias("audited_count"),
            F.count("match_status").alias("matched_count"),
            F.count_if(matches_audited_cause()).alias("correct_count"),
            F.count_if(is_false_positive()).alias("false_positive_count"),
            F.count_if(is_false_negative()).alias("false_negative_count"),
            F.count_if(matches_audited_impact()).alias("impact_equal_count"),
        )
    )


def select_audit_sample(
    reconciled: DataFrame, audits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sample unaudited bills, stratified by retailer and validation status, taking the ids with the lowest SHA-256.

    Each stratum is counted in 4,096 hash-prefix buckets. Only buckets that overlap the sample are ranked,
    each in its own window partition, so no task has to sort a whole stratum.
    """
    unaudited = reconciled.join(audits, "consumption_id", "left_anti").select(
        "consumption_id", *_STRATUM_COLUMNS
    )
    id_hash = F.sha2("consumption_id", 256)
    population = materialize(
        unaudited.withColumn("_range", F.substring(id_hash, 1, _BUCKET_DIGITS))
    )

    sample_rate = F.when(needs_review(), F.lit(rules.review_sample_rate)).otherwise(
        F.lit(rules.pass_sample_rate)
    )
    buckets = (
        compute_bucket_offsets(
            population, _STRATUM_COLUMNS, "_range", {"bills": F.lit(1)}
        )
        .withColumn(
            "sample_size", F.ceil(F.col("bills_overall") * sample_rate).cast("long")
        )
        .filter("bills_before < sample_size")
    )
    stratum_rank = F.col("bills_before") + F.row_number().over(
        Window.partitionBy(*_STRATUM_COLUMNS, "_range").orderBy(id_hash)
    )
    return (
        join_null_safe(
            population,
            broadcast_if_small(materialize(buckets)),
            [*_STRATUM_COLUMNS, "_range"],
        )
        .withColumn("_place", stratum_rank)
        .filter("_place <= sample_size")
        .select(
            "consumption_id",
            *_STRATUM_COLUMNS,
            F.col("bills_overall").alias("stratum_size"),
            "sample_size"
        )
    )

"""Variants of the end-to-end revenue control pipeline, from raw inputs to published monthly figures."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.money import MONEY_TYPE, cast_money
from gridtally.operators import reporting
from gridtally.operators.reconciliation import needs_review
from gridtally.operators.records import union_by_name
from gridtally.plans import stages
from gridtally.plans.runs import ControlRun, DeliveryRun, RunStopped, StrictRun
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.outputs import OutputFolder
from gridtally.sources.tables import Tables

_PUBLISHED_COLUMNS = (
    "icp_id",
    "retailer_id",
    "price_category_code",
    "region",
    "billing_month",
    "price_year",
    "total_kwh",
    "expected_delivery_charge_unrounded",
    "system_billed_amount_unrounded",
    "billing_variance_unrounded",
    "validation_status",
    "detected_issue_type",
)


def revenue_control_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate, rate, reconcile, report and cross-check, quarantining the bills that fail screening.

    Returns the monthly summary of the published bills. If a stage fails its checks, the run stops, stays
    unreleased and returns no rows. A rerun with the same output directory resumes after the completed stages.
    """
    tables = Tables(spark, data_dir)
    run = ControlRun(
        tables, OutputFolder.of(spark, out_dir, "revenue_control_run"), rules
    )
    if not run.run():
        empty_bills = stages.get_reconciled_bills(tables, rules).filter(F.lit(False))
        return reporting.compute_performance(
            empty_bills, reporting.LEVELS["month"], rules
        )
    return reporting.select_level(run.published("reporting", "summary"), "month")


def run_from_csv_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the revenue control pipeline on a raw CSV extract and return each bill's publication status.

    The files are parsed once, into ``delivery``. Rows missing a required value are stored there as rejected,
    with their ``missing_columns``. If a stage fails its checks, no rows are returned.
    """
    run = DeliveryRun(
        Tables(spark, data_dir),
        OutputFolder.of(spark, out_dir, "run_from_csv_extract"),
        rules,
    )
    if run.run():
        bills = run.published("reconciliation", "reconciliation")
        quarantined = run.published("inputs", "held_bills")
    else:
        bills = quarantined = stages.get_diagnosed_bills(run.tables, rules).filter(
            F.lit(False)
        )
    return union_by_name(
        bills.select(
            "consumption_id", F.lit(True).alias("published"), *_PUBLISHED_COLUMNS
        ),
        quarantined.select("consumption_id", F.lit(False).alias("published")),
    )


def resume_control_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate a restart by interrupting the control run during reconciliation and then resuming it.

    Returns the row counts and amounts of the final outputs, for comparison with an uninterrupted run.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "resume_control_run")
    with suppress(RunStopped):
        ControlRun(tables, folder, rules, stop_after_output="reconciliation").run()
    run = ControlRun(tables, folder, rules)
    if not run.run():
        return spark.createDataFrame(
            [], f"output_name string, row_count bigint, amount {MONEY_TYPE}"
        )
    return compute_control_totals(run)


def strict_control_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run all seven stages in fail-fast mode on the unfiltered inputs, and return each stage's status.

    No bills are quarantined. A stage's data is written only if its checks pass, and no stage runs after a failure.
    """
    run = StrictRun(
        Tables(spark, data_dir),
        OutputFolder.of(spark, out_dir, "strict_control_run"),
        rules,
    )
    run.run()
    rows = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(outcome.name).alias("stage_name"),
            F.lit(outcome.status).alias("stage_status"),
            F.lit(",".join(outcome.failed_checks) or None)
            .cast("string")
            .alias("failed_checks"),
        )
        for stage_no, outcome in enumerate(run.outcomes(), start=1)
    ]
    return spark.tvf.inline(F.array(*rows))


def compute_control_totals(run: ControlRun) -> DataFrame:
    """Compute the row count and unrounded total amount for each main output of a completed run."""

    def compute_totals(name: str, df: DataFrame, amount: Column | str) -> DataFrame:
        aggs = F.count("*").alias("row_count"), cast_money(F.sum(amount)).alias(
            "amount"
        )
        return df.agg(F.lit(name).alias("output_name"), *aggs)

    bills = run.published("reconciliation", "reconciliation")
    return union_by_name(
        compute_totals(
            "held_bills",
            run.published("inputs", "held_bills"),
            F.lit(None).cast(MONEY_TYPE),
        ),
        compute_totals(
            "expected_lines",
            run.published("rating", "expected_lines"),
            "expected_charge_unrounded",
        ),
        compute_totals(
            "expected_bills",
            run.published("rating", "expected_bills"),
            "expected_delivery_charge_unrounded",
        ),
        compute_totals("reconciliation", bills, "system_billed_amount_unrounded"),
        compute_totals(
            "exceptions", bills.filter(needs_review()), "billing_variance_unrounded"
        ),
    )

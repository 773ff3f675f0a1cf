"""Manual audit jobs: sample bills, export evidence, and score the detection rules against audit labels."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import audits
from gridtally.operators.records import once
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables


def audit_sample(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select a reproducible stratified sample of unaudited bills."""
    tables = Tables(spark, data_dir)
    return audits.select_audit_sample(
        stages.get_reconciled_bills(tables, rules), tables.audits, rules
    )


def export_audit_evidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the audited bills and their billed amounts to CSV, and return the rows read back from the export."""
    tables = Tables(spark, data_dir)
    billed_amounts = once(
        tables.statements,
        "consumption_id",
        "billing_month",
        "system_billed_amount_unrounded",
    )
    evidence = billed_amounts.join(tables.audits, "consumption_id", "right")
    export = Output(
        "audit_evidence", evidence, "csv", ["audited_exception_type", "consumption_id"]
    )
    return OutputFolder.of(spark, out_dir, "export_audit_evidence").write(export)


def labelled_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the financial impact of each bill that auditors labelled as faulty."""
    tables = Tables(spark, data_dir)
    faulty_bills = tables.audits.filter(audits.is_labelled_faulty())
    filtered_tables = stages.prefilter_tables(
        tables, faulty_bills, "monthly_consumption", "system_billing"
    )
    return audits.get_labelled_impact(
        stages.get_reconciled_bills(filtered_tables, rules), faulty_bills
    )


def score_detection(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the rule-based root causes and variances against the audit labels."""
    tables = Tables(spark, data_dir)
    filtered_tables = stages.prefilter_tables(
        tables,
        tables.audits,
        "monthly_consumption",
        "system_billing",
        "system_billing_detail",
    )
    return audits.score_detection(
        stages.get_diagnosed_bills(filtered_tables, rules), tables.audits
    )

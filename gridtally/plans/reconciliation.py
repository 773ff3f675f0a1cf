"""Reconciliation: ingest the billing system extract, compare it with expected bills, and resolve exceptions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.logic import concat_matching_labels
from gridtally.operators import (
    conflicts,
    corrections,
    reconciliation,
    screening,
    work_queue,
)
from gridtally.operators.joins import full_outer_join_with_status
from gridtally.operators.records import deduplicate_lines_by_bill
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import checkpoint, materialize
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables
from gridtally.sources.upserts import UpsertTable, last_write_wins
from gridtally.suites import billing, published


def billed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed lines per bill into a line count, an unrounded total and a total rounded to cents."""
    return reconciliation.billed_totals(Tables(spark, data_dir).billed_lines)


def accept_billed_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a billing extract's deduplicated lines and their totals, and run the seven feed checks.

    Returns the validation report. The extract is accepted and published only if all checks pass.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "accept_billed_feed")
    folder.begin()
    lines = folder.write(
        Output("billed_lines", deduplicate_lines_by_bill(tables.billed_lines))
    )
    totals = folder.write(
        Output("billed_totals", reconciliation.aggregate_line_totals(lines))
    )
    report = billing.validate_billed_feed(
        tables.billed_lines, totals, tables.statements, tables.audits, rules
    )
    return folder.publish_if_valid(report)


def reconcile_billing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile expected bills with statements, assigning a variance, status and root cause to bills on either side.

    Writes the reconciliation and the exception log. The output is published only if all eleven checks pass.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "reconcile_billing")
    folder.begin()
    diagnosed_bills = materialize(stages.get_diagnosed_bills_with_rollup(tables, rules))
    report = billing.validate_reconciliation(
        diagnosed_bills, tables.usage, tables.audits
    )
    folder.publish_if_valid(
        report, always=stages.build_reconciliation_outputs(diagnosed_bills, rules)
    )
    return folder.read("reconciliation")


def hold_conflicting_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile an extract that may have conflicting rows for the same key, putting affected bills on hold."""
    folder = OutputFolder.of(spark, out_dir, "hold_conflicting_keys")
    return reconcile_unambiguous(Tables(spark, data_dir), folder, rules)


def reconcile_unambiguous(
    tables: Tables, folder: OutputFolder, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each bill's amounts and status; bills with conflicts are ``HELD``, with ``reasons`` and null amounts.

    Writes the held bills, the reconciled bills, and the conflicting source rows for each affected key.
    """
    folder.begin()
    statements = conflicts.flag_statement_conflicts(tables.statements)
    joined = full_outer_join_with_status(
        stages.flag_conflicting_bills(tables), statements, ["consumption_id"]
    )
    reasons = F.nullif(
        concat_matching_labels(conflicts.conflict_fault_conditions()), F.lit("")
    )
    no_conflict = F.isnull("reasons")
    amounts = (
        "expected_delivery_charge_unrounded",
        "system_billed_amount_unrounded",
        "billing_variance_unrounded",
    )
    bills = reconciliation.with_variance(
        joined.withColumn("reasons", reasons), rules
    ).select(
        "consumption_id",
        "reasons",
        *[F.when(no_conflict, F.col(amount)).alias(amount) for amount in amounts],
        F.when(no_conflict, F.col("validation_status"))
        .otherwise(conflicts.HELD)
        .alias("validation_status"),
        F.when(no_conflict, "reconciled").otherwise("held").alias("disposition"),
    )
    stored = folder.write(Output("bills", bills, partition_by=["disposition"]))

    def get_held_keys(reason: str) -> DataFrame:
        return (
            stored.filter("disposition = 'held'")
            .filter(F.col("reasons").contains(reason))
            .select("consumption_id")
        )

    sources = {
        "conflicting_connections": (
            tables.connections,
            conflicts.find_conflicting_keys(tables.connections, ["icp_id"]),
        ),
        "conflicting_usage": (tables.usage, get_held_keys("USAGE_CONFLICT")),
        "conflicting_statements": (
            tables.statements,
            get_held_keys("STATEMENT_CONFLICT"),
        ),
    }
    folder.write_all(
        *[
            Output(name, partial(conflicts.conflicting_rows, *source))
            for name, source in sources.items()
        ]
    )
    folder.finish()
    return stored.drop("disposition")


def prepare_bill_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Generate the reversals and replacement charges needed to correct each billing exception.

    Bills with invalid usage or a null variance are written separately with the reason. The entries are published
    only if every corrected bill would pass reconciliation.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "prepare_bill_corrections")
    folder.begin()
    screened = screening.screen_usage(
        stages.rated_bills(tables), tables.retailers, rules
    )
    exceptions = reconciliation.reconcile_bills(
        screened, tables.statements, rules
    ).filter(reconciliation.needs_review())
    no_variance = F.when(F.isnull("billing_variance_unrounded"), "NO_VARIANCE")
    bills = materialize(
        exceptions.withColumn(
            "reasons", F.btrim(F.concat_ws(",", "reasons", no_variance), F.lit(","))
        )
    )

    correctable = bills.filter(screening.passes_screening())
    uncorrected = bills.filter(~screening.passes_screening())
    entries, _ = folder.write_all(
        Output(
            "entries",
            partial(corrections.correcting_entries, correctable, tables.billed_lines),
        ),
        Output(
            "uncorrected_bills",
            uncorrected.select(
                "consumption_id", "retailer_id", "billing_month", "reasons"
            ),
        ),
    )
    folder.publish_if_valid(published.validate_corrections(entries, correctable, rules))
    return entries


def validate_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the eleven reconciliation checks on completeness, exception detection and amounts, without writing output."""
    tables = Tables(spark, data_dir)
    return billing.validate_reconciliation(
        stages.get_diagnosed_bills_with_rollup(tables, rules),
        tables.usage,
        tables.audits,
    )


def exception_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a numbered work queue of bills that need review and write it as CSV in issue order."""
    exceptions = stages.get_diagnosed_exceptions(Tables(spark, data_dir), rules)
    # Persist because the sort scans its input twice, first to sample the range partition boundaries.
    exceptions = exceptions.select(*reconciliation.RECONCILIATION_COLUMNS).persist()
    try:
        log = work_queue.exception_log(exceptions, rules)
    finally:
        exceptions.unpersist()
    OutputFolder.of(spark, out_dir, "exception_log").write(
        Output("exception_log", log, "csv")
    )
    return log


def revalidate_rebills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile reissued bills, upsert the outcomes into the stored work queue, and return the queue.

    The first run in a folder seeds the queue from the exception log. Issues keep their IDs and are never deleted.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "revalidate_rebills")
    bills = stages.get_diagnosed_bills(tables, rules).select(
        *reconciliation.RECONCILIATION_COLUMNS
    )
    outcomes = checkpoint(
        work_queue.revalidate_rebills(bills, tables.rebill_lines, rules)
    )

    initial_queue = work_queue.build_initial_queue(outcomes, rules)
    queue = UpsertTable(
        folder.location / "work_queue",
        initial_queue.schema,
        last_write_wins("consumption_id"),
    )
    queue.upsert(initial_queue, "exception-log")
    queue.upsert(work_queue.build_queue_updates(queue.read(), outcomes))
    return queue.read().select(
        "consumption_id", "original_issue_id", *work_queue.OUTCOME_COLUMNS
    )

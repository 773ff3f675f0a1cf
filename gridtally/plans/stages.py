"""Pipeline steps shared by several jobs, from input tables to reconciled bills, and builders for stage outputs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.operators import (
    conflicts,
    rating,
    reconciliation,
    reporting,
    root_causes,
    scenarios,
    screening,
    tariffs,
    work_queue,
)
from gridtally.operators.joins import can_broadcast, prefilter
from gridtally.rules import Rules
from gridtally.session import bounded_partitions
from gridtally.sources.outputs import Output
from gridtally.sources.tables import Tables
from gridtally.suites import inputs

RATING_TABLES = ("monthly_consumption", "icp_master", "price_schedule")

# Partition column for stored fact tables: the billing month, or "other" if the month is malformed.
MONTH_PARTITION = "month_partition"

# Provenance labels on stored rows, so calculated or scenario amounts are not mistaken for billed amounts.
_EXPECTED_CHARGES_LABEL = "Calculated from approved prices and current usage"
_PRICE_IMPACT_LABEL = "Current usage and categories at the old and the new rates"


def input_checks(tables: Tables, rules: Rules) -> DataFrame:
    """Return the validation report for the raw retailer, connection and usage tables."""
    return inputs.validate_inputs(
        tables.retailers, tables.connections, tables.usage, tables.prices, rules
    )


def prefilter_tables(tables: Tables, bills: DataFrame, *table_names: str) -> Tables:
    """Prefilter the named tables by ``consumption_id``, for jobs whose result covers only ``bills``."""
    return tables.replacing(
        **{
            name: prefilter(tables.read(name), bills, ["consumption_id"])
            for name in table_names
        }
    )


def rated_bills(tables: Tables, condition: Column | None = None) -> DataFrame:
    """Return each bill's current usage, connection, rates and expected charge, optionally filtered by ``condition``."""
    filtered_usage = None if condition is None else tables.usage.filter(condition)
    return rating.rate_usage(
        tables.usage, tables.connections, tables.prices, filtered_usage
    )


def get_valid_bills(tables: Tables, rules: Rules) -> DataFrame:
    """Return the :func:`rated_bills` whose usage passes screening."""
    return screening.screen_usage(rated_bills(tables), tables.retailers, rules).filter(
        screening.passes_screening()
    )


def flag_conflicting_bills(tables: Tables) -> DataFrame:
    """Return :func:`rated_bills` with flags for conflicting usage or connection records."""
    conflicts.validate_no_conflicting_rates(tables.prices)
    usage = conflicts.flag_usage_conflicts(tables.usage, tables.connections)
    return rating.add_bill_totals(rating.attach_rates(usage, tables.prices))


def get_reconciled_bills(tables: Tables, rules: Rules) -> DataFrame:
    """Reconcile rated bills against statements without reading the billed lines."""
    return reconciliation.reconcile_bills(rated_bills(tables), tables.statements, rules)


def get_diagnosed_bills(tables: Tables, rules: Rules) -> DataFrame:
    """Return the reconciled bills with their root cause."""
    return root_causes.with_root_cause(
        get_reconciled_bills(tables, rules), tables.billed_lines, rules
    )


def get_diagnosed_bills_with_rollup(tables: Tables, rules: Rules) -> DataFrame:
    """Return every bill in any input with its variance, root cause and whether its lines sum to its statement."""
    summary = root_causes.line_summary(tables.billed_lines, rules)
    return reconciliation.reconcile_and_diagnose_bills(
        rated_bills(tables), tables.statements, summary, rules
    )


def get_diagnosed_exceptions(tables: Tables, rules: Rules) -> DataFrame:
    """Return the reconciled bills that need review, with their root cause."""
    return get_diagnosed_bills(tables, rules).filter(reconciliation.needs_review())


def get_bill_price_impacts(tables: Tables, rules: Rules) -> DataFrame:
    """Price each bill after the price change at both the old and new rates."""
    usage_after_change = tables.usage.filter(scenarios.is_after_price_change(rules))
    bills = rating.get_billable_usage(
        tables.usage, tables.connections, usage_after_change
    )
    return scenarios.price_impact(bills, tables.prices, rules)


def price_changes(prices: DataFrame, rules: Rules) -> DataFrame:
    """Return the item-level diff between the old and new price years."""
    old_prices, new_prices = (
        prices.filter(F.col("price_year") == year)
        for year in (rules.old_price_year, rules.new_price_year)
    )
    return tariffs.diff_schedules(old_prices, new_prices)


def build_schedule_outputs(
    changes: DataFrame, prices: DataFrame, rules: Rules
) -> list[Output]:
    """Build the outputs for price changes, new and discontinued items, and price year boundary checks."""
    sort_columns = ["price_category_code", "component_name"]
    return [
        Output("price_changes", changes, "csv", sort_columns),
        Output(
            "price_change_findings",
            changes.filter("component_status != 'Existing'"),
            "csv",
            sort_columns,
        ),
        Output(
            "boundary_checks",
            tariffs.check_version_boundaries(prices, rules),
            "csv",
            ["test_date"],
        ),
    ]


def build_bill_output(bills: DataFrame) -> Output:
    """Build the expected bills output from rated bills, partitioned by month."""
    return _build_monthly_output(
        "expected_bills",
        _repartition_if_small(bills).select(*rating.STORED_BILL_COLUMNS),
    )


def build_line_output(bills: DataFrame) -> Output:
    """Build the expected charge lines output from rated bills, partitioned by month."""
    lines = rating.rate_lines(_repartition_by_month_bucket(bills))
    return _build_monthly_output(
        "expected_lines", lines.select(*rating.EXPECTED_LINE_COLUMNS)
    )


def build_reconciliation_outputs(
    diagnosed_bills: DataFrame, rules: Rules
) -> list[Output]:
    """Build the outputs for reconciled bills, the exception log, and statements that differ from their line totals."""
    bills = diagnosed_bills.filter(F.isnotnull("match_status")).select(
        *reconciliation.RECONCILIATION_COLUMNS
    )
    rollup_columns = (
        "consumption_id",
        "line_count",
        "line_sum",
        "system_billed_amount_unrounded",
    )
    rollup_breaks = diagnosed_bills.filter("breaks_rollup").select(*rollup_columns)
    return [
        Output("reconciliation", bills),
        build_exception_output(bills, rules),
        Output("rollup_breaks", rollup_breaks),
    ]


def build_impact_output(impact: DataFrame) -> Output:
    """Build the per-bill price impact output."""
    return Output(
        "price_impact", impact.withColumn("analysis_basis", F.lit(_PRICE_IMPACT_LABEL))
    )


def build_exception_output(reconciled_bills: DataFrame, rules: Rules) -> Output:
    """Build the exception log output, ordered by issue."""
    return Output(
        "exception_log",
        partial(work_queue.exception_log, reconciled_bills, rules),
        "csv",
    )


def build_summary_outputs(summary: DataFrame) -> list[Output]:
    """Build the monthly, retailer and category performance summary outputs, each sorted by its grouping keys."""
    return [
        Output(f"{level}_summary", reporting.select_level(summary, level), "csv", keys)
        for level, keys in reporting.LEVELS.items()
    ]


def _repartition_if_small(bills: DataFrame) -> DataFrame:
    """Repartition a small extract by billing month to avoid every task writing many small files."""
    return bills.repartition("billing_month") if can_broadcast(bills) else bills


def _repartition_by_month_bucket(bills: DataFrame) -> DataFrame:
    """Split months into evenly sized partitions, since each task sorts all its lines in a month-partitioned write."""
    range_columns = ("billing_month", "consumption_id")
    if num_partitions := bounded_partitions(bills):
        return bills.repartitionByRange(num_partitions, *range_columns)
    return (
        _repartition_if_small(bills)
        if can_broadcast(bills)
        else bills.repartitionByRange(*range_columns)
    )


def _build_monthly_output(name: str, facts: DataFrame) -> Output:
    month = F.when(
        F.col("billing_month").rlike(r"\A\d{4}-\d\d\z"), F.col("billing_month")
    ).otherwise("other")
    labelled_facts = facts.withColumns(
        {"data_origin": F.lit(_EXPECTED_CHARGES_LABEL), MONTH_PARTITION: month}
    )
    return Output(name, labelled_facts, partition_by=[MONTH_PARTITION])

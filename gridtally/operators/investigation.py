"""Exception analysis: exposure ranking, component drilldowns and variance decomposition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.components import QUANTITY_COLUMNS
from gridtally.functions.money import (
    DECIMAL_2DP_TYPE,
    cast_money,
    or_zero,
    percent,
    total,
)
from gridtally.functions.months import month_index
from gridtally.operators.joins import lookup
from gridtally.operators.rating import explode_charge_quantities
from gridtally.operators.reconciliation import needs_review
from gridtally.operators.records import once, union_by_name
from gridtally.operators.root_causes import (
    COMPONENT_KEY,
    has_detected_cause,
    with_root_cause,
)
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize

# Columns of a reconciled bill required for component-level analysis.
CASE_COLUMNS = (
    "consumption_id",
    *QUANTITY_COLUMNS,
    "rates",
    "system_billed_amount_unrounded",
    "billing_variance_unrounded",
)

BILLED_VALUES = ("system_quantity", "system_delivery_price", "system_charge_unrounded")
CASE_LINE_COLUMNS = ("system_line_id", *COMPONENT_KEY, *BILLED_VALUES)


def filter_exceptions_with_variance(reconciled: DataFrame) -> DataFrame:
    """Return bills that need review and have a non-null variance."""
    return reconciled.filter(needs_review() & F.isnotnull("billing_variance_unrounded"))


def get_largest_exceptions(
    reconciled: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top exceptions by absolute variance per retailer and month, with their ``bill_rank``.

    Spark also applies the rank limit before the shuffle, so a large retailer does not cause skew.
    """
    rank_window = Window.partitionBy("retailer_id", "billing_month").orderBy(
        F.desc("absolute_variance"), "consumption_id"
    )
    ranked = filter_exceptions_with_variance(reconciled).withColumn(
        "bill_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("bill_rank") <= rules.drilldown_bills)


def rank_investigation_priorities(
    reconciled: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Rank retailer and root cause pairs by gross exposure, without netting over- and under-billing.

    The ranking window processes one row per retailer and cause, regardless of the bill count.
    """
    exposures = (
        reconciled.filter(needs_review())
        .groupBy("retailer_id", "detected_issue_type")
        .agg(
            F.count("*").alias("exception_count"),
            total("absolute_variance").cast(DECIMAL_2DP_TYPE).alias("exposure"),
        )
        .join(retailers.select("retailer_id", "retailer_name"), "retailer_id", "left")
    )
    rank_window = Window.orderBy(
        F.desc("exposure"),
        *map(F.asc_nulls_last, ("retailer_id", "detected_issue_type")),
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = exposures.withColumns(
        {
            "priority_rank": F.row_number().over(rank_window).cast("long"),
            "_so_far": F.sum("exposure").over(rank_window),
            "_overall": F.sum("exposure").over(unbounded_window),
        }
    )
    return ranked.select(
        "retailer_id",
        "detected_issue_type",
        "retailer_name",
        "exception_count",
        "exposure",
        "priority_rank",
        percent(F.col("exposure"), F.col("_overall")).alias("share_pct"),
        percent(F.col("_so_far"), F.col("_overall")).alias("cumulative_share_pct"),
    )


def find_consecutive_exceptions(
    reconciled: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return runs of two or more consecutive months in which a connection is misbilled with the same root cause.

    Bills are aggregated by month first, so the window gets one row per month even for a bulk-supply connection.
    """
    group_keys = ("icp_id", "detected_issue_type")
    monthly_totals = (
        reconciled.filter(
            needs_review()
            & has_detected_cause()
            & F.col("billing_month").isin(rules.months)
        )
        .groupBy(*group_keys, "billing_month")
        .agg(
            F.count("*").alias("bill_count"),
            F.sum("billing_variance").alias("net_variance"),
        )
    )
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    island_id = month_index(rules.months) - F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("billing_month")
    )
    return (
        monthly_totals.withColumn("_run", island_id)
        .groupBy(*group_keys, "_run")
        .agg(
            F.min("billing_month").alias("first_month"),
            F.max("billing_month").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("bill_count").alias("bill_count"),
            total("net_variance").cast(DECIMAL_2DP_TYPE).alias("net_variance"),
        )
        .filter("month_count > 1")
        .drop("_run")
    )


def filter_by_bills(df: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the rows of ``df``, such as billed lines, whose ``consumption_id`` is in ``bills``."""
    return lookup(df, bills.select("consumption_id"), ["consumption_id"], "left_semi")


def join_expected_and_billed_components(
    rated: DataFrame, lines: DataFrame, bill_columns: Sequence[str] = ()
) -> DataFrame:
    """Return expected and billed values for every component in the rated bills or their billed lines.

    The expected columns are ``is_expected``, ``quantity``, ``delivery_price``, ``expected_charge`` and any
    ``bill_columns``. The billed columns are ``billed_lines``, their ``billed_charge``, and the quantity, rate and
    charge of the line with the lowest ID.
    """
    expected_columns = ("quantity", "delivery_price", *bill_columns)
    priced = explode_charge_quantities(rated).withColumn(
        "delivery_price", F.get("rates", "component_position")
    )
    expected = priced.select(*COMPONENT_KEY, *expected_columns)
    billed = once(lines, *CASE_LINE_COLUMNS)
    return (
        union_by_name(expected, billed)
        .groupBy(*COMPONENT_KEY)
        .agg(
            F.bool_or(F.isnull("system_line_id")).alias("is_expected"),
            *[F.max(column).alias(column) for column in expected_columns],
            cast_money(F.max("quantity") * F.max("delivery_price")).alias(
                "expected_charge"
            ),
            F.count("system_line_id").alias("billed_lines"),
            cast_money(F.sum("system_charge_unrounded")).alias("billed_charge"),
            *[
                F.min_by(column, "system_line_id").alias(column)
                for column in BILLED_VALUES
            ],
        )
    )


def exception_drilldown(
    top_exceptions: DataFrame, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare expected and billed charges per component for the output of :func:`get_largest_exceptions`.

    Only the lines of these few bills are classified and aggregated. ``top_exceptions`` is read several times.
    """
    applied_columns = ("applied_price_category_code", "applied_price_year")
    exception_lines = materialize(
        filter_by_bills(lines, top_exceptions).select(
            *CASE_LINE_COLUMNS, *applied_columns
        )
    )
    bill_columns = (
        "retailer_id",
        "billing_month",
        "bill_rank",
        "consumption_id",
        "billing_variance",
        "detected_issue_type",
    )
    bills = with_root_cause(top_exceptions, exception_lines, rules).select(
        *bill_columns
    )
    difference = cast_money(or_zero("billed_charge") - or_zero("expected_charge"))
    return bills.join(
        join_expected_and_billed_components(top_exceptions, exception_lines),
        "consumption_id",
    ).select(
        *bill_columns,
        "component_name",
        "expected_charge",
        "billed_lines",
        "billed_charge",
        difference.alias("difference"),
    )


def build_component_effect_exprs() -> dict[str, Column]:
    """Build the variance effect expressions for the output of :func:`join_expected_and_billed_components`.

    The expected line is matched to the first billed line; other billed lines are extra. Nulls count as 0.
    """
    quantity = or_zero("quantity")
    rate = or_zero("delivery_price")
    billed_quantity, billed_rate, billed_charge = map(or_zero, BILLED_VALUES)
    is_matched = F.col("is_expected") & (F.col("billed_lines") > 0)

    def zero_if_unmatched(amount: Column) -> Column:
        return F.when(is_matched, amount).otherwise(0)

    effects = {
        "quantity_effect": zero_if_unmatched((billed_quantity - quantity) * rate),
        "rate_effect": zero_if_unmatched(billed_quantity * (billed_rate - rate)),
        "calculation_effect": zero_if_unmatched(
            billed_charge - billed_quantity * billed_rate
        ),
        "extra_line_effect": or_zero("billed_charge")
        - zero_if_unmatched(billed_charge),
        "missing_line_effect": F.when(is_matched, 0).otherwise(
            -or_zero("expected_charge")
        ),
    }
    return {name: cast_money(effect) for name, effect in effects.items()}


def decompose_variance(exceptions: DataFrame, lines: DataFrame) -> DataFrame:
    """Split each exception's variance into six effects that add up to it exactly.

    Five come from :func:`build_component_effect_exprs`; the sixth is the statement total minus the sum of its lines.
    ``exceptions`` must contain ``CASE_COLUMNS`` and is read twice.
    """
    variance_column = "billing_variance_unrounded"
    statement_column = "system_billed_amount_unrounded"
    return (
        join_expected_and_billed_components(
            exceptions,
            filter_by_bills(lines, exceptions),
            [variance_column, statement_column],
        )
        .groupBy("consumption_id")
        .agg(
            F.max(variance_column).alias(variance_column),
            *[
                cast_money(F.sum(effect)).alias(name)
                for name, effect in build_component_effect_exprs().items()
            ],
            cast_money(F.max(statement_column) - total("billed_charge")).alias(
                "statement_effect"
            ),
        )
    )

"""Revenue, billing accuracy and exposure reports. Bills are aggregated once; subtotals and totals reuse the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.components import COMPONENT_NAMES, COMPONENTS
from gridtally.functions.logic import concat_matching_labels, first_matching_label
from gridtally.functions.money import (
    QUANTITY_TOTAL_TYPE,
    DECIMAL_2DP_TYPE,
    sum_columns,
    cents,
    cast_money,
    or_zero,
    percent,
    total,
)
from gridtally.functions.months import price_year_of
from gridtally.operators.joins import broadcast_if_small
from gridtally.operators.reconciliation import needs_review
from gridtally.operators.records import union_by_name
from gridtally.rules import DEFAULT_RULES, Rules

# Grouping columns for each published summary level.
LEVELS = {
    "month": ("billing_month", "price_year"),
    "retailer": ("retailer_id",),
    "category": ("price_category_code",),
}
LEVEL_COLUMNS = tuple(column for keys in LEVELS.values() for column in keys)

# Columns that the summaries read from the reconciled bills.
SUMMARISED_COLUMNS = (
    *LEVEL_COLUMNS,
    "total_kwh",
    "expected_delivery_charge_unrounded",
    "system_billed_amount_unrounded",
    "billing_variance_unrounded",
    "validation_status",
)

BREAKDOWN_DIMENSIONS = (
    "retailer_id",
    "billing_month",
    "price_category_code",
    "detected_issue_type",
    "priority",
)

_RATE_PART_REVENUES = {
    "distribution_price": "distribution_revenue",
    "pass_through_recoverable_price": "pass_through_revenue",
    "transmission_price": "transmission_revenue",
}


def compute_performance(
    reconciled: DataFrame, keys: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the twelve revenue and accuracy measures by ``keys``, or one grand total row if there are no keys."""
    return _select_measures(revenue_cells(reconciled, keys, rules), keys)


def revenue_cells(
    reconciled: DataFrame,
    keys: Sequence[str] = LEVEL_COLUMNS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pre-aggregate the unrounded, additive inputs to the measures. Immaterial variances are ignored."""
    variance = F.col("billing_variance_unrounded")
    threshold = F.lit(rules.materiality)
    return reconciled.groupBy(*keys).agg(
        F.count("*").alias("bills"),
        F.count_if(needs_review()).alias("exceptions"),
        F.sum("total_kwh").alias("kwh"),
        F.sum("expected_delivery_charge_unrounded").alias("expected"),
        F.sum("system_billed_amount_unrounded").alias("billed"),
        F.sum(F.when(variance > threshold, variance)).alias("over"),
        F.sum(F.when(variance < -threshold, -variance)).alias("under"),
    )


def compute_performance_by_level(aggregates: DataFrame) -> DataFrame:
    """Roll up :func:`revenue_cells` to the :func:`compute_performance` measures for each of ``LEVELS`` and ``total``."""
    sum_exprs = _build_sum_exprs(aggregates, LEVEL_COLUMNS)
    level = first_matching_label(
        {name: F.grouping(keys[0]) == 0 for name, keys in LEVELS.items()}
    )
    subtotals = aggregates.groupingSets(list(LEVELS.values()), *LEVEL_COLUMNS).agg(
        level.alias("level"), *sum_exprs
    )
    grand_total = aggregates.agg(F.lit("total").alias("level"), *sum_exprs)
    return _select_measures(
        union_by_name(subtotals, grand_total), ["level", *LEVEL_COLUMNS]
    )


def select_level(summary: DataFrame, level: str) -> DataFrame:
    """Filter :func:`compute_performance_by_level` output to one level and drop the unused grouping columns."""
    unused_columns = [column for column in LEVEL_COLUMNS if column not in LEVELS[level]]
    return summary.filter(F.col("level") == level).drop("level", *unused_columns)


def issue_summary(reconciled: DataFrame) -> DataFrame:
    """Return the exception count, net variance and absolute impact per root cause, plus a total row.

    Each bill's variance is rounded to cents before summing, to match the exception log.
    """
    totals_by_cause = (
        reconciled.filter(needs_review())
        .groupBy("detected_issue_type")
        .agg(
            F.count("*").alias("bill_count"),
            F.sum("billing_variance").alias("net_variance"),
            F.sum("absolute_variance").alias("absolute_impact"),
        )
    )
    amounts = {
        name: or_zero(name).cast(DECIMAL_2DP_TYPE)
        for name in ("net_variance", "absolute_impact")
    }
    return (
        with_total_row(totals_by_cause, ["detected_issue_type"])
        .fillna(0, ["bill_count"])
        .withColumns(amounts)
    )


def summarise_exceptions(exceptions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exception count and the absolute overbilled and underbilled amounts, grouped by ``keys``."""
    variance = F.col("billing_variance")
    return exceptions.groupBy(*keys).agg(
        F.count("*").alias("exception_count"),
        total(variance, variance > 0).cast(DECIMAL_2DP_TYPE).alias("overbilled_amount"),
        total(-variance, variance < 0)
        .cast(DECIMAL_2DP_TYPE)
        .alias("underbilled_amount"),
    )


def build_exception_cube(exceptions: DataFrame) -> DataFrame:
    """Compute :func:`summarise_exceptions` for every subset of ``BREAKDOWN_DIMENSIONS``, and by connection.

    The cube expands rows pre-aggregated at the finest grain, not individual bills. ``exceptions`` is read twice.
    """
    grouping_label = concat_matching_labels(
        {dimension: F.grouping(dimension) == 0 for dimension in BREAKDOWN_DIMENSIONS}
    )
    amount_columns = ("overbilled_amount", "underbilled_amount")
    cube = (
        summarise_exceptions(exceptions, BREAKDOWN_DIMENSIONS)
        .cube(*BREAKDOWN_DIMENSIONS)
        .agg(
            F.when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            F.sum("exception_count").alias("exception_count"),
            *[
                F.sum(column).cast(DECIMAL_2DP_TYPE).alias(column)
                for column in amount_columns
            ],
        )
    )
    by_connection = summarise_exceptions(exceptions, ["icp_id"]).withColumn(
        "grouped_by", F.lit("icp_id")
    )
    return union_by_name(cube, by_connection).select(
        "grouped_by",
        *BREAKDOWN_DIMENSIONS,
        "icp_id",
        "exception_count",
        *amount_columns,
    )


def compute_revenue_trend(rated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the bill count, kWh and expected revenue per retailer for each month in ``rules.months``.

    Also adds month-on-month and year-on-year revenue changes, and revenue for the price year to date.
    Months without bills are filled with zeros, so each window holds one row per month.
    """
    retailer_metrics = (
        rated.filter(F.col("billing_month").isin(rules.months))
        .groupBy("retailer_id", "billing_month")
        .agg(
            F.struct(
                F.count("*").alias("bill_count"),
                F.sum("total_kwh").alias("total_kwh"),
                cents(F.sum("expected_delivery_charge_unrounded")).alias(
                    "expected_revenue"
                ),
            ).alias("figures")
        )
        .groupBy("retailer_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("billing_month", "figures"))
            ).alias("by_month")
        )
    )
    metrics = F.try_element_at("by_month", "billing_month")
    monthly_metrics = retailer_metrics.withColumn(
        "billing_month", F.explode(F.lit(rules.months))
    ).select(
        "retailer_id",
        "billing_month",
        *[
            or_zero(metrics[name]).alias(name)
            for name in ("bill_count", "total_kwh", "expected_revenue")
        ],
    )
    revenue = F.col("expected_revenue")
    price_year = price_year_of(
        F.col("billing_month").cast("date"), rules.price_year_start_month
    )
    retailer_window = Window.partitionBy("retailer_id").orderBy("billing_month")
    ytd_window = Window.partitionBy("retailer_id", price_year).orderBy("billing_month")
    trend_exprs = {
        "change_on_month": revenue - F.lag(revenue, 1).over(retailer_window),
        "change_on_year": revenue - F.lag(revenue, 12).over(retailer_window),
        "revenue_year_to_date": F.sum(revenue).over(ytd_window),
    }
    return monthly_metrics.withColumns(
        {name: expr.cast(DECIMAL_2DP_TYPE) for name, expr in trend_exprs.items()}
    )


def split_revenue_by_rate_part(rated: DataFrame, prices: DataFrame) -> DataFrame:
    """Split expected revenue per month and component into distribution, pass-through and transmission.

    ``unallocated`` is the residual from rounding in the price schedule and in this function. Quantities are
    aggregated before the join to rates, which avoids generating individual charge lines.
    """
    revenue_columns = _RATE_PART_REVENUES | {"delivery_price": "expected_revenue"}
    allocated = sum_columns(map(F.col, _RATE_PART_REVENUES.values()))
    return (
        _sum_quantities_by_rate(rated, prices, ["billing_month"])
        .groupBy("billing_month", "component_name")
        .agg(
            F.sum("quantity").cast(QUANTITY_TOTAL_TYPE).alias("total_quantity"),
            *[
                cents(F.sum(F.col("quantity") * F.col(rate))).alias(name)
                for rate, name in revenue_columns.items()
            ],
        )
        .withColumn(
            "unallocated",
            (F.col("expected_revenue") - allocated).cast(DECIMAL_2DP_TYPE),
        )
    )


def build_retailer_invoices(rated: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one invoice line per retailer, month and rate. Quantities are summed and priced before rounding to cents."""
    invoice_keys = ("retailer_id", "billing_month")
    rate_keys = ("price_year", "price_category_code", "component_name")
    amount = cents(F.col("quantity") * F.col("delivery_price")).alias("amount")
    return _sum_quantities_by_rate(rated, prices, invoice_keys).select(
        *invoice_keys,
        *rate_keys,
        "component_code",
        "bill_count",
        "quantity",
        "delivery_price",
        "unit",
        amount,
    )


def compute_unbilled_ageing(
    rated: DataFrame, statements: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise bills without a statement by retailer and age band.

    Age is the number of days from the end of the billing period to the last day of ``rules.span``.
    """
    age = F.datediff(F.lit(rules.span[1]), "billing_period_end")
    charge_column = "expected_delivery_charge_unrounded"
    bands = {
        "up to 30 days": age <= 30,
        "31 to 60 days": age <= 60,
        "61 to 90 days": age <= 90,
    }
    return (
        rated.join(
            statements.select("consumption_id").distinct(),
            "consumption_id",
            "left_anti",
        )
        .groupBy(
            "retailer_id",
            first_matching_label(bands | {"over 90 days": age > 90}, "undated").alias(
                "age_band"
            ),
        )
        .agg(
            F.count("*").alias("bill_count"),
            F.count_if(F.isnull(charge_column)).alias("unpriced_bill_count"),
            cents(total(charge_column)).alias("unbilled_revenue"),
        )
    )


def with_total_row(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append a grand total row flagged ``is_total``, even if the input is empty. Non-key columns must be additive."""
    grand_total = aggregates.agg(
        F.lit(True).alias("is_total"), *_build_sum_exprs(aggregates, keys)
    )
    return union_by_name(
        aggregates.select(F.lit(False).alias("is_total"), "*"), grand_total
    )


def _sum_quantities_by_rate(
    rated: DataFrame, prices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``bill_count`` and ``quantity`` by ``keys`` and rate, then join the price schedule."""
    rate_card_keys = ("price_category_code", "price_year")
    sum_exprs = [
        F.sum(component.usage_column).cast(QUANTITY_TOTAL_TYPE).alias(component.name)
        for component in COMPONENTS
    ]
    return (
        rated.groupBy(*keys, *rate_card_keys)
        .agg(F.count("*").alias("bill_count"), *sum_exprs)
        .unpivot(
            [*keys, *rate_card_keys, "bill_count"],
            list(COMPONENT_NAMES),
            "component_name",
            "quantity",
        )
        .filter(F.isnotnull("quantity"))
        .join(broadcast_if_small(prices), [*rate_card_keys, "component_name"])
    )


def _build_sum_exprs(aggregates: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [
        F.sum(column).alias(column)
        for column in aggregates.columns
        if column not in keys
    ]


def _select_measures(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    bill_count = or_zero("bills")
    exception_count = or_zero("exceptions")
    overbilled = cast_money(or_zero("over"))
    underbilled = cast_money(or_zero("under"))
    return aggregates.select(
        *keys,
        bill_count.alias("bill_count"),
        F.col("kwh").cast(QUANTITY_TOTAL_TYPE).alias("total_consumption_kwh"),
        cents("expected").alias("expected_revenue"),
        cents("billed").alias("system_billed_revenue"),
        cents(overbilled - underbilled).alias("net_billing_variance"),
        cents(overbilled + underbilled).alias("total_absolute_variance"),
        exception_count.alias("exception_count"),
        cents(overbilled).alias("overbilled_amount"),
        cents(underbilled).alias("underbilled_amount"),
        (bill_count - exception_count).alias("passed_bill_count"),
        percent(bill_count - exception_count, bill_count).alias(
            "billing_accuracy_rate_pct"
        ),
        percent(exception_count, bill_count).alias("exception_rate_pct"),
    )

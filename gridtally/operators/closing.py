"""Point-in-time billing figures as of each month-end close.

A bill changes only in months when its usage or statement arrives. These deltas are computed once, and each close
is the cumulative sum of the deltas up to it, so bills are not reprocessed for every close.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.logic import any_of, is_distinct_from
from gridtally.functions.money import cast_money, total
from gridtally.operators.joins import reduce_by_key
from gridtally.operators.rating import attach_rates, add_bill_totals, enrich_usage
from gridtally.operators.reconciliation import is_within_tolerance
from gridtally.operators.records import union_by_name
from gridtally.rules import DEFAULT_RULES, Rules

COUNT_COLUMNS = ("bill_count", "exception_count")
REVENUE_COLUMNS = ("expected_revenue", "system_billed_revenue", "unbilled_revenue")
MOVEMENT_COLUMNS = {
    "expected_movement": "expected_revenue",
    "billed_movement": "system_billed_revenue",
}


def build_bill_histories(
    usage: DataFrame, statements: DataFrame, connections: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per bill for each ``close_month`` in which its usage or statement arrived.

    ``before`` and ``after`` hold the ``billing_month``, the ``expected`` and ``billed`` amounts and the
    ``is_stated`` flag. ``before`` is null on a bill's first row, and ``is_latest`` marks its last row.
    """
    rated = add_bill_totals(
        attach_rates(enrich_usage(usage, connections, ["price_category_code"]), prices)
    )

    def build_events(
        df: DataFrame, struct_name: str, timestamp_column: str, amount_column: str
    ) -> DataFrame:
        close_month = F.date_format(
            F.col(timestamp_column).cast("date"), "yyyy-MM"
        ).alias("close_month")
        event = F.struct(
            timestamp_column, "billing_month", F.col(amount_column).alias("amount")
        )
        return df.select("consumption_id", close_month, event.alias(struct_name))

    reading_events = build_events(
        rated, "reading", "received_at", "expected_delivery_charge_unrounded"
    )
    statement_events = build_events(
        statements, "statement", "issued_at", "system_billed_amount_unrounded"
    )
    return reduce_by_key(
        union_by_name(reading_events, statement_events),
        ["consumption_id"],
        _build_monthly_histories,
    )


def changed_bills(histories: DataFrame) -> DataFrame:
    """Return before and after values per close for bills that are new or whose amounts or billing month changed."""
    tracked_fields = ("billing_month", "expected", "billed")
    before_after_exprs = [
        F.col(f"{state}.{name}").alias(f"{name}_{state}")
        for name in tracked_fields
        for state in ("before", "after")
    ]
    changed = histories.filter(
        any_of(
            is_distinct_from(f"before.{name}", f"after.{name}")
            for name in tracked_fields
        )
    )
    return changed.select("consumption_id", *before_after_exprs, "close_month")


def compute_closing_figures(
    histories: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute counts, revenues and movements per close for billing months with bills at that or the previous close."""
    keys = ("close_month", "billing_month")
    sign = F.col("sign")
    unpivoted = histories.selectExpr(
        "close_month", "stack(2, 1, after, -1, before) AS (sign, bill)"
    )
    signed_entries = unpivoted.filter(F.isnotnull("bill")).select(
        "close_month", "sign", "bill.*"
    )
    deltas = signed_entries.groupBy(*keys).agg(
        total(sign).alias("bill_count"),
        total(
            sign, ~is_within_tolerance(F.col("billed") - F.col("expected"), rules)
        ).alias("exception_count"),
        cast_money(total(cast_money(sign * F.col("expected")))).alias(
            "expected_revenue"
        ),
        cast_money(total(cast_money(sign * F.col("billed")))).alias(
            "system_billed_revenue"
        ),
        cast_money(
            total(cast_money(sign * F.col("expected")), ~F.col("is_stated"))
        ).alias("unbilled_revenue"),
    )
    close_months = histories.agg(F.collect_set("close_month")).scalar()
    is_current_close = F.col("close_month") == F.col("arrived")
    carried_forward = (
        deltas.withColumns({"arrived": F.col("close_month"), "closes": close_months})
        .withColumn("close_month", F.explode("closes"))
        .filter("close_month >= arrived")
    )
    closing_figures = carried_forward.groupBy(*keys).agg(
        *[F.sum(count).alias(count) for count in COUNT_COLUMNS],
        *[cast_money(F.sum(revenue)).alias(revenue) for revenue in REVENUE_COLUMNS],
        *[
            cast_money(total(revenue, is_current_close)).alias(movement)
            for movement, revenue in MOVEMENT_COLUMNS.items()
        ],
        total("bill_count", ~is_current_close).alias("_bills_before"),
    )
    return closing_figures.filter(
        F.col("bill_count") + F.col("_bills_before") > 0
    ).drop("_bills_before")


def _build_monthly_histories(arrivals: DataFrame) -> DataFrame:
    """Build before and after states, collapsing versions and duplicates to one row per bill and month before windowing."""
    bill_window = Window.partitionBy("consumption_id").orderBy("close_month")
    event_columns = ("reading", "statement")
    state = F.struct(
        F.coalesce("reading.billing_month", "statement.billing_month").alias(
            "billing_month"
        ),
        F.col("reading.amount").alias("expected"),
        F.col("statement.amount").alias("billed"),
        F.isnotnull("statement").alias("is_stated"),
    )
    return (
        arrivals.groupBy("consumption_id", "close_month")
        .agg(*[F.max(column).alias(column) for column in event_columns])
        .withColumns(
            {
                column: F.last(column, ignorenulls=True).over(bill_window)
                for column in event_columns
            }
        )
        .select("consumption_id", "close_month", state.alias("after"))
        .withColumn("before", F.lag("after").over(bill_window))
        .withColumn("is_latest", F.isnull(F.lead("close_month").over(bill_window)))
    )

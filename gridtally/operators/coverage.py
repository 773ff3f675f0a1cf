"""Billing coverage checks: days billed while a connection was inactive, and billing period gaps and overlaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.charges import is_fixed_charge
from gridtally.functions.money import QUANTITY_TOTAL_TYPE, total
from gridtally.functions.months import inclusive_days
from gridtally.functions.readings import PERIOD_COLUMNS
from gridtally.operators.rating import enrich_usage
from gridtally.operators.records import current_usage, once, union_by_name
from gridtally.rules import DEFAULT_RULES, Rules

_CONNECTION_DATES = ("connection_start_date", "connection_end_date")


def check_active_days(
    usage: DataFrame, connections: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return bills whose fixed-charge days differ from the connection's active days in the billing period."""
    active_days = inclusive_days(
        F.greatest("billing_period_start", "connection_start_date"),
        F.least("billing_period_end", "connection_end_date"),
    )
    active = (
        current_usage(enrich_usage(usage, connections, _CONNECTION_DATES))
        .filter("known_connection")
        .dropna(subset=PERIOD_COLUMNS)
        .select(
            "consumption_id",
            "icp_id",
            F.greatest(active_days, F.lit(0)).alias("active_days"),
        )
    )
    billed = (
        once(
            lines.filter(is_fixed_charge()),
            "system_line_id",
            "consumption_id",
            "system_quantity",
        )
        .groupBy("consumption_id")
        .agg(total("system_quantity").cast(QUANTITY_TOTAL_TYPE).alias("billed_days"))
    )
    excess_days = (F.col("billed_days") - F.col("active_days")).cast(
        QUANTITY_TOTAL_TYPE
    )
    return (
        active.join(billed, "consumption_id")
        .withColumn("excess_days", excess_days)
        .filter("excess_days != 0")
    )


def find_billing_period_gaps(
    usage: DataFrame, connections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return date ranges in the control period where an active connection has no current usage period.

    The time before a connection opens and after it closes is added as two sentinel periods, so every gap
    lies between two periods. Periods with the same start date are merged first, which limits each connection to
    one row per day of the control period, regardless of its bill count.
    """
    control_start, control_end = rules.span
    day_before = control_start - timedelta(days=1)
    day_after = control_end + timedelta(days=1)
    inactive_periods = F.array(
        F.struct(
            F.lit(day_before).alias("since"), F.date_sub("since", 1).alias("through")
        ),
        F.struct(
            F.date_add("through", 1).alias("since"), F.lit(day_after).alias("through")
        ),
    )
    sentinels = _clip_to_control_period(connections, *_CONNECTION_DATES, rules).select(
        "icp_id", F.inline(inactive_periods)
    )

    preceding_window = (
        Window.partitionBy("icp_id")
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name(_get_usage_periods(usage, rules), sentinels)
        .groupBy("icp_id", "since")
        .agg(F.max("through").alias("through"))
        .withColumns(
            {
                "is_registered": F.min("since").over(preceding_window) == day_before,
                "gap_start": F.date_add(F.max("through").over(preceding_window), 1),
                "gap_end": F.date_sub("since", 1),
            }
        )
        .filter("is_registered AND gap_start <= gap_end")
        .select(
            "icp_id",
            "gap_start",
            "gap_end",
            inclusive_days("gap_start", "gap_end").alias("gap_days"),
        )
    )


def find_billing_period_overlaps(
    usage: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each connection's overlapping date ranges in the control period, split where ``period_count`` changes.

    A sweep line avoids a self-join: each period emits +1 on its first day and -1 the day after its last, and the
    deltas are summed per day before the window. For a bulk supply, ``period_count`` is its number of sub-meters.
    """
    deltas = F.stack(
        F.lit(2), "since", F.lit(1), F.date_add("through", 1), F.lit(-1)
    ).alias("overlap_start", "step")
    date_window = Window.partitionBy("icp_id").orderBy("overlap_start")
    overlap_end = F.date_sub(F.lead("overlap_start").over(date_window), 1)
    return (
        _get_usage_periods(usage, rules)
        .select("icp_id", deltas)
        .groupBy("icp_id", "overlap_start")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("overlap_end", overlap_end)
        .withColumn("overlap_days", inclusive_days("overlap_start", "overlap_end"))
        .withColumn("period_count", F.sum("step").over(date_window))
        .filter("period_count > 1")
        .drop("step")
    )


def _get_usage_periods(usage: DataFrame, rules: Rules) -> DataFrame:
    return _clip_to_control_period(
        current_usage(usage).dropna(subset=PERIOD_COLUMNS), *PERIOD_COLUMNS, rules
    )


def _clip_to_control_period(
    df: DataFrame, start_column: str, end_column: str, rules: Rules
) -> DataFrame:
    """Clip each date range to the control period, as ``since`` and ``through``. Null bounds are open-ended."""
    control_start, control_end = rules.span
    bounds = F.greatest(start_column, F.lit(control_start)).alias("since"), F.least(
        end_column, F.lit(control_end)
    ).alias("through")
    return df.select("icp_id", *bounds).filter("since <= through")

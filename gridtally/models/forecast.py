"""Forecast each connection's usage in the last month of the control period from the preceding months.

Usage is modelled as a connection's level times a seasonal index, which is regional because colder regions have
higher peaks. Both are medians, so they are robust to zero and tenfold readings, and a bulk supply has no extra weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.money import QUANTITY_TOTAL_TYPE
from gridtally.functions.months import first_day, inclusive_days, shift_month
from gridtally.operators.joins import broadcast_if_small
from gridtally.operators.records import current_usage, once
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import checkpoint, materialize

# Weight of the overall index when smoothing a regional index, expressed as a number of connections.
_PRIOR_CONNECTIONS = 10


def forecast_consumption(
    usage: DataFrame, connections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``last_kwh`` and ``forecast_kwh`` for each connection with usage in the month before the forecast month.

    The forecast uses the seasonal index of the same month a year earlier, falling back to the previous month's.
    It is prorated for connections that close during the forecast month.
    """
    previous_month = shift_month(rules.last_month, -1)
    prior_year_month = shift_month(rules.last_month, -12)
    register = once(connections, "icp_id", "region", "connection_end_date")
    histories = checkpoint(
        _build_usage_histories(usage, rules.months[:-1]).join(
            register, "icp_id", "left"
        )
    )
    regional_indices = materialize(_compute_seasonal_indices(histories, "region"))
    enriched = histories.join(broadcast_if_small(regional_indices), "region", "left")

    level = _array_median(
        F.map_values(
            F.transform_values(
                "history", lambda month, kwh: kwh / _smoothed_seasonal_index(month)
            )
        )
    )
    reference_month = F.when(
        F.map_contains_key("overall", prior_year_month), prior_year_month
    ).otherwise(previous_month)
    forecast = F.greatest(
        level
        * _smoothed_seasonal_index(reference_month)
        * _active_month_fraction(rules),
        F.lit(0.0),
    )
    return (
        enriched.withColumns(
            {
                "overall": _compute_seasonal_indices(histories).scalar(),
                "last_kwh": F.col("history")[previous_month],
            }
        )
        .filter(F.isnotnull("last_kwh"))
        .select("icp_id", "last_kwh", forecast.alias("forecast_kwh"))
    )


def _build_usage_histories(usage: DataFrame, months: list[str]) -> DataFrame:
    """Build a month-to-kWh map for each connection, with at most one entry per month."""
    return (
        current_usage(usage)
        .filter(F.col("billing_month").isin(months) & F.isnotnull("total_kwh"))
        .groupBy("icp_id", "billing_month")
        .agg(F.sum("total_kwh").cast(QUANTITY_TOTAL_TYPE).alias("kwh"))
        .groupBy("icp_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("billing_month", "kwh"))).alias(
                "history"
            )
        )
    )


def _compute_seasonal_indices(histories: DataFrame, *group_keys: str) -> DataFrame:
    """Map each month to its connection count and the median ratio of a connection's usage to its monthly median."""
    index_stats = F.struct(
        F.percentile_approx(F.col("kwh") / F.col("typical"), 0.5).alias("index"),
        F.count("*").alias("n"),
    )
    return (
        histories.withColumn("typical", _array_median(F.map_values("history")))
        .select(*group_keys, "typical", F.explode("history").alias("month", "kwh"))
        .filter("typical > 0 AND kwh > 0")
        .groupBy(*group_keys, "month")
        .agg(index_stats.alias("season"))
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "season"))).alias(
                "seasons"
            )
        )
    )


def _smoothed_seasonal_index(month: Column) -> Column:
    """Return a month's regional index, shrunk towards the overall index when it is based on few connections."""
    regional = F.col("seasons")[month]
    overall = F.coalesce(F.col("overall")[month]["index"], F.lit(1.0))
    smoothed = (regional["index"] * regional["n"] + overall * _PRIOR_CONNECTIONS) / (
        regional["n"] + _PRIOR_CONNECTIONS
    )
    return F.coalesce(smoothed, overall)


def _active_month_fraction(rules: Rules) -> Column:
    """Return the active fraction of the forecast month for a connection that closes during it, otherwise 1."""
    start = first_day(rules.last_month)
    end = rules.span[1]
    active_days = inclusive_days(F.lit(start), "connection_end_date")
    return F.when(active_days.between(1, end.day), active_days / end.day).otherwise(1.0)


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(values.cast("array<double>"))
    count = F.size(values)
    return (
        sorted_values[F.shiftright(count - 1, 1)]
        + sorted_values[F.shiftright(count, 1)]
    ) / 2

"""Price schedules: validate manually entered schedules, compare two years, and resolve the effective price year.

Operators with a ``by`` argument treat each group as a separate schedule, so any number of drafts can be
validated in one pass. Without it, the input is treated as a single schedule.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.components import BANDS, COMPONENT_NAMES, FIXED
from gridtally.functions.charges import is_fixed_charge, is_known_component
from gridtally.functions.logic import (
    any_of,
    first_matching_label,
    is_true,
    lookup_value,
    pass_or_fail,
    null_as_true,
)
from gridtally.functions.money import (
    DECIMAL_5DP_TYPE,
    RATE_TYPE,
    DECIMAL_2DP_TYPE,
    sum_columns,
    exceeds_tolerance,
    percent,
)
from gridtally.functions.months import is_effective_on
from gridtally.operators.joins import (
    BOTH,
    LEFT_ONLY,
    RIGHT_ONLY,
    full_outer_join_with_status,
)
from gridtally.operators.records import union_by_name
from gridtally.rules import DEFAULT_RULES, Rules

RATE_PARTS = (
    "distribution_price",
    "pass_through_recoverable_price",
    "transmission_price",
)
RATE_KEY = ("price_year", "price_category_code", "component_name")
ITEM_KEY = (
    "connection_group",
    "control_type",
    "price_category_code",
    "component_name",
    "component_code",
    "unit",
)


def union_schedules(*schedules: DataFrame) -> DataFrame:
    """Union schedules by column name, keeping duplicates. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, schedules)


def check_rate_buildup(prices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return rows whose three rate parts do not sum to the delivery price, with ``parts_sum`` and ``difference``."""
    diagnostics = {
        "parts_sum": _parts_sum(),
        "difference": _parts_sum() - F.col("delivery_price"),
    }
    decimal_columns = {
        name: value.cast(DECIMAL_5DP_TYPE) for name, value in diagnostics.items()
    }
    return prices.filter(has_wrong_buildup(rules)).withColumns(decimal_columns)


def check_schedule_units(prices: DataFrame) -> DataFrame:
    """Return rows with the wrong unit for their component, adding the ``expected_unit``."""
    return prices.filter(has_wrong_unit()).withColumn("expected_unit", _expected_unit())


def check_schedule_windows(
    prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rows whose effective dates do not match their price year.

    ``finding`` is ``start``, ``end``, ``both`` or ``unknown_year``.
    """
    return prices.withColumn("finding", _classify_window_mismatch(rules)).filter(
        F.isnotnull("finding")
    )


def check_schedule_completeness(
    prices: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return each schedule's ``missing`` and ``unexpected`` combinations of year, category and component."""
    required_keys = (
        prices.groupBy(*by)
        .count()
        .select(*by, F.explode(F.lit(list(rules.price_windows))).alias("price_year"))
        .withColumn("price_category_code", F.explode(F.lit(list(rules.categories))))
        .withColumn("component_name", F.explode(F.lit(list(COMPONENT_NAMES))))
    )
    all_keys = union_by_name(
        required_keys.withColumn("finding", F.lit("missing")),
        prices.select(*by, *RATE_KEY, F.lit("unexpected").alias("finding")),
    )
    return (
        all_keys.groupBy(*by, *RATE_KEY)
        .agg(F.min("finding").alias("finding"), F.max("finding").alias("_other"))
        .filter("finding = _other")
        .drop("_other")
    )


def validate_schedule(
    prices: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Run six checks per schedule and return their failure counts; ``accepted`` is true when all six pass."""
    failure_aggs = _build_schedule_failure_aggs(rules)
    return _unpivot_check_results(
        _evaluate_schedules(prices, failure_aggs, by),
        [*by, "accepted"],
        list(failure_aggs),
    )


def filter_accepted_schedules(
    prices: DataFrame, rules: Rules, by: Sequence[str]
) -> DataFrame:
    """Return the rows of the schedules that pass :func:`validate_schedule`."""
    accepted = _evaluate_schedules(
        prices, _build_schedule_failure_aggs(rules), by
    ).filter("accepted")
    return prices.join(accepted.select(*by), list(by), "left_semi")


def diff_schedules(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return each item's old and new rate, status (``Existing``, ``Discontinued`` or ``New``) and price change.

    If the old rate is zero, the percentage change is 0 when the new rate is also zero, and null otherwise.
    """
    old_rate = F.col("delivery_price_old")
    new_rate = F.col("delivery_price_new")
    joined = full_outer_join_with_status(
        old_prices.select(
            *ITEM_KEY, F.col("delivery_price").alias("delivery_price_old")
        ),
        new_prices.select(
            *ITEM_KEY, F.col("delivery_price").alias("delivery_price_new")
        ),
        ITEM_KEY,
    )
    status = lookup_value(
        "match_status", {BOTH: "Existing", LEFT_ONLY: "Discontinued", RIGHT_ONLY: "New"}
    )
    change = new_rate - old_rate
    return joined.select(
        *ITEM_KEY,
        old_rate,
        new_rate,
        status.alias("component_status"),
        change.cast(RATE_TYPE).alias("price_change"),
        F.when(change == 0, 0)
        .otherwise(percent(change, old_rate))
        .cast(DECIMAL_2DP_TYPE)
        .alias("price_change_pct"),
    )


def resolve_version_at_date(
    df: DataFrame, date_col: str, prices: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the effective price year and ``row_count`` per schedule and distinct non-null ``date_col`` value.

    ``match_count`` is the number of effective years, and ``price_year`` is null unless there is exactly one. ``df``
    is first aggregated to an array of distinct dates, whose size is bounded by the date range, not the row count.
    """
    date_counts = (
        df.filter(F.isnotnull(date_col))
        .groupBy(date_col)
        .agg(F.count("*").alias("row_count"))
    )
    return _match_versions_to_dates(
        prices,
        date_counts.agg(F.collect_list(F.struct(date_col, "row_count"))).scalar(),
        date_col,
        by,
    )


def check_version_boundaries(
    prices: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Check that each schedule resolves to the expected price year on the dates around the price change."""
    cases = [
        F.struct(
            F.lit(test_date).alias("test_date"),
            F.lit(year).alias("expected_price_year"),
        )
        for test_date, year in rules.boundary_cases.items()
    ]
    return _match_versions_to_dates(prices, F.array(*cases), "test_date", by).select(
        *by,
        "test_date",
        "expected_price_year",
        F.col("price_year").alias("actual_price_year"),
        pass_or_fail(F.col("price_year") == F.col("expected_price_year")).alias(
            "test_status"
        ),
    )


def validate_schedule_diff(
    prices: DataFrame,
    approved_prices: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run six checks per schedule to verify that only the rates change in the new price year.

    The anchor code's new rate must also match ``approved_prices``, which detects a schedule from the wrong source.
    """
    is_old, is_new = (
        F.col("price_year") == year
        for year in (rules.old_price_year, rules.new_price_year)
    )
    is_anchor = is_new & (F.col("component_code") == rules.anchor_code)
    is_priced = F.isnotnull("delivery_price")
    item_stats = (
        prices.filter(is_old | is_new)
        .groupBy(*by, *ITEM_KEY)
        .agg(
            F.count_if(is_old).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
            (F.bool_or(is_old & is_priced) & F.bool_or(is_new & is_priced)).alias(
                "priced"
            ),
            F.count_if(is_anchor).alias("anchor_rows"),
            F.max(F.when(is_anchor, F.col("delivery_price"))).alias("anchor_rate"),
        )
        .withColumn(
            "approved_rate",
            approved_prices.filter(is_anchor).agg(F.max("delivery_price")).scalar(),
        )
    )
    anchor_matches = ~exceeds_tolerance(
        F.max(F.col("anchor_rate") - F.col("approved_rate")), rules.anchor_tolerance
    )
    failure_aggs = {
        "row_count": F.abs(
            F.count("priced") - len(rules.categories) * len(COMPONENT_NAMES)
        ),
        "one_to_one": F.count_if(F.greatest("old_rows", "new_rows") > 1),
        "same_components": F.count_if(F.least("old_rows", "new_rows") == 0),
        "prices_present": F.count_if(~F.col("priced")),
        "boundaries": F.count_if(F.col("test_status") == "FAIL"),
        "anchor": F.when((F.sum("anchor_rows") == 1) & anchor_matches, 0).otherwise(1),
    }
    check_inputs = union_by_name(
        item_stats, check_version_boundaries(prices, rules, by)
    )
    return _unpivot_check_results(
        _evaluate_schedules(check_inputs, failure_aggs, by), by, list(failure_aggs)
    )


def has_wrong_buildup(rules: Rules) -> Column:
    """Return whether the summed rate parts differ from the total beyond the rounding tolerance, or a value is null."""
    return null_as_true(
        exceeds_tolerance(
            _parts_sum() - F.col("delivery_price"), rules.buildup_tolerance
        )
    )


def has_wrong_unit() -> Column:
    """Return whether the unit differs from the expected one: per day for the fixed charge, per kWh otherwise."""
    return ~F.col("unit").eqNullSafe(_expected_unit())


def _parts_sum() -> Column:
    return sum_columns(F.col(part) for part in RATE_PARTS)


def _expected_unit() -> Column:
    return F.when(is_fixed_charge(), FIXED.price_unit).otherwise(BANDS[0].price_unit)


def _classify_window_mismatch(rules: Rules) -> Column:
    year = F.col("price_year")
    windows = rules.price_windows
    wrong_start = any_of(
        (year == y) & ~F.col("effective_from").eqNullSafe(s)
        for y, (s, _) in windows.items()
    )
    wrong_end = any_of(
        (year == y) & ~F.col("effective_to").eqNullSafe(e)
        for y, (_, e) in windows.items()
    )
    return first_matching_label(
        {
            "unknown_year": ~is_true(year.isin(*windows)),
            "both": wrong_start & wrong_end,
            "start": wrong_start,
            "end": wrong_end,
        }
    )


def _build_schedule_failure_aggs(rules: Rules) -> dict[str, Column]:
    """Build a failure count aggregate for each schedule check, so that all six checks share a scan."""
    required_count = len(
        list(product(rules.price_windows, rules.categories, COMPONENT_NAMES))
    )
    is_required = is_true(
        F.col("price_year").isin(*rules.price_windows)
        & F.col("price_category_code").isin(*rules.categories)
        & is_known_component()
    )
    rate_key = F.struct(*RATE_KEY)
    key_count = F.count_distinct(rate_key)
    matched_count = F.count_distinct(F.when(is_required, rate_key))
    return {
        "row_count": F.abs(F.count("*") - required_count),
        "unique_codes": F.count("*")
        - F.count_distinct(F.struct("price_year", "component_code")),
        "completeness": (required_count - matched_count) + (key_count - matched_count),
        "rate_buildup": F.count_if(has_wrong_buildup(rules)),
        "units": F.count_if(has_wrong_unit()),
        "effective_dates": F.count(_classify_window_mismatch(rules)),
    }


def _evaluate_schedules(
    df: DataFrame, failure_aggs: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(*by).agg(
        *[count.cast("long").alias(name) for name, count in failure_aggs.items()]
    )
    return counts.withColumn("accepted", F.greatest(*failure_aggs) == 0)


def _unpivot_check_results(
    results: DataFrame, id_columns: Sequence[str], check_names: list[str]
) -> DataFrame:
    unpivoted = results.unpivot(
        list(id_columns), check_names, "check_name", "failure_count"
    )
    return unpivoted.withColumn(
        "test_status", pass_or_fail(F.col("failure_count") == 0)
    )


def _match_versions_to_dates(
    prices: DataFrame, dates: Column, date_field: str, by: Sequence[str]
) -> DataFrame:
    """Match ``dates``, an array of structs containing ``date_field``, to each schedule's distinct date ranges."""
    range_columns = ["price_year", "effective_from", "effective_to"]
    ranges = prices.select(*by, *range_columns).distinct()
    exploded = ranges.withColumn("_days", dates).select(
        *ranges.columns, F.inline("_days")
    )
    effective_year = F.when(is_effective_on(F.col(date_field)), F.col("price_year"))
    return exploded.groupBy(
        *[column for column in exploded.columns if column not in range_columns]
    ).agg(
        F.count_distinct(effective_year).alias("match_count"),
        F.when(F.count_distinct(effective_year) == 1, F.max(effective_year)).alias(
            "price_year"
        ),
    )

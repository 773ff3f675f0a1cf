"""What-if pricing: reprice the same quantities under other price years, price categories or draft rates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.components import COMPONENTS
from gridtally.functions.charges import bill_charge, get_component_rate
from gridtally.functions.logic import is_true, lookup_value
from gridtally.functions.money import (
    DECIMAL_5DP_TYPE,
    cents,
    divide,
    round_to_5dp,
    cast_money,
    percent,
    total,
)
from gridtally.functions.months import inclusive_days, shift_month
from gridtally.operators.joins import broadcast_if_small
from gridtally.operators.ordering import add_running_totals
from gridtally.operators.rating import CONNECTION_ATTRIBUTES, attach_rates, rate_cards
from gridtally.operators.reporting import with_total_row
from gridtally.rules import DEFAULT_RULES, Rules


def reprice_at_version(
    lines: DataFrame, prices: DataFrame, year: int, condition: Column | None = None
) -> DataFrame:
    """Reprice the charge lines matching ``condition`` (default: all) at one year's rates, ignoring effective dates."""
    year_rates = prices.filter(F.col("price_year") == year).select(
        "price_category_code",
        "component_name",
        F.struct("price_year", "component_code", "delivery_price").alias(
            "_alternative"
        ),
    )
    flagged = lines.withColumn(
        "repriced", F.lit(True) if condition is None else is_true(condition)
    )
    joined = flagged.join(
        broadcast_if_small(year_rates),
        ["price_category_code", "component_name"],
        "left",
    )

    def get_scenario_value(column: str) -> Column:
        return F.when(F.col("repriced"), F.col(f"_alternative.{column}")).otherwise(
            F.col(column)
        )

    scenario_rates = {
        "scenario_price_year": get_scenario_value("price_year"),
        "scenario_component_code": get_scenario_value("component_code"),
        "scenario_price": get_scenario_value("delivery_price"),
    }
    return _with_scenario_charge(
        joined.withColumns(scenario_rates).drop("_alternative")
    )


def reprice_with_category(
    lines: DataFrame,
    prices: DataFrame,
    category_mapping: Mapping[str, str],
    condition: Column | None = None,
) -> DataFrame:
    """Reprice the charge lines matching ``condition`` under their mapped category, in the same price year."""
    target_category = lookup_value("price_category_code", category_mapping)
    if condition is not None:
        target_category = F.when(condition, target_category)
    remapped = lines.withColumns(
        {
            "repriced": target_category.isNotNull(),
            "scenario_category": F.coalesce(target_category, "price_category_code"),
        }
    )
    rates = prices.select(
        "price_year",
        "component_name",
        F.col("price_category_code").alias("scenario_category"),
        F.col("component_code").alias("scenario_component_code"),
        F.col("delivery_price").alias("scenario_price"),
    )
    join_keys = ["price_year", "component_name", "scenario_category"]
    return _with_scenario_charge(
        remapped.join(broadcast_if_small(rates), join_keys, "left")
    )


def find_cheaper_plans(
    rated: DataFrame, prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find connections that would have paid materially less in another category over the last 12 in-scope months."""
    category = F.col("price_category_code")
    charge = F.col("expected_delivery_charge_unrounded")
    recent_bills = rated.filter(F.col("billing_month").isin(rules.months[-12:]))
    remapped = recent_bills.withColumns(
        {
            "_own": category,
            "price_category_code": lookup_value(category, rules.category_moves),
        }
    )
    repriced = (
        attach_rates(remapped, prices)
        .withColumn("_saving", cast_money(charge - bill_charge()))
        .dropna(subset="_saving")
    )
    category_columns = F.col("_own").alias("price_category_code"), category.alias(
        "cheaper_category"
    )
    return (
        repriced.groupBy("icp_id", "retailer_id", *category_columns)
        .agg(
            F.count("*").alias("bill_count"),
            F.sum(charge).alias("current_charge"),
            F.sum("_saving").alias("saving"),
        )
        .filter(F.col("saving") > F.lit(rules.materiality))
        .withColumns({column: cents(column) for column in ("current_charge", "saving")})
    )


def price_impact(
    bills: DataFrame, prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the charges at the old and new rates for each bill after the price change.

    A total is null unless all six rates exist, so that a missing rate never looks like a saving.
    """
    years = {"old_rates": rules.old_price_year, "new_rates": rules.new_price_year}
    rate_aggs = [
        F.max(F.when(F.col("price_year") == year, F.col("rates"))).alias(name)
        for name, year in years.items()
    ]
    complete_cards = rate_cards(prices).filter(
        F.col("component_count") == len(COMPONENTS)
    )
    return (
        bills.filter(is_after_price_change(rules))
        .join(
            broadcast_if_small(
                complete_cards.groupBy("price_category_code").agg(*rate_aggs)
            ),
            "price_category_code",
            "left",
        )
        .withColumns(
            {"_old": bill_charge("old_rates"), "_new": bill_charge("new_rates")}
        )
        .withColumn("_impact", cast_money(F.col("_new") - F.col("_old")))
        .select(
            "consumption_id",
            "icp_id",
            *CONNECTION_ATTRIBUTES,
            "billing_month",
            round_to_5dp("_old").alias("charge_at_old_rates"),
            round_to_5dp("_new").alias("charge_at_new_rates"),
            round_to_5dp("_impact").alias("price_change_impact"),
            percent(F.col("_impact"), F.col("_old")).alias("price_change_impact_pct"),
        )
    )


def summarise_price_impact(impact: DataFrame) -> DataFrame:
    """Aggregate the price impact by month and overall, rounding each total only once."""
    monthly_totals = impact.groupBy("billing_month").agg(
        F.count("*").alias("bill_count"),
        F.count("price_change_impact").alias("priced_bill_count"),
        F.sum("price_change_impact").alias("total_impact"),
    )
    summary = with_total_row(monthly_totals, ["billing_month"]).fillna(
        0, ["bill_count", "priced_bill_count"]
    )
    return summary.withColumn("total_impact", cents("total_impact"))


def find_boundary_periods(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Return usage rows whose billing period overlaps multiple price years, with the overlaps as ``segments``."""
    start = F.col("billing_period_start")
    end = F.col("billing_period_end")
    price_years = prices.agg(
        F.collect_set(F.struct("price_year", "effective_from", "effective_to"))
    ).scalar()

    def get_overlap(year: Column) -> Column:
        return F.struct(
            year.price_year.alias("price_year"),
            F.greatest(start, year.effective_from).alias("segment_start"),
            F.least(end, year.effective_to).alias("segment_end"),
        )

    segments = F.filter(
        F.transform("_years", get_overlap),
        lambda seg: seg.segment_start <= seg.segment_end,
    )
    segmented = (
        usage.filter(start <= end)
        .withColumn("_years", price_years)
        .withColumn("segments", segments)
    )
    return segmented.filter(F.size("segments") > 1).drop("_years")


def prorate_boundary_periods(bills: DataFrame, prices: DataFrame) -> DataFrame:
    """Prorate each segment from :func:`find_boundary_periods` at its price year's rates for the bill's category.

    Quantities are spread evenly over the period's days. Days outside every price year are not charged.
    """
    day_counts = {
        "segment_days": inclusive_days("segment_start", "segment_end"),
        "period_days": inclusive_days("billing_period_start", "billing_period_end"),
    }
    segments = bills.select("*", F.inline("segments")).withColumns(day_counts)
    join_keys = ["price_category_code", "price_year"]
    priced = segments.join(
        broadcast_if_small(rate_cards(prices).select(*join_keys, "rates")),
        join_keys,
        "left",
    )
    return priced.withColumn(
        "_charge_days", bill_charge() * F.col("segment_days")
    ).select(
        "consumption_id",
        "price_year",
        "segment_start",
        "segment_end",
        "segment_days",
        "period_days",
        divide(F.col("_charge_days"), F.col("period_days"), 5)
        .cast(DECIMAL_5DP_TYPE)
        .alias("prorated_charge"),
    )


def compute_draft_revenue_impact(
    rated: DataFrame, drafts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the new price year's revenue at draft and approved rates, per valid draft and retailer.

    The join to the draft rate cards and the partial aggregation share a stage, so extra drafts shuffle no bill rows.
    """
    in_new_year = F.col("price_year") == rules.new_price_year
    approved_charge = F.col("expected_delivery_charge_unrounded")
    draft_cards = rate_cards(drafts.filter(in_new_year), "draft_id").select(
        "draft_id", "price_category_code", F.col("rates").alias("draft_rates")
    )
    return (
        rated.filter(in_new_year & approved_charge.isNotNull())
        .join(broadcast_if_small(draft_cards), "price_category_code")
        .withColumn("_change", cast_money(bill_charge("draft_rates") - approved_charge))
        .groupBy("draft_id", "retailer_id")
        .agg(
            F.count("*").alias("bill_count"),
            cents(F.sum(approved_charge)).alias("approved_revenue"),
            cents(F.sum(approved_charge) + F.sum("_change")).alias("draft_revenue"),
            cents(F.sum("_change")).alias("revenue_change"),
            F.count_if(F.col("_change") > F.lit(rules.materiality)).alias(
                "bills_paying_more"
            ),
            cents(F.max("_change")).alias("largest_change"),
        )
    )


def build_revenue_bridge(
    rated: DataFrame, prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a year-over-year revenue bridge per retailer for the months after the price change.

    Connections charged in both periods contribute to the price and volume effects; the rest count as gained or lost.
    """
    charge = F.col("expected_delivery_charge_unrounded")
    is_after_change = is_after_price_change(rules)
    bills = rated.filter(is_in_bridge_period(rules) & charge.isNotNull())
    old_cards = rate_cards(prices.filter(F.col("price_year") == rules.old_price_year))
    old_rates = old_cards.select(
        "price_category_code", F.col("rates").alias("old_rates")
    )
    connection_totals = (
        bills.join(broadcast_if_small(old_rates), "price_category_code", "left")
        .withColumn(
            "rises",
            F.array(
                *[
                    get_component_rate(component)
                    - get_component_rate(component, "old_rates")
                    for component in COMPONENTS
                ]
            ),
        )
        .groupBy("icp_id", "retailer_id")
        .agg(
            cast_money(F.sum(F.when(~is_after_change, charge))).alias("base"),
            cast_money(F.sum(F.when(is_after_change, charge))).alias("later"),
            cast_money(F.sum(F.when(is_after_change, bill_charge("rises")))).alias(
                "rate_rise"
            ),
        )
    )
    in_both_periods = F.isnotnull("base") & F.isnotnull("later")
    price_effect = total("rate_rise", in_both_periods)
    return connection_totals.groupBy("retailer_id").agg(
        cents(total("base")).alias("base_revenue"),
        cents(price_effect).alias("price_effect"),
        cents(total(F.col("later") - F.col("base")) - price_effect).alias(
            "volume_effect"
        ),
        cents(total("later", ~in_both_periods)).alias("gained_effect"),
        cents(-total("base", ~in_both_periods)).alias("lost_effect"),
        cents(total("later")).alias("later_revenue"),
    )


def calibrate_capped_uplift(
    impact: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the smallest uniform uplift per category that recovers the price impact with each bill's increase capped.

    Apply the uplift to bills up to a threshold amount and the cap to larger bills. The resulting revenue is an
    upper bound on the true capped revenue, and is exact at the correct threshold. The uplift is therefore the
    maximum, over all thresholds, of (target - cap * count of larger bills) / (sum of the remaining bills),
    which can be computed from running totals without iterating.
    """
    category = "price_category_code"
    cap = F.lit(rules.uplift_cap)
    totals_by_amount = (
        impact.filter(
            (F.col("charge_at_old_rates") > 0) & F.isnotnull("price_change_impact")
        )
        .groupBy(category, F.col("charge_at_old_rates").alias("size"))
        .agg(
            F.count("*").alias("bills"),
            F.sum("price_change_impact").cast(DECIMAL_5DP_TYPE).alias("impact"),
        )
        .withColumn("revenue", (F.col("size") * F.col("bills")).cast(DECIMAL_5DP_TYPE))
        .withColumn("dollars", F.floor("size"))
    )
    running_totals = add_running_totals(
        totals_by_amount, [category], "dollars", "size", ["bills", "revenue", "impact"]
    )
    remaining_target = F.col("impact_overall") - cap * (
        F.col("bills_overall") - F.col("bills_so_far")
    )
    candidate_uplift = remaining_target.cast("double") / F.col("revenue_so_far").cast(
        "double"
    )
    bill_count = F.sum("bills")
    target = F.sum("impact").cast(DECIMAL_5DP_TYPE)
    return running_totals.groupBy(category).agg(
        bill_count.alias("bill_count"),
        target.alias("target_increase"),
        F.when(target.between(0, cap * bill_count), F.max(candidate_uplift)).alias(
            "uplift"
        ),
    )


def is_after_price_change(rules: Rules) -> Column:
    """Return whether the billing month is in scope and in the new price year."""
    return F.col("billing_month").isin(rules.months_after_change)


def is_in_bridge_period(rules: Rules) -> Column:
    """Return whether the billing month is after the price change or is a matching prior-year month."""
    months = rules.months_after_change
    return F.col("billing_month").isin(
        months + [shift_month(month, -12) for month in months]
    )


def _with_scenario_charge(lines: DataFrame) -> DataFrame:
    charge = cast_money(F.col("quantity") * F.col("scenario_price"))
    return lines.withColumns(
        {"scenario_charge": charge, "rate_missing": F.isnull("scenario_price")}
    )

"""Pricing analysis: the impact of the price change, and what-if revenue under alternative prices or plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import profiles, rating, scenarios, tariffs
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize
from gridtally.sources.tables import Tables

_SCENARIO_OUTCOME_COLUMNS = (
    "scenario_component_code",
    "scenario_price",
    "scenario_charge",
    "rate_missing",
)


def reprice_at_version(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all charge lines, with the months after the price change repriced at the old rates."""
    tables = Tables(spark, data_dir)
    lines = rating.rate_lines(stages.rated_bills(tables))
    is_after_change = scenarios.is_after_price_change(rules)
    repriced = scenarios.reprice_at_version(
        lines, tables.prices, rules.old_price_year, is_after_change
    )
    baseline_columns = (
        "consumption_id",
        "component_name",
        "quantity",
        "expected_charge_unrounded",
    )
    return repriced.select(
        *baseline_columns, "repriced", "scenario_price_year", *_SCENARIO_OUTCOME_COLUMNS
    )


def reprice_with_category(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all charge lines, repriced as if connections switched plans according to ``rules.category_moves``."""
    tables = Tables(spark, data_dir)
    lines = rating.rate_lines(stages.rated_bills(tables))
    repriced = scenarios.reprice_with_category(
        lines, tables.prices, rules.category_moves
    )
    baseline_columns = (
        "consumption_id",
        "component_name",
        "price_category_code",
        "quantity",
        "expected_charge_unrounded",
    )
    return repriced.select(
        *baseline_columns, "repriced", "scenario_category", *_SCENARIO_OUTCOME_COLUMNS
    )


def cheaper_plans(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find revenue at risk: connections that would have paid less over the last year on their alternative plan."""
    tables = Tables(spark, data_dir)
    return scenarios.find_cheaper_plans(
        stages.get_valid_bills(tables, rules), tables.prices, rules
    )


def price_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each bill's price impact by pricing the same quantities at the old and new rates."""
    return stages.get_bill_price_impacts(Tables(spark, data_dir), rules)


def price_impact_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the price impact by month and overall."""
    return scenarios.summarise_price_impact(price_impact(spark, data_dir, rules))


def approx_price_impact_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate quantiles of the per-bill price impact for each category."""
    impact = price_impact(spark, data_dir, rules)
    quantiles = profiles.estimate_quantiles(
        impact, ["price_category_code"], "price_change_impact", [1, 10, 50, 90, 99]
    )
    return quantiles.withColumnsRenamed({"row_count": "bill_count", "value": "impact"})


def calibrate_capped_uplift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the uniform uplift per category that matches revenue at the new rates, with each bill's increase capped."""
    columns = ("price_category_code", "charge_at_old_rates", "price_change_impact")
    return scenarios.calibrate_capped_uplift(
        materialize(price_impact(spark, data_dir, rules).select(*columns)), rules
    )


def prorate_boundary_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the billing periods that span a price change, and charge each part at its price year's rates."""
    tables = Tables(spark, data_dir)
    boundary_periods = scenarios.find_boundary_periods(tables.usage, tables.prices)
    bills = rating.get_billable_usage(
        tables.usage, tables.connections, boundary_periods
    )
    return scenarios.prorate_boundary_periods(bills, tables.prices)


def draft_revenue_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Price actual usage under each valid draft and return the revenue impact per retailer."""
    tables = Tables(spark, data_dir)
    drafts = tariffs.filter_accepted_schedules(tables.drafts, rules, ["draft_id"])
    new_prices = tables.prices.filter(F.col("price_year") == rules.new_price_year)
    is_after_change = (
        F.col("billing_period_start")
        >= new_prices.agg(F.min("effective_from")).scalar()
    )
    return scenarios.compute_draft_revenue_impact(
        stages.rated_bills(tables, is_after_change), drafts, rules
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each retailer's year-over-year change in expected revenue into price, volume, gains and losses."""
    tables = Tables(spark, data_dir)
    return scenarios.build_revenue_bridge(
        stages.rated_bills(tables, scenarios.is_in_bridge_period(rules)),
        tables.prices,
        rules,
    )

"""Price schedules: validate manually entered drafts, analyse the annual change, and load an accepted draft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import tariffs
from gridtally.operators.records import current_usage
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources import schemas
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables
from gridtally.sources.upserts import UpsertTable, last_write_wins

_DRAFT_KEY = ("draft_id",)
_DRAFT_LINE_COLUMNS = ("draft_id", "line_no", "price_year")


def validate_price_schedules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run six checks to accept or reject each draft schedule before it is used for billing.

    Writes the validation report for all drafts and the rows of the accepted drafts.
    """
    drafts = Tables(spark, data_dir).drafts
    report = tariffs.validate_schedule(drafts, rules, _DRAFT_KEY).select(
        "draft_id",
        "check_name",
        "failure_count",
        "test_status",
        F.col("accepted").alias("draft_accepted"),
    )
    stored_report, _ = OutputFolder.of(
        spark, out_dir, "validate_price_schedules"
    ).write_all(
        Output("draft_checks", report, "csv", ["draft_id", "check_name"]),
        Output(
            "accepted_drafts",
            tariffs.filter_accepted_schedules(drafts, rules, _DRAFT_KEY),
        ),
    )
    return stored_report


def analyse_price_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each rate between the old and new price years.

    Writes the comparison, the new and discontinued items, and the boundary date checks.
    """
    prices = Tables(spark, data_dir).prices
    changes = stages.price_changes(prices, rules)
    OutputFolder.of(spark, out_dir, "analyse_price_changes").write_all(
        *stages.build_schedule_outputs(changes, prices, rules)
    )
    return changes


def load_price_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the latest accepted draft into a stored copy of the price schedule, and return that copy.

    The draft is exported as one CSV file per price year and then loaded from those files. If the approved
    rates or the drafts have changed, both are reloaded, in that order.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "load_price_schedule")
    approved_prices = tables.prices.withColumn(
        "loaded_from_draft", F.lit(None).cast("long")
    )
    schedule = UpsertTable(
        folder.location / "price_schedule",
        approved_prices.schema,
        last_write_wins(*tariffs.RATE_KEY),
    )
    input_fingerprint = tables.fingerprint("price_schedule", "price_drafts")
    schedule.upsert_source(approved_prices, "approved", input_fingerprint)

    draft_id = (
        tariffs.filter_accepted_schedules(tables.drafts, rules, _DRAFT_KEY)
        .agg(F.max("draft_id"))
        .first()[0]
    )
    if draft_id is not None:
        # An accepted draft has exactly one row per year, category and component, so each year fits in a single file.
        draft = tables.drafts.filter(F.col("draft_id") == draft_id).select(
            *schemas.PRICE_SCHEDULE.names
        )
        yearly_outputs = [
            Output(
                f"price_schedule_{year}",
                draft.filter(F.col("price_year") == year).repartition(1),
                "csv",
            )
            for year in rules.price_windows
        ]
        exported_prices = tariffs.union_schedules(*folder.write_all(*yearly_outputs))
        schedule.upsert_source(
            exported_prices.withColumn("loaded_from_draft", F.lit(draft_id)),
            "draft",
            input_fingerprint,
        )

    detail_columns = (
        "component_code",
        "effective_from",
        "effective_to",
        "delivery_price",
        "unit",
        "loaded_from_draft",
    )
    return schedule.read().select(*tariffs.RATE_KEY, *detail_columns)


def schedule_completeness(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the missing or unexpected categories and components in each draft."""
    return tariffs.check_schedule_completeness(
        Tables(spark, data_dir).drafts, rules, _DRAFT_KEY
    )


def rate_buildup_check(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the draft rates whose distribution, pass-through and transmission parts do not sum to the delivery price."""
    lines = tariffs.check_rate_buildup(Tables(spark, data_dir).drafts, rules)
    return lines.select(
        *_DRAFT_LINE_COLUMNS,
        "component_code",
        "delivery_price",
        "parts_sum",
        "difference",
    )


def schedule_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft rates whose unit differs from the expected unit for their component."""
    lines = tariffs.check_schedule_units(Tables(spark, data_dir).drafts)
    return lines.select(*_DRAFT_LINE_COLUMNS, "component_name", "unit", "expected_unit")


def schedule_window_check(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the draft rates whose effective dates do not match their price year."""
    lines = tariffs.check_schedule_windows(Tables(spark, data_dir).drafts, rules)
    return lines.select(
        *_DRAFT_LINE_COLUMNS, "effective_from", "effective_to", "finding"
    )


def version_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective price year for each draft and billing period start date."""
    tables = Tables(spark, data_dir)
    start_dates = current_usage(tables.usage).select(
        F.col("billing_period_start").alias("billing_date")
    )
    versions = tariffs.resolve_version_at_date(
        start_dates, "billing_date", tables.drafts, _DRAFT_KEY
    )
    return versions.select(
        *_DRAFT_KEY,
        "billing_date",
        "match_count",
        "price_year",
        F.col("row_count").alias("bill_count"),
    )


def version_boundary_check(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that each draft resolves to the correct price year before and after the price change."""
    return tariffs.check_version_boundaries(
        Tables(spark, data_dir).drafts, rules, _DRAFT_KEY
    )


def validate_schedule_diff(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run six checks to verify that each draft changes only rates, so it can be released as a configuration change."""
    tables = Tables(spark, data_dir)
    return tariffs.validate_schedule_diff(
        tables.drafts, tables.prices, rules, _DRAFT_KEY
    )

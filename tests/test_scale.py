"""Scalability tests for shuffle counts, scan pruning, broadcast thresholds and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from gridtally import DEFAULT_RULES, Tables, catalog
from gridtally.operators import joins, screening
from gridtally.operators.changes import aggregate_usage_receipts
from gridtally.operators.quality import check_unique
from gridtally.operators.records import current_usage, deduplicate_lines_by_bill
from gridtally.operators.revisions import revised_bills
from gridtally.plans import (
    quality,
    rating,
    readings,
    reporting,
    root_causes,
    scenarios,
    stages,
    streams,
)
from gridtally.sources.arrivals import split_into_arrival_batches
from tests.duck import assert_same_rows, run_reference_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# One job per operator that changes join strategy when its tables exceed the broadcast threshold.
SIZE_DEPENDENT_JOBS = (
    "align_billed_lines",
    "check_common_domain",
    "check_references",
    "check_rollup",
    "check_unique",
    "detect_duplicate_lines",
    "detect_superseded_readings",
    "exception_drilldown",
    "implausible_usage",
    "month_end_close",
    "prepare_bill_corrections",
    "rerate_corrected_connections",
    "score_detection",
    "sql_expected_bills",
    "stream_quality_monitor",
    "usage_revision_impact",
)


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def extract_shuffle_keys(plan_text):
    return re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan_text)


def extract_scanned_columns(plan_text, table_name):
    schemas = re.findall(
        rf"{table_name}\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: struct<(.*)>",
        plan_text,
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_rating_shuffles_usage_once_without_shuffling_lines(spark, small_extract, plan):
    plan_text = plan(rating.expected_billing_detail(spark, small_extract))
    assert [
        keys for keys in extract_shuffle_keys(plan_text) if "consumption_id" in keys
    ] == ["consumption_id"]


def test_usage_is_partially_deduplicated_before_shuffle(spark, small_extract, plan):
    assert "row_number(), 1, Partial" in plan(
        current_usage(Tables(spark, small_extract).usage)
    )


def test_reconciliation_reuses_partitioning_of_both_join_sides(
    spark, small_extract, plan
):
    plan_text = plan(reporting.monthly_performance(spark, small_extract))
    assert extract_shuffle_keys(plan_text).count("consumption_id") == 2
    assert extract_scanned_columns(plan_text, "system_billing") == [
        {"consumption_id", "system_billed_amount_unrounded"}
    ]
    assert "system_billing_detail" not in plan_text


def test_root_cause_classification_scans_lines_once_without_sort_aggregate(
    spark, small_extract, plan
):
    plan_text = plan(root_causes.classify_root_cause(spark, small_extract))
    (columns,) = extract_scanned_columns(plan_text, "system_billing_detail")
    assert "line_note" not in columns
    assert "SortAggregate" not in plan_text


def test_price_impact_scans_only_receipt_columns_for_other_months(
    spark, small_extract, plan
):
    plan_text = plan(scenarios.price_impact(spark, small_extract))
    assert "In(billing_month, [2026-04,2026-05])" in plan_text
    assert {"consumption_id", "received_at"} in extract_scanned_columns(
        plan_text, "monthly_consumption"
    )


def test_row_check_predicates_are_pushed_down(spark, small_extract, plan):
    assert "LessThan(peak_kwh,0.000)" in plan(
        quality.check_non_negative(spark, small_extract)
    )


def test_only_schedule_is_broadcast_when_register_exceeds_threshold(
    spark, small_extract, plan, settings
):
    settings(NO_BROADCASTS)
    for name in ("expected_billing_detail", "sql_expected_lines"):
        (broadcast,) = re.findall(
            r"\) BroadcastExchange\nInput .*",
            plan(catalog.jobs()[name](spark, small_extract)),
        )
        assert "effective_from" in broadcast


def test_dataframes_of_unknown_or_large_size_are_not_broadcast(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    for df in (unknown_size_df, spark.range(10**9).filter("id = 1")):
        assert joins.broadcast_if_small(df) is df
        assert not joins.can_broadcast(df)


@pytest.mark.parametrize(
    "hot_record", ["id", "0"], ids=["distinct records", "exact copies"]
)
def test_lookup_distributes_skewed_join_key_across_partitions(
    spark, settings, hot_record
):
    settings(NO_BROADCASTS | FIXED_PARTITIONS)
    facts_df = spark.range(0, 100_000, numPartitions=40).selectExpr(
        f"if(id % 2 = 0, {hot_record}, id) AS consumption_id",
        "if(id % 2 = 0, 0, nullif(id % 5000, 7)) AS icp_id",
    )
    register_df = spark.range(4000).selectExpr("id AS icp_id", "id * 2 AS region")
    assert (
        get_max_partition_fraction(
            facts_df.join(register_df, "icp_id", "left").filter("region >= 0")
        )
        > 0.5
    )
    assert (
        get_max_partition_fraction(
            joins.lookup(facts_df, register_df, ["icp_id"]).filter("region >= 0")
        )
        < 0.3
    )
    for how in ("left", "inner", "left_semi", "left_anti"):
        salted_df = joins.lookup(facts_df, register_df, ["icp_id"], how)
        unsalted_df = facts_df.join(register_df, "icp_id", how)
        assert_same_rows(salted_df, unsalted_df.toArrow())


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_salted_shuffle_joins_match_reference_results(
    spark, messy_extract, settings, monkeypatch, name
):
    settings(NO_BROADCASTS)
    monkeypatch.setattr(joins, "_PROBE_FRACTION", 1.0)
    assert_same_rows(
        catalog.jobs()[name](spark, messy_extract),
        run_reference_sql(name, messy_extract),
    )


def test_billed_lines_are_scanned_once_and_shuffled_once(
    spark, small_extract, plan, settings
):
    settings(NO_BROADCASTS)
    tables = Tables(spark, small_extract)
    usage_df = screening.screen_usage(
        stages.flag_conflicting_bills(tables), tables.retailers
    )
    screened_df = screening.screen_bills(
        usage_df, tables.billed_lines, tables.statements
    )
    for bills_df in (
        stages.get_diagnosed_bills_with_rollup(tables, DEFAULT_RULES),
        screened_df,
    ):
        plan_text = plan(bills_df)
        (columns,) = extract_scanned_columns(plan_text, "system_billing_detail")
        assert "line_note" not in columns
        assert [
            keys for keys in extract_shuffle_keys(plan_text) if "consumption_id" in keys
        ] == ["consumption_id"] * 3


@pytest.mark.parametrize(
    "hot_line", ["id", "id % 2"], ids=["distinct lines", "exact copies"]
)
def test_line_deduplication_balances_partitions_for_skewed_bill(
    spark, settings, hot_line
):
    settings(NO_BROADCASTS | FIXED_PARTITIONS)
    lines_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, -1, id div 12) AS consumption_id",
        f"if(id % 2 = 0, {hot_line}, id) AS system_line_id",
    )
    assert joins.profile_skew(lines_df, ["consumption_id"]).slices
    assert get_max_partition_fraction(deduplicate_lines_by_bill(lines_df)) < 0.2
    assert_same_rows(deduplicate_lines_by_bill(lines_df), lines_df.distinct().toArrow())


@pytest.mark.parametrize("name", ["expected_billing_detail", "sql_expected_lines"])
def test_bill_filter_is_pushed_down_through_salted_join(
    spark, large_extract, plan, settings, name
):
    settings(NO_BROADCASTS)
    plan_text = plan(
        catalog.jobs()[name](spark, large_extract).filter("consumption_id = 'wanted'")
    )
    assert re.search(
        r"monthly_consumption.parquet\]\nPushedFilters.*EqualTo\(consumption_id,wanted\)",
        plan_text,
    )
    assert joins.profile_skew(Tables(spark, large_extract).usage, ["icp_id"]).slices
    assert {"icp_id, _salt", "icp_id, slice"} & set(extract_shuffle_keys(plan_text))


def test_uniqueness_check_uses_single_shuffle_of_keys_and_digests(
    spark, small_extract, plan, settings
):
    settings(NO_BROADCASTS)
    plan_text = plan(
        check_unique(Tables(spark, small_extract).billed_lines, ["system_line_id"])
    )
    assert re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text) == [
        "[system_line_id, _digest]"
    ]


def test_quarterly_usage_batches_read_disjoint_files_and_shuffle_once(
    spark, small_extract, plan
):
    batches = split_into_arrival_batches(Tables(spark, small_extract).usage, "quarter")
    files = [file for batch_df in batches.values() for file in batch_df.inputFiles()]
    assert len(batches) > 4 and len(files) == len(set(files))
    assert extract_shuffle_keys(
        plan(aggregate_usage_receipts(batches.popitem()[1]))
    ) == ["consumption_id"]


def test_duplicate_alert_stream_writes_only_alert_rows(spark, spotless_extract, out):
    assert (
        streams.stream_duplicate_alerts(
            spark, spotless_extract, out.location.path
        ).count()
        == 1
    )
    assert (
        spark.read.parquet(
            f"{out.location.path}/alerts", recursiveFileLookup=True
        ).count()
        == 1
    )


def test_unrevised_bill_lines_are_prefiltered_at_scan(
    spark, medium_extract, plan, settings
):
    settings(NO_BROADCASTS)
    tables = Tables(spark, medium_extract)
    lines_df = tables.billed_lines
    revised_df = revised_bills(tables.usage)
    matched_count = lines_df.join(revised_df, "consumption_id", "left_semi").count()
    assert (
        0
        < matched_count
        <= joins.prefilter(lines_df, revised_df, ["consumption_id"]).count()
        < 0.05 * lines_df.count()
    )
    assert (
        plan(readings.detect_superseded_readings(spark, medium_extract)).count(
            "BroadcastHashJoin LeftSemi"
        )
        == 2
    )


def test_month_filter_prunes_partitions_of_stored_bills(
    spark, small_extract, out, plan
):
    rating.calculate_expected_billing(spark, small_extract, out.location.path)
    for name in ("expected_bills", "expected_lines"):
        june_df = out.read(name).filter(F.col(stages.MONTH_PARTITION) == "2025-06")
        assert re.search(r"PartitionFilters: .*2025-06", plan(june_df))
        assert (
            june_df.count()
            == out.read(name).filter("billing_month = '2025-06'").count()
            > 0
        )

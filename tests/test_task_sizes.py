"""Test that partition counts scale with input size, keeping tasks bounded, and that outputs are stored compactly."""

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtally import Tables
from gridtally.plans import control, quality, rating, reconciliation, stages
from gridtally.plans.runs import DeliveryRun
from gridtally.session import (
    bounded_partitions,
    materialize,
    get_shuffle_partitions,
    estimate_source_bytes,
)
from tests.duck import assert_same_rows, run_reference_sql


@pytest.fixture
def outgrow(spark, settings, monkeypatch):
    """Return a function that undersizes the session: two cores, two partitions and splits twice the input size."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    return lambda df: settings(
        {
            "spark.sql.files.maxPartitionBytes": 2 * estimate_source_bytes(df),
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def flat_rate_extract(spark, settings, monkeypatch, tmp_path):
    """Configure two cores and two partitions; return a writer of highly compressible bills with five equal charges."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    settings(
        {"spark.sql.files.maxPartitionBytes": "2m", "spark.sql.shuffle.partitions": 2}
    )

    def write_extract(num_bills):
        data_dir = tmp_path / f"{num_bills}-bills"
        lines_df = spark.range(5 * num_bills).selectExpr(
            "concat('L', id) AS system_line_id",
            "concat('B', id div 5) AS consumption_id",
            "cast(1.25 AS decimal(23,8)) AS system_charge_unrounded",
        )
        lines_df.coalesce(1).write.parquet(
            str(data_dir / "system_billing_detail.parquet"), compression="zstd"
        )
        return str(data_dir)

    return write_extract


def test_partition_count_scales_with_input_file_size(spark, messy_extract, outgrow):
    lines_df = Tables(spark, messy_extract).billed_lines
    assert bounded_partitions(lines_df) is None
    outgrow(lines_df)
    assert [bounded_partitions(df) for df in (lines_df, lines_df.union(lines_df))] == [
        8,
        16,
    ]
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), lines_df.schema
    )
    for df in (unknown_size_df, lines_df.union(unknown_size_df), spark.range(10**12)):
        assert bounded_partitions(df) is None


def test_control_run_with_scaled_partitions_matches_reference_results(
    spark, messy_extract, outgrow, out
):
    outgrow(Tables(spark, messy_extract).billed_lines)
    summary_df = control.revenue_control_run(spark, messy_extract, out.location.path)
    assert len(out.subfolder("inputs").read("screened_bills").inputFiles()) == 8
    assert get_shuffle_partitions(spark) == 2
    assert_same_rows(
        summary_df, run_reference_sql("revenue_control_run", messy_extract)
    )


def test_delivery_is_written_with_zstd_compression_without_sorting(
    spark, extract, tmp_path, out
):
    extract.bill("A")
    extract.bill("B")
    tables = Tables(spark, extract.write(tmp_path / "extract"))
    lines_df = tables.billed_lines.withColumn(
        "icp_id", F.when(F.col("component_name") != "Peak", F.col("icp_id"))
    )
    DeliveryRun(tables.replacing(system_billing_detail=lines_df), out).stages()[
        "delivery"
    ](out)
    (file,) = Path(out.location.path, "system_billing_detail").rglob("*.parquet")
    expected_dispositions = [
        "accepted" if line.icp_id else "rejected" for line in lines_df.collect()
    ]
    assert (
        pq.read_table(file)["disposition"].to_pylist() == expected_dispositions
        and expected_dispositions.count("rejected") == 2
    )
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_expected_lines_are_sorted_in_balanced_partitions(
    spark, small_extract, outgrow
):
    bills_df = materialize(stages.rated_bills(Tables(spark, small_extract)).coalesce(1))
    outgrow(bills_df)
    partition_sizes = [
        row["count"]
        for row in stages.build_line_output(bills_df)
        .rows.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6 * bills_df.count() and max(
        partition_sizes
    ) < 0.2 * sum(partition_sizes)
    result_df = rating.calculate_expected_billing(spark, small_extract)
    assert_same_rows(
        result_df, run_reference_sql("calculate_expected_billing", small_extract)
    )


def test_billed_totals_are_aggregated_in_balanced_partitions(
    spark, small_extract, outgrow
):
    outgrow(Tables(spark, small_extract).billed_lines)
    totals_df = reconciliation.billed_totals(spark, small_extract)
    partition_sizes = [
        row["count"]
        for row in totals_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
    assert_same_rows(totals_df, run_reference_sql("billed_totals", small_extract))


def test_rollup_partition_count_scales_with_billed_lines(
    spark, messy_extract, outgrow, capsys
):
    outgrow(Tables(spark, messy_extract).billed_lines)
    mismatches_df = quality.check_rollup(spark, messy_extract)
    mismatches_df.explain()
    assert re.search(
        r"hashpartitioning\(consumption_id#\d+, 8\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert_same_rows(mismatches_df, run_reference_sql("check_rollup", messy_extract))


def test_group_cardinality_check_shuffles_once_by_group_key(
    spark, messy_extract, outgrow, capsys
):
    outgrow(Tables(spark, messy_extract).billed_lines)
    groups_df = quality.check_group_cardinality(spark, messy_extract)
    groups_df.explain()
    plan_text = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert re.findall(r"hashpartitioning\((consumption_id.*?)\)", plan_text) == [
        "consumption_id, 8"
    ]
    assert_same_rows(
        groups_df, run_reference_sql("check_group_cardinality", messy_extract)
    )


@pytest.mark.parametrize("bills", [5_000, 20_000])
def test_highly_compressed_lines_are_aggregated_in_bounded_partitions(
    spark, flat_rate_extract, bills
):
    totals_df = reconciliation.billed_totals(spark, flat_rate_extract(bills))
    assert (
        max(
            row["count"]
            for row in totals_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2_000
    )
    bill_counts_df = totals_df.groupBy(
        "system_line_count", "system_billed_amount"
    ).count()
    assert bill_counts_df.collect() == [(5, Decimal("6.25"), bills)]


@pytest.mark.parametrize(
    "billed, stated_bills",
    [(20_000, 20_000), (100, 40_000)],
    ids=["all lines", "few lines"],
)
def test_statements_are_compared_in_balanced_partitions(
    spark, flat_rate_extract, billed, stated_bills
):
    data_dir = flat_rate_extract(billed)
    statements_df = spark.range(stated_bills).selectExpr(
        "concat('B', id) AS consumption_id",
        "cast(7 AS decimal(23,8)) AS system_billed_amount_unrounded",
    )
    statements_df.union(statements_df).coalesce(1).write.parquet(
        f"{data_dir}/system_billing.parquet", compression="zstd"
    )
    mismatches_df = quality.check_rollup(spark, data_dir)
    partition_sizes = [
        row["count"]
        for row in mismatches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == stated_bills
        and max(partition_sizes) < 0.2 * stated_bills
    )
    assert (
        mismatches_df.filter("line_count = 5 AND difference = 0.75").count() == billed
    )
    assert (
        mismatches_df.filter("line_count = 0 AND stated_amount = 7").count()
        == stated_bills - billed
    )


@pytest.mark.parametrize("copies", [1, 30_000], ids=["even bills", "one heavy bill"])
def test_large_rollup_retains_null_key_and_conflicting_statements(
    spark, flat_rate_extract, copies
):
    data_dir = flat_rate_extract(5_000)
    matching_df = spark.range(5_000).selectExpr(
        "concat('B', id) AS consumption_id", "6.25 AS amount"
    )
    invalid_df = spark.range(copies).selectExpr(
        "stack(3, 'B1', 7, null, 2, 'B2', null)"
    )
    amount_expr = "cast(amount AS decimal(23,8)) AS system_billed_amount_unrounded"
    matching_df.union(invalid_df).selectExpr(
        "consumption_id", amount_expr
    ).write.parquet(f"{data_dir}/system_billing.parquet")
    mismatches_df = quality.check_rollup(spark, data_dir).select(
        "consumption_id", "line_count", "stated_amount", "difference"
    )
    assert mismatches_df.orderBy("consumption_id").collect() == [
        (None, 0, 2, None),
        ("B1", 5, 7, Decimal("0.75")),
    ]

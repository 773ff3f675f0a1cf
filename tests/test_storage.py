"""Test that datasets, upsert tables and shared storage do not lose, duplicate or delete data."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally import Tables
from gridtally.plans import audits, loading, reporting, schedules
from gridtally.session import (
    broadcast_limit,
    checkpoint,
    materialize,
    get_shared_folder,
)
from gridtally.sources import schemas
from gridtally.sources.datasets import write_table
from gridtally.sources.outputs import Output
from gridtally.sources.upserts import UpsertTable, last_write_wins
from tests.duck import assert_same_rows, run_reference_sql
from tests.results import collect_by_key, read_csv_records

PAIR_SCHEMA = "key long, value long"


def pairs(spark, key_range, value):
    return (
        spark.range(key_range.start, key_range.stop, numPartitions=2)
        .toDF("key")
        .withColumn("value", F.lit(value))
    )


def make_failing_df(spark):
    return pairs(
        spark,
        range(4),
        F.when(F.col("key") < 3, 9).otherwise(F.raise_error("executor lost")),
    )


@pytest.fixture
def table(out):
    return UpsertTable(
        out.location / "pairs", StructType.fromDDL(PAIR_SCHEMA), last_write_wins("key")
    )


def test_dataset_overwrite_is_atomic(spark, out):
    out.write(Output("pairs", pairs(spark, range(2), 1)))
    with pytest.raises(Exception, match="executor lost"):
        out.write(Output("pairs", make_failing_df(spark)))
    assert collect_by_key(out.read("pairs"), "key", "value") == {0: 1, 1: 1}
    out.write(Output("pairs", pairs(spark, range(1), 2)))
    assert collect_by_key(out.read("pairs"), "key", "value") == {0: 2}


def test_upsert_inserts_updates_and_skips_replayed_batches(spark, table):
    assert table.read().isEmpty()
    assert table.upsert(pairs(spark, range(2), 1), "first")
    assert table.upsert(pairs(spark, range(1, 3), 2), "second")
    assert not table.upsert(pairs(spark, range(2), 1), "first")
    assert collect_by_key(table.read(), "key", "value") == {0: 1, 1: 2, 2: 2}


def test_failed_batch_leaves_table_readable_and_can_be_retried(spark, table):
    table.upsert(pairs(spark, range(2), 1), "first")
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(make_failing_df(spark), "second")
    assert (table.applied_batches(), collect_by_key(table.read(), "key", "value")) == (
        ["first"],
        {0: 1, 1: 1},
    )
    assert table.upsert(pairs(spark, range(1), 2), "second")
    assert collect_by_key(table.read(), "key", "value") == {0: 2, 1: 1}


def test_compaction_preserves_rows_and_applied_batch_ids(spark, table):
    for batch_index in range(10):
        table.upsert(
            pairs(spark, range(batch_index, batch_index + 2), batch_index),
            f"batch-{batch_index}",
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert not table.upsert(pairs(spark, range(2), 99), "batch-0")
    assert collect_by_key(table.read(), "key", "value") == {
        key: min(key, 9) for key in range(11)
    }


def test_audit_export_writes_sorted_standard_csv_and_overwrites_previous_export(
    extract, run, out
):
    # Synthetic note covering CSV quoting and escaping edge cases.
    note = ' said "no",\r\nthen C:\\ and \\" Māori 電 \n'
    extract.audit("withdrawn", "NO_ISSUE")
    run(audits.export_audit_evidence, out_dir=out.location.path)
    extract.audits.clear()
    for bill_id, exception_type, auditor_note in [
        ("b", "WRONG_RATE", note),
        ("#c", "NO_ISSUE", ""),
        ("a", "WRONG_RATE", "\r"),
    ]:
        extract.audit(bill_id, exception_type, "0.00001")["auditor_note"] = auditor_note
    exported_df = run(audits.export_audit_evidence, out_dir=out.location.path)
    assert collect_by_key(exported_df, "consumption_id", "auditor_note") == {
        "a": "\r",
        "b": note,
        "#c": None,
    }
    csv_rows = [
        (row["consumption_id"], row["auditor_note"])
        for row in read_csv_records(out, "audit_evidence")
    ]
    assert csv_rows == [("#c", ""), ("a", "\r"), ("b", note)]


def test_reads_extract_in_csv_format(spark, messy_extract, tmp_path):
    tables = Tables(spark, messy_extract)
    for name in (
        "monthly_consumption",
        "icp_master",
        "price_schedule",
        "system_billing",
    ):
        (tmp_path / f"{name}.csv").symlink_to(
            write_table(tables.read(name), str(tmp_path / name), "csv")
        )
    assert_same_rows(
        reporting.monthly_performance(spark, str(tmp_path)),
        run_reference_sql("monthly_performance", messy_extract),
    )


def test_read_raises_on_csv_schema_mismatch_or_missing_table(spark, tmp_path):
    (tmp_path / "retailer_master.csv").write_text(
        f"{','.join(schemas.RETAILERS.names)}\nR1,One,Monthly,perhaps,\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        Tables(spark, str(tmp_path)).retailers.collect()
    with pytest.raises(FileNotFoundError, match="icp_master.parquet"):
        Tables(spark, str(tmp_path)).read("icp_master")


def test_price_changes_are_published_with_their_findings(extract, run, out):
    for rate in extract.prices:
        if (rate["component_code"], rate["price_year"]) == ("LUC-ZR", 2026):
            rate["delivery_price"] = Decimal("0.001")
    analysis_df = run(schedules.analyse_price_changes, out_dir=out.location.path)
    change_pct_by_code = collect_by_key(
        analysis_df, "component_code", "price_change_pct"
    )
    assert [
        change_pct_by_code[code] for code in ("LUN-PK", "LUN-ZR", "LUC-ZR", "EVF-PK")
    ] == [10, 0, None, None]
    sort_keys = [
        (row["price_category_code"], row["component_name"])
        for row in read_csv_records(out, "price_changes")
    ]
    assert sort_keys == sorted(sort_keys)
    findings = read_csv_records(out, "price_change_findings")
    statuses = {row["price_category_code"]: row["component_status"] for row in findings}
    assert statuses == {"EVF": "New", "NST": "Discontinued"}
    assert [row["test_status"] for row in read_csv_records(out, "boundary_checks")] == [
        "PASS"
    ] * 4


def test_only_batch_containing_invalid_row_is_rejected(extract, run, out):
    extract.bill("good")
    extract.bill("bad")["total_kwh"] += 1
    extract.bill("good", "2025-07")
    extract.read("stranger")
    run(loading.publish_if_valid, out_dir=out.location.path)
    assert collect_by_key(out.read("usage"), "icp_id", "billing_month") == {
        "good": "2025-07",
        "stranger": "2025-06",
    }
    assert collect_by_key(out.read("failed_rows"), "icp_id", "total_kwh") == {
        "bad": 501
    }
    assert out.is_released


def test_every_current_row_is_either_accepted_or_quarantined(spark, messy_extract, out):
    loading.quarantine_usage(spark, messy_extract, out.location.path)
    assert_same_rows(
        out.read("usage"),
        run_reference_sql("current_usage", messy_extract).select(schemas.USAGE.names),
    )
    assert_same_rows(
        out.read("usage").filter("disposition != 'accepted'"),
        run_reference_sql("quarantine_usage", messy_extract),
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("2048b", 2048), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_limit_is_parsed_from_session_config(spark, settings, setting, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_limit(spark) == size

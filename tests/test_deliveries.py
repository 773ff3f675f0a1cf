"""Tests for ingesting external extracts: CSV layout variations and keys with conflicting records."""

import csv
from datetime import datetime
from decimal import Decimal

import pytest

from gridtally import Tables
from gridtally.operators.conflicts import ConflictingRatesError
from gridtally.plans import control, reconciliation
from gridtally.sources import schemas
from gridtally.sources.csv_files import MissingColumnError
from tests.extracts import TABLES
from tests.results import collect_by_key


def write_csv(path, rows, columns, encoding="utf-8", line_terminator="\n"):
    with path.open("w", encoding=encoding, newline="") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator=line_terminator
        )
        writer.writeheader()
        writer.writerows(rows)


def write_reformatted_extract(extract, data_dir, line_terminator="\n"):
    """Write the extract as CSV with yearly price files, reversed and extra columns, BOMs and no `*_at` timestamps."""
    data_dir.mkdir()
    for table, (name, schema) in TABLES.items():
        columns = [
            *[
                column
                for column in reversed(schema.names)
                if not column.endswith("_at")
            ],
            "remark",
        ]
        for year in (2024, 2025, 2026) if table == "prices" else [None]:
            rows = [
                row
                for row in getattr(extract, table)
                if year in (None, row.get("price_year"))
            ]
            write_csv(
                data_dir / f"{name}{f'_{year}' if year else ''}.csv",
                rows,
                columns,
                "utf-8-sig",
                line_terminator,
            )
    return str(data_dir)


def test_revenue_control_run_accepts_reformatted_csv_extract(spark, extract, tmp_path):
    extract.bill("A")
    extract.bill("A", "2026-04", off_by="6")
    summary_df = control.revenue_control_run(
        spark, write_reformatted_extract(extract, tmp_path / "my extract", "\r\n")
    )
    actual = collect_by_key(
        summary_df, "price_year", "expected_revenue", "overbilled_amount"
    )
    assert actual == {2025: (67, 0), 2026: (Decimal("73.7"), 6)}


def test_csv_ingestion_preserves_special_characters_and_rejects_incomplete_rows(
    spark, extract, tmp_path, out
):
    # Synthetic region value that covers CSV quoting, escaping and encoding edge cases.
    region = ' "Far",\r\nNorth \\ Māori '
    extract.connect("A", region=region)
    extract.bill("A")
    extract.bill("B")["billing_month"] = ""
    bills_df = control.run_from_csv_extract(
        spark,
        write_reformatted_extract(extract, tmp_path / "extract"),
        out.location.path,
    )
    assert collect_by_key(bills_df, "consumption_id", "published", "region") == {
        "A-2025-06": (True, region),
        "B-2025-06": (False, None),
    }
    rejected_df = (
        out.subfolder("delivery")
        .read("monthly_consumption")
        .filter("disposition = 'rejected'")
    )
    assert collect_by_key(rejected_df, "icp_id", "missing_columns") == {
        "B": "billing_month"
    }
    assert out.is_released


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    (tmp_path / "icp_master.csv").mkdir()
    write_csv(tmp_path / "icp_master.csv" / "north.csv", [], schemas.CONNECTIONS.names)
    for missing_column in ("icp_id", "region"):
        write_csv(
            tmp_path / "icp_master.csv" / "south.csv",
            [],
            sorted({*schemas.CONNECTIONS.names} - {missing_column}),
        )
        with pytest.raises(
            MissingColumnError, match=f"south.csv lacks the column {missing_column}"
        ):
            Tables(spark, str(tmp_path)).read("icp_master")


def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, extract, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    for i in range(3_000):
        extract.read(f"C{i}", data_origin='a "quoted", harmless text')
    for last_origin, is_splittable in [("Simulated", True), ("two\nlines", False)]:
        extract.usage[-1]["data_origin"] = last_origin
        write_csv(
            tmp_path / "monthly_consumption.csv",
            extract.usage,
            schemas.USAGE_RECORD.names,
        )
        usage_df = Tables(spark, str(tmp_path)).usage
        assert (usage_df.rdd.getNumPartitions() > 3) == is_splittable
        assert collect_by_key(usage_df, "icp_id", "data_origin") == {
            row["icp_id"]: row["data_origin"] for row in extract.usage
        }


def test_bills_with_key_conflicts_are_held_and_conflicting_rows_are_written(
    extract, run, out
):
    for icp_id in ("copied", "revised", "two plans", "two readings", "two claims"):
        extract.bill(icp_id, consumption_id=icp_id)
    for table in (extract.connections, extract.usage, extract.statements):
        table.append(table[0])
    extract.read(
        "revised",
        kwh=(1,) * 5,
        consumption_id="revised",
        received_at=datetime(2025, 7, 1),
    )
    extract.connect("two plans", "GUN")
    extract.read("two readings", consumption_id="two readings", data_origin=None)
    extract.state("two claims", system_billed_amount_unrounded=None)
    hold_reasons = {
        "two plans": "CONNECTION_CONFLICT",
        "two readings": "USAGE_CONFLICT",
        "two claims": "STATEMENT_CONFLICT",
    }

    bills_df = run(reconciliation.hold_conflicting_keys, out_dir=out.location.path)
    assert collect_by_key(
        bills_df,
        "consumption_id",
        "reasons",
        "expected_delivery_charge_unrounded",
        "validation_status",
    ) == {
        **dict.fromkeys(["copied", "revised"], (None, 67, "PASS")),
        **{
            consumption_id: (reason, None, "HELD")
            for consumption_id, reason in hold_reasons.items()
        },
    }
    assert collect_by_key(
        out.read("conflicting_connections"), "price_category_code", "icp_id"
    ).keys() == {"LUN", "GUN"}
    assert (
        out.read("conflicting_usage").count()
        == out.read("conflicting_statements").count()
        == 2
    )

    summary_df = run(
        control.revenue_control_run, out_dir=out.subfolder("run").location.path
    )
    assert summary_df.first().bill_count == 2
    assert (
        collect_by_key(
            out.subfolder("run/inputs").read("held_bills"), "consumption_id", "reasons"
        )
        == hold_reasons
    )


def test_conflicting_rates_raise_error(extract, run):
    extract.prices.append(extract.prices[2] | {"delivery_price": Decimal(9)})
    with pytest.raises(ConflictingRatesError, match="2024, LUN, Peak"):
        run(reconciliation.hold_conflicting_keys)

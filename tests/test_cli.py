"""Tests for the CLI and the job catalog."""

import re
from pathlib import Path

import pytest

from gridtally import catalog
from gridtally.cli import main
from tests.results import read_csv_records


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert (
        set(re.findall(r"^- \*\*`(\w+)`", job_docs, re.MULTILINE))
        == catalog.jobs().keys()
    )


def test_run_applies_rules_file_and_writes_result(spotless_extract, tmp_path, out):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("materiality = 5.0\n")
    options = [
        "--data",
        spotless_extract,
        "--out",
        out.location.path,
        "--rules",
        str(rules_path),
        "--format",
        "csv",
    ]
    assert main(["run", "headline_kpis", *options]) == 0
    assert [
        (row["bill_count"], row["exception_count"])
        for row in read_csv_records(out, "result")
    ] == [("80", "3")]


def test_failed_checks_return_nonzero_exit_code(messy_extract, out):
    assert (
        main(
            [
                "run",
                "validate_inputs",
                "--data",
                messy_extract,
                "--out",
                out.location.path,
            ]
        )
        == 1
    )


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "anywhere"])


def test_run_writes_outputs_without_leaving_checkpoint_files(
    spark, spotless_extract, out
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = {path for path in checkpoint_dir.rglob("*") if path.is_file()}
    assert (
        main(
            [
                "run",
                "prepare_reporting_outputs",
                "--data",
                spotless_extract,
                "--out",
                out.location.path,
            ]
        )
        == 0
    )
    assert {
        path for path in checkpoint_dir.rglob("*") if path.is_file()
    } == files_before
    assert out.read("result").count() > 16

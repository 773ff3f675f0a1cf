"""Tests for the ML jobs: holdout accuracy, data leakage and prediction coverage on malformed bills."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from gridtally import DEFAULT_RULES
from gridtally.components import BAND_COLUMNS
from gridtally.models.load_profiles import SHARE_COLUMNS
from gridtally.plans import investigation, learning
from tests.duck import connect, run_reference_sql
from tests.extracts import update_billed_line
from tests.results import collect_by_key, read_csv_records, list_datasets

LATER_TIMESTAMP = datetime(2026, 3, 1)


def held_out(predictions_df, data_dir):
    holdout_pdf = predictions_df.where("audit_split = 'test'").toPandas()
    return holdout_pdf.merge(
        pd.read_parquet(f"{data_dir}/audited_bills.parquet"), on="consumption_id"
    )


def test_root_cause_model_meets_holdout_accuracy_thresholds(spark, large_extract, out):
    holdout_pdf = held_out(
        learning.learn_root_cause(spark, large_extract, out.location.path),
        large_extract,
    )
    is_correct = holdout_pdf.predicted_type == holdout_pdf.audited_exception_type
    assert (holdout_pdf.audited_at >= LATER_TIMESTAMP).all()
    assert is_correct.mean() >= 0.85
    assert is_correct[holdout_pdf.audited_exception_type != "NO_ISSUE"].mean() >= 0.70
    reported_accuracy = {
        row["audited_exception_type"]: float(row["accuracy"])
        for row in read_csv_records(out, "accuracy")
    }
    assert reported_accuracy == pytest.approx(
        is_correct.groupby(holdout_pdf.audited_exception_type).mean().to_dict()
    )
    assert "model" in list_datasets(out)


def test_impact_model_beats_zero_baseline_on_holdout(spark, large_extract, out):
    holdout_pdf = held_out(
        learning.learn_audit_impact(spark, large_extract, out.location.path),
        large_extract,
    )
    audited_impact = holdout_pdf.audited_financial_impact.astype(float)
    mae = (holdout_pdf.predicted_impact - audited_impact).abs().mean()
    assert mae < audited_impact.abs().mean() / 2
    (report,) = read_csv_records(out, "evaluation")
    assert float(report["mean_absolute_error"]) == pytest.approx(mae)
    assert float(report["mean_absolute_error_of_zero"]) == pytest.approx(
        audited_impact.abs().mean()
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (learning.learn_root_cause, "confidence"),
        (learning.learn_audit_impact, "predicted_impact"),
    ],
)
def test_every_billed_record_has_finite_prediction(spark, messy_extract, job, column):
    predictions = collect_by_key(job(spark, messy_extract), "consumption_id", column)
    assert set(predictions) == set(
        run_reference_sql("billed_totals", messy_extract)["consumption_id"].to_pylist()
    )
    assert np.isfinite(list(predictions.values())).all()


def test_holdout_audits_do_not_leak_into_training(extract, run):
    for i in range(10):
        extract.audit(
            extract.bill(f"C{i}", off_by="5")["consumption_id"],
            "CALCULATION_ERROR",
            "5",
            LATER_TIMESTAMP,
        )
    causes = collect_by_key(
        run(learning.learn_root_cause),
        "consumption_id",
        "audit_split",
        "predicted_type",
    )
    impacts = collect_by_key(
        run(learning.learn_audit_impact),
        "consumption_id",
        "audit_split",
        "predicted_impact",
    )
    assert (set(causes.values()), set(impacts.values())) == (
        {("test", "NO_ISSUE")},
        {("test", 0)},
    )


def test_forecast_beats_last_month_baseline(spark, medium_extract):
    usage = connect(medium_extract).from_arrow(
        run_reference_sql("current_usage", medium_extract)
    )
    actual_pdf = (
        usage.filter("billing_month = '2026-05'")
        .aggregate("icp_id, sum(total_kwh) AS kwh")
        .df()
        .dropna()
    )
    joined_pdf = (
        learning.forecast_consumption(spark, medium_extract)
        .toPandas()
        .merge(actual_pdf, on="icp_id")
    )
    assert len(joined_pdf) >= 300
    baseline_error = (joined_pdf.last_kwh.astype(float) - joined_pdf.kwh).abs().median()
    assert (
        joined_pdf.forecast_kwh - joined_pdf.kwh
    ).abs().median() <= 0.9 * baseline_error


def test_forecast_captures_seasonality_and_ignores_outliers_and_target_month(
    extract, run
):
    for icp_id, level in {"small": 1, "large": 10, "closing": 31}.items():
        for month in DEFAULT_RULES.months:
            extract.read(
                icp_id,
                month,
                total_kwh=Decimal(level * {"2025-05": 2, "2026-05": 999}.get(month, 1)),
            )
    extract.usage[5]["total_kwh"] *= 10
    extract.connect("closing", connection_end_date=date(2026, 5, 10))
    extract.read("negative", "2026-04", total_kwh=Decimal(-5))
    extract.read("unread", "2026-04", total_kwh=None)
    forecasts = collect_by_key(
        run(learning.forecast_consumption), "icp_id", "forecast_kwh"
    )
    assert forecasts == pytest.approx(
        {"small": 2, "large": 20, "closing": 20, "negative": 0}
    )


def test_load_profile_clusters_are_compact_and_converged(spark, medium_extract):
    profiles_pdf = learning.segment_load_profiles(spark, medium_extract).toPandas()
    shares = profiles_pdf[list(SHARE_COLUMNS)].to_numpy()
    labels = profiles_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((shares - shares[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.98
    assert (
        np.choose(labels, squared_distances).sum()
        <= ((shares - shares.mean(axis=0)) ** 2).sum() / 4
    )


def test_band_shares_exclude_invalid_readings(extract, run):
    extract.read("A", "2025-06", (1, 0, 0, 0, 1))
    extract.read("A", "2025-07", (0, 2, 0, 0, 0))
    extract.read("A", "2025-08", (9, 9, -1, 9, 9))
    extract.read("A", "2025-09", **{BAND_COLUMNS[0]: None})
    extract.read("vacant", kwh=(0,) * 5)
    profiles = collect_by_key(
        run(learning.segment_load_profiles), "icp_id", *SHARE_COLUMNS, "segment"
    )
    assert profiles == {"A": (0.25, 0.5, 0, 0, 0.25, 0)}


def test_injected_faults_are_detected_as_patterns(extract, run):
    fault_injectors = [
        lambda lines: update_billed_line(lines[2], system_quantity=Decimal(1000)),
        lambda lines: update_billed_line(
            lines[3], system_delivery_price=Decimal("0.05")
        ),
        lambda lines: extract.billed_lines.remove(lines[1]),
        lambda lines: extract.post(lines[0], component_name="Manual Adjustment"),
        lambda lines: extract.post(lines[0]),
    ]
    for i, inject_fault in enumerate(fault_injectors * 3):
        extract.connect(f"C{i}")
        inject_fault(extract.charge(extract.read(f"C{i}")))
        extract.state(f"C{i}-2025-06")
    extract.read("C0", "2025-07")
    extract.bill("revised")
    extract.read("revised", kwh=(50,) * 5, received_at=LATER_TIMESTAMP)
    patterns_df = run(investigation.discover_fault_patterns)
    assert collect_by_key(
        patterns_df,
        "pattern",
        "components",
        "bill_count",
        "net_variance",
        "ratio_median",
    ) == {
        "WRONG_QUANTITY": ("Peak", 3, 540, 10),
        "SUPERSEDED_READING": ("several", 1, 18.5, 2),
        "WRONG_RATE": ("Shoulder", 3, -15, 0.5),
        "MISSING_LINE": ("Weekend", 3, -15, 0),
        "UNSUPPORTED_CHARGE": ("not in the schedule", 3, 90, None),
        "USAGE_NEVER_BILLED": (None, 1, 0, None),
    }


def test_every_unexplained_exception_is_in_one_pattern(spark, messy_extract):
    causes = run_reference_sql("exception_log", messy_extract)[
        "detected_issue_type"
    ].to_pylist()
    patterns = investigation.discover_fault_patterns(spark, messy_extract).collect()
    assert sum(row.bill_count for row in patterns) == causes.count(None) + causes.count(
        "NO_ISSUE"
    )
    assert all(row.pattern and row.candidate_rule for row in patterns)

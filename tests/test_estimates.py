"""Tests that compare solvers and approximate aggregations with brute-force reference results."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from gridtally import DEFAULT_RULES, Rules
from gridtally.operators.scenarios import calibrate_capped_uplift
from gridtally.plans import learning, reporting, scenarios
from tests.duck import connect, run_reference_sql
from tests.results import collect_by_key


@pytest.fixture(params=["messy_extract", "large_extract"])
def any_extract(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(table, keys, value_column):
    groups = defaultdict(list)
    for row in table.select([*keys, value_column]).to_pylist():
        if row[value_column] is not None:
            groups[tuple(row[key] for key in keys)].append(row[value_column])
    return groups


def assert_ranks_are_close(quantiles, groups, percentiles):
    assert set(quantiles) == {
        (*key, percentile) for key in groups for percentile in percentiles
    }
    for key, values in groups.items():
        counts, estimates = zip(
            *[quantiles[*key, percentile] for percentile in percentiles]
        )
        assert set(counts) == {len(values)}
        assert list(estimates) == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates):
            count_below = sum(value < estimate for value in values)
            ranks = range(count_below + 1, count_below + values.count(estimate) + 1)
            assert (
                min(abs(rank - len(values) * percentile / 100) for rank in ranks)
                <= len(values) / 1000 + 1
            )


def test_charge_quantiles(spark, any_extract):
    keys = ("billing_month", "component_name")
    actual = collect_by_key(
        reporting.approx_charge_quantiles(spark, any_extract),
        (*keys, "percentile"),
        "line_count",
        "charge",
    )
    charges = group_values_by_key(
        run_reference_sql("billed_lines", any_extract), keys, "system_charge_unrounded"
    )
    assert_ranks_are_close(actual, charges, [5, 50, 95, 99])


def test_price_impact_quantiles(spark, any_extract):
    result_df = scenarios.approx_price_impact_quantiles(spark, any_extract)
    actual = collect_by_key(
        result_df, ("price_category_code", "percentile"), "bill_count", "impact"
    )
    impacts = group_values_by_key(
        run_reference_sql("price_impact", any_extract),
        ["price_category_code"],
        "price_change_impact",
    )
    assert_ranks_are_close(actual, impacts, [1, 10, 50, 90, 99])


def test_distinct_counts(spark, any_extract):
    exact_counts = connect(any_extract).sql("""
        SELECT ['retailer_month', 'retailer', 'month', 'total'][grouping(retailer_id, billing_month) + 1],
            retailer_id, billing_month, count(DISTINCT icp_id), count(DISTINCT consumption_id)
        FROM system_billing_detail GROUP BY CUBE (retailer_id, billing_month)
    """)
    result_df = reporting.approx_billed_connections(spark, any_extract)
    actual = collect_by_key(
        result_df,
        ("level", "retailer_id", "billing_month"),
        "connection_count",
        "bill_count",
    )
    assert actual == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }


def solve_uplift_by_bisection(charges, target_increase, cap):
    if not 0 <= target_increase <= cap * len(charges):
        return None
    low, high = Decimal(0), cap / min(charges)
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if sum(min(charge * mid, cap) for charge in charges) < target_increase
            else (low, mid)
        )
    return pytest.approx(float(high), rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("cap", [Decimal(12), Decimal(40)])
def test_capped_uplift_matches_bisection(spark, any_extract, cap):
    bills = connect(any_extract).from_arrow(
        run_reference_sql("price_impact", any_extract)
    )
    valid_bills = bills.filter(
        "charge_at_old_rates > 0 AND price_change_impact IS NOT NULL"
    ).to_arrow_table()
    charges = group_values_by_key(
        valid_bills, ["price_category_code"], "charge_at_old_rates"
    )
    impacts = group_values_by_key(
        valid_bills, ["price_category_code"], "price_change_impact"
    )
    result_df = scenarios.calibrate_capped_uplift(
        spark, any_extract, Rules(uplift_cap=cap)
    )
    assert collect_by_key(
        result_df, "price_category_code", "bill_count", "target_increase", "uplift"
    ) == {
        key[0]: (
            len(charges[key]),
            sum(impacts[key]),
            solve_uplift_by_bisection(charges[key], sum(impacts[key]), cap),
        )
        for key in charges
    }


def test_capped_uplift_edge_cases(spark):
    impacts = {
        "nothing": (1, -1),
        "a cut": (0, -1),
        "one capped": (2, 12),
        "all capped": (12, 12),
        "too much": (12, 13),
    }
    rows = [
        (name, Decimal(charge), Decimal(impact))
        for name in impacts
        for charge, impact in zip((10, 100), impacts[name])
    ]
    schema = "price_category_code string, charge_at_old_rates decimal(20,5), price_change_impact decimal(20,5)"
    uplifts = collect_by_key(
        calibrate_capped_uplift(spark.createDataFrame(rows, schema)),
        "price_category_code",
        "uplift",
    )
    assert uplifts == {
        "nothing": 0,
        "a cut": None,
        "one capped": 0.2,
        "all capped": 1.2,
        "too much": None,
    }


def test_imputed_usage_matches_iterative_proportional_fitting(spark, any_extract):
    usage_pdf = (
        run_reference_sql("current_usage", any_extract)
        .to_pandas()
        .dropna(subset="total_kwh")
    )
    usage_pdf = usage_pdf[
        (usage_pdf.total_kwh > 0) & usage_pdf.billing_month.isin(DEFAULT_RULES.months)
    ].astype({"total_kwh": float})
    pivot_pdf = usage_pdf.pivot_table(
        "total_kwh", "icp_id", "billing_month", "sum", fill_value=0
    )
    kwh = pivot_pdf.to_numpy()
    observed_mask, month_factors = (kwh > 0).astype(float), np.ones(kwh.shape[1])
    for _ in range(20_000):
        levels = kwh.sum(axis=1) / (observed_mask @ month_factors)
        month_factors = kwh.sum(axis=0) / (levels @ observed_mask)
    expected = {
        (icp_id, pivot_pdf.columns[month_index]): level * month_factors[month_index]
        for icp_id, level, observed_indices in zip(
            pivot_pdf.index, levels, map(np.flatnonzero, observed_mask)
        )
        for month_index in set(range(observed_indices[0], observed_indices[-1]))
        - set(observed_indices)
    }
    actual = collect_by_key(
        learning.estimate_missing_usage(spark, any_extract),
        ("icp_id", "billing_month"),
        "estimated_kwh",
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_imputed_usage_links_months_transitively_and_is_null_when_disconnected(
    extract, run
):
    readings = {
        "gappy": {"2025-03": 10, "2025-04": 0, "2025-07": 10},
        "link": {"2025-03": 1, "2025-02": 2},
        "far": {"2025-02": 50, "2025-03": -1, "2025-04": 75},
        "apart": {"2025-05": 9},
    }
    for icp_id, kwh_by_month in readings.items():
        for month, kwh in kwh_by_month.items():
            extract.read(icp_id, month, total_kwh=Decimal(kwh))
    assert collect_by_key(
        run(learning.estimate_missing_usage),
        ("icp_id", "billing_month"),
        "estimated_kwh",
    ) == {
        ("gappy", "2025-04"): pytest.approx(30),
        ("gappy", "2025-05"): None,
        ("gappy", "2025-06"): None,
        ("far", "2025-03"): pytest.approx(25),
    }


def test_charge_quantiles_preserve_decimal_precision(extract, run):
    extract.bill("A")
    extract.billed_lines[2]["system_charge_unrounded"] = large_charge = Decimal(
        "1234567890.12345678"
    )
    medians_df = run(reporting.approx_charge_quantiles).where(
        "percentile = 50 AND component_name IN ('Peak', 'Weekend')"
    )
    assert {row.component_name: row.charge for row in medians_df.collect()} == {
        "Peak": large_charge,
        "Weekend": 5,
    }

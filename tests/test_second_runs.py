"""Test that incremental jobs converge to a fresh run's result after an initial run on a random 90% input sample."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridtally.plans import closing, loading, schedules, streams
from gridtally.sources.locations import Location
from gridtally.sources.upserts import UpsertTable, last_write_wins
from tests.duck import assert_same_rows, run_reference_sql

JOBS = [
    loading.upsert_consumption,
    loading.merge_icp_corrections,
    loading.rerate_corrected_connections,
    schedules.load_price_schedule,
    closing.month_end_close,
    streams.stream_expected_billing,
    streams.stream_reconciliation,
    streams.stream_billed_revenue,
    streams.stream_duplicate_alerts,
    streams.stream_quality_monitor,
]


def write_sampled_extract(
    extract_dir: str, target_dir: Path, fraction: float, unsampled_table: str = ""
) -> str:
    """Write a random sample of each table. Omitted rows have timestamps before, equal to and after sampled rows."""
    for file in Path(extract_dir).glob("*.parquet"):
        arrow_table = pq.read_table(file)
        rng = np.random.default_rng(0)
        sample_mask = rng.random(arrow_table.num_rows) < (
            1 if file.stem == unsampled_table else fraction
        )
        pq.write_table(arrow_table.filter(sample_mask), target_dir / file.name)
    return str(target_dir)


def run_and_collect_table(spark, job, data_dir, out_dir):
    result_df = job(spark, data_dir, out_dir)
    if job is loading.rerate_corrected_connections:
        bills_location = Location(spark, out_dir) / "expected_bills"
        schema = (
            spark.read.parquet(f"{bills_location.path}/v000001*")
            .drop("_write_order")
            .schema
        )
        result_df = UpsertTable(
            bills_location, schema, last_write_wins("consumption_id")
        ).read()
    return result_df.toArrow()


@pytest.fixture(scope="module")
def started(request, spark, messy_extract, tmp_path_factory):
    """Submit the selected jobs concurrently, running each three times, and yield their futures keyed by job."""

    def run_three_times(job, data_dir, out_dir):
        # Don't sample the monitor's register: it counts each row using the register as of that row's arrival.
        session = spark.newSession()
        unsampled_table = "icp_master" if job is streams.stream_quality_monitor else ""
        first = run_and_collect_table(
            session,
            job,
            write_sampled_extract(messy_extract, data_dir, 0.9, unsampled_table),
            str(out_dir),
        )
        second = run_and_collect_table(
            session,
            job,
            write_sampled_extract(messy_extract, data_dir, 1.0),
            str(out_dir),
        )
        third = run_and_collect_table(session, job, str(data_dir), str(out_dir))
        if job is loading.rerate_corrected_connections:
            return (
                first,
                second,
                third,
                run_and_collect_table(
                    session, job, messy_extract, str(out_dir / "fresh")
                ),
            )
        return first, second, third, None

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(
            run_three_times, job, *map(tmp_path_factory.mktemp, ["data", "out"])
        )
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_incremental_run_matches_fresh_run_and_is_idempotent(
    started, messy_extract, job
):
    first, second, third, fresh_result = started[job].result()
    expected = fresh_result or run_reference_sql(job.__name__, messy_extract)
    with pytest.raises(AssertionError):
        assert_same_rows(first, expected)
    assert_same_rows(second, expected)
    assert_same_rows(third, expected)

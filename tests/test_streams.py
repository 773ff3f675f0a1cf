"""Test that streaming results are unaffected by batching, arrival order, duplicates and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridtally import catalog
from gridtally.plans import streams
from gridtally.sources.upserts import UpsertTable
from gridtally.streaming.feeds import ARRIVAL_COLUMNS
from tests.duck import assert_same_rows, run_reference_sql

STREAMING_JOB_NAMES = sorted(
    name for name, job in catalog.jobs().items() if job.__module__ == streams.__name__
)


def write_micro_batch(
    extract_dir: str, target_dir: Path, batch_index: int, num_batches: int
) -> None:
    """Write one random split of each streamed table to that table's input directory."""
    for table_name in ARRIVAL_COLUMNS:
        arrow_table = pq.read_table(f"{extract_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        (target_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[batch_index::num_batches]),
            target_dir / f"{table_name}.parquet" / f"share-{batch_index}.parquet",
        )


@pytest.mark.parametrize("name", STREAMING_JOB_NAMES)
def test_stream_resumes_with_new_files_after_crash_between_write_and_commit(
    spark, messy_extract, tmp_path, out, monkeypatch, name
):
    job = catalog.jobs()[name]
    original_upsert = UpsertTable.upsert

    def upsert_then_crash(table, df, batch=""):
        original_upsert(table, df, batch)
        if batch == "batch-1":
            raise OSError("power cut")

    for table_name in ("icp_master", "price_schedule"):
        shutil.copy(f"{messy_extract}/{table_name}.parquet", tmp_path)
    write_micro_batch(messy_extract, tmp_path, 0, 3)
    write_micro_batch(messy_extract, tmp_path, 1, 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        job(spark, str(tmp_path), out.location.path)

    write_micro_batch(messy_extract, tmp_path, 2, 3)
    assert_same_rows(
        job(spark, str(tmp_path), out.location.path),
        run_reference_sql(name, messy_extract),
    )


def test_single_file_source_is_not_reprocessed_on_restart(spark, messy_extract, out):
    streams.stream_billed_revenue(spark, messy_extract, out.location.path)
    batches = out.location.glob("daily_revenue/*batch*")
    rerun_df = streams.stream_billed_revenue(spark, messy_extract, out.location.path)
    assert_same_rows(
        rerun_df, run_reference_sql("stream_billed_revenue", messy_extract)
    )
    assert len(batches) == 3
    assert out.location.glob(
        "daily_revenue/_checkpoint/state/0/0/*.changelog"
    ), "the state must be kept in RocksDB"
    assert out.location.glob("daily_revenue/*batch*") == batches

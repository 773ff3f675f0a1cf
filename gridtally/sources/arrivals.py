"""Split a table into batches by arrival time."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.digests import content_digest
from gridtally.session import new_scratch_path


def split_into_arrival_batches(
    df: DataFrame, period: str, applied: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Split ``df`` into named batches by calendar ``period`` (``month``, ``quarter``) of ``received_at``, oldest first.

    Batch names combine the period with a content digest. Batches in ``applied`` are skipped, so a period is
    reprocessed whenever it gains a row, even a backdated one. Pending batches are staged once, partitioned by
    period, so reading a batch scans only its own partition.
    """
    period_start = F.date_format(
        F.trunc(F.col("received_at").cast("date"), period), "yyyy-MM"
    )
    with_period = df.withColumn("period", F.coalesce(period_start, F.lit("undated")))
    digests = sorted(
        with_period.groupBy("period").agg(content_digest(df.columns)).collect()
    )
    pending = {
        name: start
        for start, digest in digests
        if (name := f"received-{start}-{digest}") not in applied
    }
    if not pending:
        return {}
    staging_path = new_scratch_path(df.sparkSession)
    with_period.filter(F.col("period").isin(*pending.values())).write.partitionBy(
        "period"
    ).parquet(staging_path)
    reader = df.sparkSession.read.schema(df.schema)
    return {
        name: reader.parquet(f"{staging_path}/period={start}")
        for name, start in pending.items()
    }

"""Streaming jobs that run until all available data is processed.

Each job processes the feed data that is new since its checkpoint, stops, and returns its target table.
Rerunning it in the same folder resumes from that checkpoint. Each row is evaluated against the connection register
and rates as of its arrival.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.outputs import OutputFolder
from gridtally.sources.tables import Tables
from gridtally.streaming import alerts, bills, monitors
from gridtally.streaming.feeds import Feed
from gridtally.streaming.sink import StreamingUpsert


def stream_expected_billing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rate the usage stream and upsert each bill's expected charge as revisions arrive."""
    tables = Tables(spark, data_dir)
    job_dir = OutputFolder.of(spark, out_dir, "stream_expected_billing").location
    usage = Feed(tables, "monthly_consumption", job_dir)
    job = bills.expected_charges(
        usage.stream(), tables.connections, tables.prices, job_dir / "expected_charges"
    )
    return _run_stream_to_completion(job, usage)


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the usage and statement streams to detect incorrect or missing bills before month end."""
    tables = Tables(spark, data_dir)
    job_dir = OutputFolder.of(spark, out_dir, "stream_reconciliation").location
    usage = Feed(tables, "monthly_consumption", job_dir)
    statements = Feed(tables, "system_billing", job_dir)
    job = bills.bill_statuses(
        usage.stream(),
        statements.stream(),
        tables.connections,
        tables.prices,
        job_dir / "bill_statuses",
        rules,
    )
    return _run_stream_to_completion(job, usage, statements)


def stream_billed_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the billed line stream into daily billed revenue and calculation errors per retailer."""
    tables = Tables(spark, data_dir)
    job_dir = OutputFolder.of(spark, out_dir, "stream_billed_revenue").location
    lines = Feed(tables, "system_billing_detail", job_dir, monitors.REVENUE_INPUTS)
    return _run_stream_to_completion(
        monitors.build_billed_revenue_stream(
            lines.stream(), job_dir / "daily_revenue", rules
        ),
        lines,
    )


def stream_duplicate_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a bill's component is charged a second time."""
    tables = Tables(spark, data_dir)
    job_dir = OutputFolder.of(spark, out_dir, "stream_duplicate_alerts").location
    lines = Feed(tables, "system_billing_detail", job_dir, alerts.POSTING_COLUMNS)
    return _run_stream_to_completion(
        alerts.build_duplicate_alert_stream(lines.stream(), job_dir / "alerts"), lines
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Monitor data quality and late arrivals in the usage stream by day and retailer."""
    tables = Tables(spark, data_dir)
    job_dir = OutputFolder.of(spark, out_dir, "stream_quality_monitor").location
    usage = Feed(tables, "monthly_consumption", job_dir)
    return _run_stream_to_completion(
        monitors.build_usage_quality_stream(
            usage.stream(), tables.connections, job_dir / "daily_quality", rules
        ),
        usage,
    )


def _run_stream_to_completion(job: StreamingUpsert, *feeds: Feed) -> DataFrame:
    """Process all feed batches and return the target table. The query restarts from its checkpoint between batches."""
    for _ in zip_longest(*[feed.deliveries() for feed in feeds]):
        job.catch_up()
    return job.table.read()

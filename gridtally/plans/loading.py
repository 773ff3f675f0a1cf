"""Usage and master data ingestion: parsing, quarantine, validated publishing and late-arriving changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.digests import row_hash
from gridtally.functions.logic import is_distinct_from
from gridtally.functions.money import QUANTITY_TOTAL_TYPE
from gridtally.operators import changes, rating, screening
from gridtally.operators.joins import broadcast_if_small, join_null_safe
from gridtally.operators.records import union_by_name
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import run_concurrently, materialize
from gridtally.sources import schemas
from gridtally.sources.arrivals import split_into_arrival_batches
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables
from gridtally.sources.upserts import (
    WRITE_ORDER_COLUMN,
    UpsertTable,
    keep_all,
    last_write_wins,
)
from gridtally.sources.usage_files import parse_usage_lines


def ingest_consumption_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse retailers' CSV usage lines into a typed table and quarantine invalid lines with a rejection reason.

    Returns all rows from both tables. The load is idempotent: previously loaded lines are skipped.
    """
    folder = OutputFolder.of(spark, out_dir, "ingest_consumption_csv")
    parsed = materialize(parse_usage_lines(Tables(spark, data_dir).usage_file_lines))

    def load(table_name: str, lines: DataFrame) -> DataFrame:
        table = UpsertTable(folder.location / table_name, lines.schema, keep_all)
        table.upsert(lines.join(table.read(), "line_id", "left_anti"))
        return table.read()

    valid = parsed.filter(F.isnull("reason")).select(
        "line_id", "file_name", *schemas.USAGE_RECORD.names
    )
    invalid = parsed.filter(F.isnotnull("reason")).select(
        *schemas.USAGE_FILE_LINES.names, "reason"
    )
    loaded = union_by_name(
        *run_concurrently(
            spark, partial(load, "usage", valid), partial(load, "quarantine", invalid)
        )
    )
    return loaded.select(
        "line_id",
        "file_name",
        F.isnull("reason").alias("accepted"),
        *schemas.USAGE_RECORD.names
    )


def quarantine_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate current usage for rating and return the quarantined rows with their rejection reasons.

    Accepted and quarantined rows are partitions of a single write, so each row lands in exactly one of them.
    """
    tables = Tables(spark, data_dir)
    screened = screening.screen_usage(
        stages.rated_bills(tables), tables.retailers, rules
    )
    disposition = F.when(screening.passes_screening(), "accepted").otherwise(
        "quarantined"
    )
    classified = screened.select(
        *schemas.USAGE.names, "reasons", disposition.alias("disposition")
    )
    folder = OutputFolder.of(spark, out_dir, "quarantine_usage")
    stored = folder.write(Output("usage", classified, partition_by=["disposition"]))
    quarantined = stored.filter("disposition = 'quarantined'")
    return quarantined.select(
        "consumption_id", "icp_id", "billing_month", "received_at", "reasons"
    )


def publish_if_valid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each retailer's monthly usage batch only if all of its rows are valid.

    Writes the batch check results, failed rows and published usage, then marks the output folder as complete.
    Returns each batch's result with the row count and kWh total read back from the published table.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "publish_if_valid")
    columns = [*schemas.USAGE.names, "retailer_id"]
    usage = materialize(
        rating.get_billable_usage(tables.usage, tables.connections).select(*columns)
    )

    folder.begin()
    batch_results, _ = folder.write_all(
        Output("batch_checks", screening.evaluate_batches(usage)),
        Output("failed_rows", usage.filter(screening.has_invalid_reading())),
    )
    passed = broadcast_if_small(
        batch_results.filter(F.col("batch_status") == screening.PUBLISHED)
    )
    published = folder.write(
        Output(
            "usage", join_null_safe(usage, passed, screening.BATCH_KEY).select(*columns)
        )
    )
    folder.finish()

    published_totals = published.groupBy(*screening.BATCH_KEY).agg(
        F.count("*").alias("published_rows"),
        F.sum("total_kwh").cast(QUANTITY_TOTAL_TYPE).alias("published_kwh"),
    )
    return join_null_safe(
        batch_results, published_totals, screening.BATCH_KEY, "left"
    ).fillna(0, ["published_rows"])


def upsert_consumption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert usage into the current usage table, batched by arrival quarter, and return the updated table."""
    usage = Tables(spark, data_dir).usage
    folder = OutputFolder.of(spark, out_dir, "upsert_consumption")
    table = UpsertTable(
        folder.location / "current_usage",
        changes.aggregate_usage_receipts(usage).schema,
        changes.merge_receipts,
    )
    batches = list(
        split_into_arrival_batches(usage, "quarter", table.applied_batches()).items()
    )
    # Replay the last batch to simulate a retry. The upsert is idempotent, so the batch is applied only once.
    for batch_name, batch in batches + batches[-1:]:
        table.upsert(changes.aggregate_usage_receipts(batch), batch_name)
    return table.read().drop("receipts")


def merge_icp_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored connection register in monthly batches and return it.

    The latest correction by change time takes precedence, regardless of arrival order.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "merge_icp_corrections")
    register = UpsertTable(
        folder.location / "icp_master",
        schemas.CORRECTIONS,
        lambda df: changes.get_latest_corrections(df, WRITE_ORDER_COLUMN),
    )
    null_metadata = dict.fromkeys(
        ["correction_id", "changed_at", "received_at"], F.lit(None)
    )
    snapshot = tables.connections.distinct().withColumns(
        null_metadata | {"is_delete": F.lit(False)}
    )
    register.upsert_source(snapshot, "register", tables.fingerprint("icp_master"))
    for batch_name, batch in split_into_arrival_batches(
        tables.corrections, "month", register.applied_batches()
    ).items():
        register.upsert(changes.get_latest_corrections(batch), batch_name)
    current_connections = register.read().filter(~F.col("is_delete"))
    return current_connections.select(
        *schemas.CONNECTIONS.names, F.col("correction_id").alias("last_correction_id")
    )


def rerate_corrected_connections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-rate only the stored bills of corrected connections and return the adjustments.

    Bills rated from the uncorrected register are upserted first: a full load on the first run, then only bills that
    are new or whose usage, connection or rates have changed. The ``basis`` row hash is used to detect changes.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "rerate_corrected_connections")
    columns = rating.STORED_BILL_COLUMNS
    uncorrected = stages.rated_bills(tables).select(
        *columns, row_hash(columns).alias("basis")
    )
    bills_table = UpsertTable(
        folder.location / "expected_bills",
        uncorrected.schema,
        last_write_wins("consumption_id"),
    )
    stored_hashes = bills_table.read().select(
        "consumption_id", F.col("basis").alias("stored_basis")
    )
    changed = uncorrected.join(stored_hashes, "consumption_id", "left").filter(
        is_distinct_from("basis", "stored_basis")
    )
    bills_table.upsert_source(
        changed, "uncorrected", tables.fingerprint(*stages.RATING_TABLES)
    )

    rerated = materialize(
        changes.rerate_bills(bills_table.read(), tables.corrections, tables.prices)
    )
    # Write the adjustments first: they cannot be recomputed once the bills are updated.
    adjustments = folder.write(Output("adjustments", changes.adjustments(rerated)))
    bills_table.upsert(rerated)
    return adjustments

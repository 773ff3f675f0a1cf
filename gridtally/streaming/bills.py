"""Streaming upserts that maintain the expected charge and reconciliation status of each bill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.components import QUANTITY_COLUMNS
from gridtally.functions.logic import first_matching_label
from gridtally.operators.rating import (
    attach_rates,
    add_bill_totals,
    enrich_usage,
    rate_usage,
)
from gridtally.operators.reconciliation import (
    PASS,
    REVIEW,
    billed_minus_expected,
    is_within_tolerance,
)
from gridtally.operators.records import current_usage, union_by_name
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.locations import Location
from gridtally.sources.upserts import UpsertTable, last_write_wins
from gridtally.streaming.sink import StreamingUpsert

EXPECTED_CHARGES_SCHEMA = """
    consumption_id string, received_at timestamp_ntz, icp_id string, retailer_id string, billing_month string,
    price_year int, expected_delivery_charge_unrounded decimal(23,8), expected_delivery_charge decimal(18,2)
"""
BILL_STATUSES_SCHEMA = """
    consumption_id string, expected_delivery_charge_unrounded decimal(23,8),
    system_billed_amount_unrounded decimal(23,8), billing_variance_unrounded decimal(23,8),
    bill_status string, days_to_bill int
"""

_RATING_INPUTS = ("icp_id", "billing_period_start", *QUANTITY_COLUMNS)


def expected_charges(
    usage: DataFrame, connections: DataFrame, prices: DataFrame, target: Location
) -> StreamingUpsert:
    """Rate a usage stream and upsert the expected charge for each bill.

    The query is stateless: the upsert keeps the row with the latest ``received_at``, regardless of arrival order.
    """
    table = UpsertTable(
        target, StructType.fromDDL(EXPECTED_CHARGES_SCHEMA), current_usage
    )
    return StreamingUpsert(
        usage, table, lambda batch_df: rate_usage(batch_df, connections, prices)
    )


def bill_statuses(
    usage: DataFrame,
    statements: DataFrame,
    connections: DataFrame,
    prices: DataFrame,
    target: Location,
    rules: Rules = DEFAULT_RULES,
) -> StreamingUpsert:
    """Reconcile the usage and statement streams and upsert the status of each bill.

    A stream-stream join would not emit an unmatched bill until the watermark passed. Instead, both streams are
    unioned into one stateful aggregation, and every bill updated by a micro-batch is re-rated and upserted.
    """
    events = union_by_name(
        usage.select(
            "consumption_id", "received_at", F.struct(*_RATING_INPUTS).alias("reading")
        ),
        statements.select(
            "consumption_id", "issued_at", "system_billed_amount_unrounded"
        ),
    )
    bill_state = events.groupBy("consumption_id").agg(
        F.max_by("reading", "received_at").alias("reading"),
        F.min("received_at").alias("first_received_at"),
        F.max("issued_at").alias("issued_at"),
        F.max("system_billed_amount_unrounded").alias("system_billed_amount_unrounded"),
    )
    status_conditions = {
        "AWAITING_BILL": F.isnull("issued_at"),
        "AWAITING_USAGE": F.isnull("first_received_at"),
        PASS: is_within_tolerance(billed_minus_expected(), rules),
    }
    result_columns = {
        "billing_variance_unrounded": billed_minus_expected(),
        "bill_status": first_matching_label(status_conditions, REVIEW),
        "days_to_bill": F.datediff("issued_at", "first_received_at"),
    }

    def reconcile_batch(batch_df: DataFrame) -> DataFrame:
        bills = enrich_usage(
            batch_df.select("*", "reading.*"), connections, ["price_category_code"]
        )
        return add_bill_totals(attach_rates(bills, prices)).withColumns(result_columns)

    table = UpsertTable(
        target,
        StructType.fromDDL(BILL_STATUSES_SCHEMA),
        last_write_wins("consumption_id"),
    )
    return StreamingUpsert(bill_state, table, reconcile_batch, cache_batches=True)

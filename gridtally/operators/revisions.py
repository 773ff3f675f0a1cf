"""Detect implausible readings, revised usage and bills based on superseded readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.charges import is_known_component, quantity_array
from gridtally.functions.logic import first_matching_label
from gridtally.functions.money import QUANTITY_TOTAL_TYPE, cents, cast_money, total
from gridtally.functions.slots import aggregate_per_slot, with_slots
from gridtally.operators.joins import lookup, materialize_for_lookup, prefilter
from gridtally.operators.ordering import add_running_totals
from gridtally.operators.rating import attach_rates, add_bill_totals, enrich_usage
from gridtally.operators.records import current_usage
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize

_BILL_KEY = ["consumption_id"]
_MIN_READINGS = 3
_MILLIONTHS = 1_000_000
_BUCKET_WIDTH = 0.01


def revised_bills(usage: DataFrame) -> DataFrame:
    """Return the ids of bills with more than one usage version."""
    revision_flags = usage.groupBy(*_BILL_KEY).agg(
        (F.min("received_at") < F.max("received_at")).alias("is_revised")
    )
    return materialize_for_lookup(
        revision_flags.filter("is_revised").select(*_BILL_KEY)
    )


def get_revised_usage(usage: DataFrame) -> DataFrame:
    """Return all usage rows for the :func:`revised_bills`, including duplicates."""
    revised_ids = revised_bills(usage)
    return lookup(
        prefilter(usage, revised_ids, _BILL_KEY), revised_ids, _BILL_KEY, "left_semi"
    )


def usage_revision_impact(
    usage: DataFrame, connections: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the change in kWh and expected revenue (latest minus first usage version) per retailer and month.

    Each bill is attributed to the retailer and month of its latest version, and contributes to a change only if the
    value is non-null in both versions.
    """

    def compute_delta(column: str) -> Column:
        return F.max_by(column, "received_at") - F.min_by(column, "received_at")

    versions = add_bill_totals(
        attach_rates(enrich_usage(get_revised_usage(usage), connections), prices)
    )
    bill_deltas = versions.groupBy("consumption_id").agg(
        *[
            F.max_by(column, "received_at").alias(column)
            for column in ("retailer_id", "billing_month")
        ],
        compute_delta("total_kwh").alias("kwh"),
        cast_money(compute_delta("expected_delivery_charge_unrounded")).alias(
            "revenue"
        ),
    )
    revenue_delta = F.col("revenue")
    return bill_deltas.groupBy("retailer_id", "billing_month").agg(
        F.count("*").alias("revised_bills"),
        total("kwh").cast(QUANTITY_TOTAL_TYPE).alias("kwh_change"),
        cents(total(revenue_delta, revenue_delta > 0)).alias("revenue_added"),
        cents(total(-revenue_delta, revenue_delta < 0)).alias("revenue_removed"),
        cents(total(revenue_delta)).alias("revenue_change"),
    )


def detect_superseded_readings(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """Return bills whose six billed quantities match an earlier usage version but not the current one.

    ``revised_before_billing`` is true if the current version arrived before billing, so the billing system missed it.
    If a component was billed more than once, its maximum quantity is used. Few bills are revised, so lines and
    usage for unrevised bills are filtered out at the scan.
    """
    revised_ids = revised_bills(usage)
    billed_quantities = (
        with_slots(
            prefilter(lines, revised_ids, _BILL_KEY).filter(is_known_component())
        )
        .groupBy("consumption_id")
        .agg(
            aggregate_per_slot("max(system_quantity) {slot}").alias("billed"),
            F.min("posted_at").alias("billed_at"),
        )
    )
    billed_version_at = F.when(
        quantity_array() == F.col("billed"), F.col("received_at")
    )
    return (
        lookup(
            prefilter(usage, revised_ids, _BILL_KEY),
            billed_quantities,
            _BILL_KEY,
            "inner",
        )
        .groupBy("consumption_id", "billed_at")
        .agg(
            F.max(billed_version_at).alias("billed_version_at"),
            F.max_by("total_kwh", billed_version_at).alias("billed_version_kwh"),
            F.max("received_at").alias("current_version_at"),
            F.max_by("total_kwh", "received_at").alias("current_version_kwh"),
        )
        .filter("billed_version_at < current_version_at")
        .withColumn(
            "revised_before_billing", F.col("current_version_at") < F.col("billed_at")
        )
    )


def implausible_usage(usage: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return current readings that are ``ZERO``, or ``LOW`` or ``HIGH`` by more than ``rules.plausible_usage_factor``.

    The baseline, ``usual_kwh``, is the connection's median daily usage times the reading's days, so it is robust to
    outliers. Readings without a positive day count or with a negative total are excluded. Connections with fewer than
    three readings or a median of zero are skipped. The median is exact, using the lower middle value for even counts.
    """
    kwh = F.col("total_kwh")
    days = F.col("icp_days")
    factor = F.lit(rules.plausible_usage_factor)
    columns = ("consumption_id", "icp_id", "billing_month", "icp_days", "total_kwh")
    valid_usage = current_usage(usage).filter((days > 0) & (kwh >= 0))
    scaled_daily_kwh = F.call_function("div", _MILLIONTHS * kwh, days).alias("daily")
    readings = materialize(valid_usage.select(*columns, scaled_daily_kwh))
    medians = _compute_daily_medians(readings).filter(
        (F.col("readings") >= _MIN_READINGS) & (F.col("median") > 0)
    )
    baseline = (F.col("median") * days / _MILLIONTHS).cast(QUANTITY_TOTAL_TYPE)
    finding = first_matching_label(
        {
            "ZERO": kwh == 0,
            "LOW": kwh * factor < baseline,
            "HIGH": kwh > baseline * factor,
        }
    )
    joined = lookup(readings, medians, ["icp_id"], "inner")
    return joined.select(
        *columns, baseline.alias("usual_kwh"), finding.alias("finding")
    ).filter(F.isnotnull("finding"))


def _compute_daily_medians(readings: DataFrame) -> DataFrame:
    """Compute the ``median`` of ``daily`` and the number of ``readings`` per ``icp_id``.

    Values are sorted within logarithmic buckets about 1% wide, which reduces skew from connections with many readings.
    """
    counts = readings.groupBy("icp_id", "daily").agg(F.count("*").alias("readings"))
    bucketed = counts.withColumn("bucket", F.floor(F.log1p("daily") / _BUCKET_WIDTH))
    return (
        add_running_totals(bucketed, ["icp_id"], "bucket", "daily", ["readings"])
        .filter(2 * F.col("readings_so_far") >= F.col("readings_overall"))
        .groupBy("icp_id")
        .agg(
            F.min("daily").cast("decimal(19,0)").alias("median"),
            F.max("readings_overall").alias("readings"),
        )
    )

"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridtally.components import BAND_COLUMNS

_TEXT = StringType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DATE, _TIME = DateType(), TimestampNTZType()
_QUANTITY = DecimalType(12, 3)
_RATE = DecimalType(10, 5)
_MONEY = DecimalType(23, 8)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


PRICE_SCHEDULE = StructType(
    _fields(
        price_year=_INT,
        effective_from=_DATE,
        effective_to=_DATE,
        connection_group=_TEXT,
        control_type=_TEXT,
        price_category_code=_TEXT,
        component_name=_TEXT,
        component_code=_TEXT,
        distribution_price=_RATE,
        pass_through_recoverable_price=_RATE,
        transmission_price=_RATE,
        delivery_price=_RATE,
        unit=_TEXT,
        source=_TEXT,
    )
)

PRICE_DRAFTS = StructType(_fields(draft_id=_LONG, line_no=_INT) + PRICE_SCHEDULE.fields)

RETAILERS = StructType(
    _fields(
        retailer_id=_TEXT,
        retailer_name=_TEXT,
        billing_frequency=_TEXT,
        active_flag=_FLAG,
        data_origin=_TEXT,
    )
)

CONNECTIONS = StructType(
    _fields(
        icp_id=_TEXT,
        retailer_id=_TEXT,
        connection_group=_TEXT,
        control_type=_TEXT,
        price_category_code=_TEXT,
        region=_TEXT,
        connection_start_date=_DATE,
        connection_end_date=_DATE,
        status=_TEXT,
        data_origin=_TEXT,
    )
)

CORRECTIONS = StructType(
    _fields(correction_id=_LONG, is_delete=_FLAG)
    + CONNECTIONS.fields
    + _fields(changed_at=_TIME, received_at=_TIME)
)

# A usage record as submitted by a retailer; `received_at` is added at ingestion.
USAGE_RECORD = StructType(
    _fields(
        consumption_id=_TEXT,
        icp_id=_TEXT,
        billing_month=_TEXT,
        billing_period_start=_DATE,
        billing_period_end=_DATE,
        icp_days=_INT,
        **dict.fromkeys(BAND_COLUMNS, _QUANTITY),
        total_kwh=_QUANTITY,
        data_origin=_TEXT,
    )
)

USAGE = StructType(USAGE_RECORD.fields + _fields(received_at=_TIME))

USAGE_FILE_LINES = StructType(
    _fields(line_id=_LONG, file_name=_TEXT, line_no=_INT, raw_line=_TEXT)
)

BILLED_LINES = StructType(
    _fields(
        system_line_id=_TEXT,
        consumption_id=_TEXT,
        icp_id=_TEXT,
        retailer_id=_TEXT,
        billing_month=_TEXT,
        component_name=_TEXT,
        applied_price_category_code=_TEXT,
        applied_price_year=_INT,
        system_component_code=_TEXT,
        system_quantity=_QUANTITY,
        system_delivery_price=_RATE,
        system_charge_unrounded=_MONEY,
        line_note=_TEXT,
        posted_at=_TIME,
    )
)

STATEMENTS = StructType(
    _fields(
        consumption_id=_TEXT,
        icp_id=_TEXT,
        retailer_id=_TEXT,
        billing_month=_TEXT,
        system_billed_amount_unrounded=_MONEY,
        system_line_count=_INT,
        system_billed_amount=DecimalType(18, 2),
        issued_at=_TIME,
    )
)

REBILL_LINES = StructType(
    _fields(
        rebill_line_id=_LONG,
        consumption_id=_TEXT,
        rebill_no=_INT,
        component_name=_TEXT,
        applied_price_category_code=_TEXT,
        applied_price_year=_INT,
        system_quantity=_QUANTITY,
        system_delivery_price=_RATE,
        system_charge_unrounded=_MONEY,
        posted_at=_TIME,
    )
)

AUDITS = StructType(
    _fields(
        consumption_id=_TEXT,
        audited_exception_type=_TEXT,
        audited_financial_impact=DecimalType(20, 5),
        auditor_note=_TEXT,
        audited_at=_TIME,
    )
)

# Input table schemas, keyed by file or directory name.
TABLES = {
    "price_schedule": PRICE_SCHEDULE,
    "price_drafts": PRICE_DRAFTS,
    "retailer_master": RETAILERS,
    "icp_master": CONNECTIONS,
    "icp_corrections": CORRECTIONS,
    "monthly_consumption": USAGE,
    "consumption_csv_lines": USAGE_FILE_LINES,
    "system_billing_detail": BILLED_LINES,
    "system_billing": STATEMENTS,
    "rebill_detail": REBILL_LINES,
    "audited_bills": AUDITS,
}

# Default values for columns that an input CSV file may omit. Without arrival timestamps, all rows are treated
# as having arrived at the same time.
OPTIONAL_COLUMNS = {
    **dict.fromkeys(["received_at", "issued_at", "posted_at"], "1970-01-01"),
    **dict.fromkeys(["source", "line_note", "auditor_note"]),
}

# Columns that must not be null in the control run's input tables.
NON_NULLABLE_COLUMNS = {
    "price_schedule": [
        name for name in PRICE_SCHEDULE.names if name not in ("effective_to", "source")
    ],
    "retailer_master": ["retailer_id"],
    "icp_master": ["icp_id"],
    "monthly_consumption": ["consumption_id", "icp_id", "billing_month"],
    "system_billing": ["consumption_id", "icp_id", "billing_month"],
    "system_billing_detail": [
        "system_line_id",
        "consumption_id",
        "icp_id",
        "billing_month",
        "component_name",
    ],
}

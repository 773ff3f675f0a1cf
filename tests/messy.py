"""Generate a test extract with worst-case data quality. All data is synthetic and deliberately corrupted."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from gridtally.components import BAND_COLUMNS
from gridtally.operators.root_causes import CAUSE_FLAGS
from gridtally.rules import DEFAULT_RULES
from tests.extracts import CATEGORY_YEARS, TABLES, Extract, update_billed_line

# Non-nullable columns. Nulls are injected into all other columns of these tables.
_REQUIRED_COLUMNS = {
    "retailers": {"retailer_id"},
    "connections": {"icp_id"},
    "corrections": {
        "correction_id",
        "is_delete",
        "icp_id",
        "changed_at",
        "received_at",
    },
    "usage": {"consumption_id", "icp_id", "billing_month", "received_at"},
    "billed_lines": {
        "system_line_id",
        "consumption_id",
        "icp_id",
        "billing_month",
        "component_name",
        "posted_at",
    },
    "statements": {"consumption_id", "icp_id", "billing_month", "issued_at"},
    "rebill_lines": {
        "rebill_line_id",
        "consumption_id",
        "rebill_no",
        "component_name",
        "posted_at",
    },
    "audits": {"consumption_id", "audited_exception_type", "audited_at"},
}
_REDELIVERED_TABLES = (
    "connections",
    "corrections",
    "usage",
    "billed_lines",
    "statements",
    "rebill_lines",
)

# Boundary values at and just above the tolerances and priority thresholds, plus rounding ties.
_ERROR_AMOUNTS = (
    "0.00001",
    "0.00001001",
    "0.01",
    "0.01000001",
    "0.015",
    "0.025",
    "5",
    "5.004",
    "5.006",
    "20",
    "20.01",
)
_NOTES = (
    "",
    " padded ",
    'said "no", twice',
    "two\nlines",
    "crlf\r\nend",
    "back\\slash\\",
    "Māori 電",
    "x" * 9000,
)


def messy(seed: int = 0) -> Extract:
    """Build about 700 bills with every fault type, nulls in nullable columns, duplicates and random row order."""
    rng, extract = random.Random(seed), Extract()
    for index in range(40):
        icp_id = rng.choice(["C", "c", "É", "C "]) + str(index)
        category = rng.choice([*CATEGORY_YEARS, *DEFAULT_RULES.categories])
        _add_random_connection(extract, rng, icp_id, category, index)
        for month in DEFAULT_RULES.months:
            for meter in range(12 if index == 0 else rng.random() < 0.85):
                _add_random_bill(extract, rng, icp_id, category, month, meter)
    _add_drafts(extract, rng)

    for table, required_columns in _REQUIRED_COLUMNS.items():
        nullable_columns = [
            column
            for column in TABLES[table][1].names
            if column not in required_columns
        ]
        for row in getattr(extract, table):
            null_probability = 1 if rng.random() < 0.01 else 0.01
            row.update(
                {
                    column: None
                    for column in nullable_columns
                    if rng.random() < null_probability
                }
            )
    for table in _REDELIVERED_TABLES:
        rows = getattr(extract, table)
        rows.extend(rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20)
        rng.shuffle(rows)
    return extract


def _add_random_connection(
    extract: Extract, rng: random.Random, icp_id: str, category: str, index: int
) -> None:
    def random_date() -> date:
        return date(2025, 1, 1) + timedelta(days=rng.randrange(560))

    edge_cases = [
        {"price_category_code": category.lower()},
        {"price_category_code": None},
        {"retailer_id": "R9"},
        {"retailer_id": None},
        {"control_type": "Other"},
        {"data_origin": "simulated"},
        {"connection_start_date": random_date()},
        {"connection_start_date": None, "connection_end_date": random_date()},
        {"connection_start_date": random_date(), "connection_end_date": random_date()},
    ]
    if index % 19 != 18:
        overrides = edge_cases[index // 2 % len(edge_cases)] if index % 2 else {}
        extract.connect(icp_id, category, rng.choice(["R1", "R1", "R2"])).update(
            overrides
        )
    for _ in range(rng.choice([0, 0, 1, 4])):
        changed_at = datetime(2026, rng.randint(1, 3), 1)
        received_at = changed_at + timedelta(
            days=rng.randrange(70), microseconds=rng.randrange(2)
        )
        target_icp_id = rng.choice([icp_id] * 5 + [f"new {icp_id}"])
        extract.correct(
            target_icp_id,
            changed_at,
            received_at,
            rng.choice([None, category, "GUN"]),
            rng.choice(["R1", "R3"]),
        )


def _add_random_bill(
    extract: Extract,
    rng: random.Random,
    icp_id: str,
    category: str,
    month: str,
    meter: int,
) -> None:
    mid_month = date.fromisoformat(f"{month}-15")
    kwh = [
        Decimal(rng.choice([0, 125, *[rng.randrange(300_000)] * 8])) / 1000
        for _ in BAND_COLUMNS
    ]
    period = (
        (mid_month, mid_month + timedelta(days=30)) if rng.random() < 0.15 else None
    )
    usage = extract.read(
        icp_id, month, kwh, period, consumption_id=f"{icp_id}-{month}-{meter}"
    )
    consumption_id = usage["consumption_id"]

    if rng.random() < 0.97:
        pricing_overrides = rng.choice(
            [{"category": "GUC"}, {"year": 2025}] + [{}] * 12
        )
        lines = extract.charge(usage, **{"category": category} | pricing_overrides)
        amount_due = sum(line["system_charge_unrounded"] for line in lines)
        for _ in range(rng.choice([0, 0, 0, 1, 1, 3])):
            _corrupt_line(extract, rng, rng.choice(lines))
        if rng.random() < 0.97:
            extract.state(consumption_id)[
                "system_billed_amount_unrounded"
            ] += rng.choice([Decimal("1e-8"), 3] + [0] * 40)
        if rng.random() < 0.05:
            dropped_lines = rng.choice([lines, lines[:1], lines[2:3]])
            extract.billed_lines = [
                line for line in extract.billed_lines if line not in dropped_lines
            ]
        for rebill_no in range(1, rng.choice([1] * 6 + [2, 3])):
            extract.rebill(
                consumption_id,
                rebill_no,
                *rng.choice(
                    [
                        (amount_due - 1, 1),
                        (amount_due, None),
                        (amount_due, "0.01"),
                        (amount_due, 2),
                        (None,),
                    ]
                ),
            )
    if rng.random() < 0.3:
        exception_type = rng.choice(
            [*CAUSE_FLAGS, "WRONG_RATE", "NO_ISSUE", "NO_ISSUE"]
        )
        audited_at = datetime(
            2026, rng.randint(1, 4), 1, microsecond=rng.choice([0, 123456])
        )
        audit = extract.audit(
            rng.choice([consumption_id] * 20 + [f"{consumption_id}?"]),
            exception_type,
            rng.choice(["0", "0.01", "5"]),
            audited_at,
        )
        audit["auditor_note"] = rng.choice(_NOTES)
    if rng.random() < 0.25:
        _corrupt_usage(extract, rng, usage)


def _corrupt_line(extract: Extract, rng: random.Random, line: dict) -> None:
    posted_at = line["posted_at"] + timedelta(days=rng.choice([-1, 0, 40]))
    match rng.randrange(8):
        case 0 | 1:
            line["system_charge_unrounded"] += Decimal(
                rng.choice(_ERROR_AMOUNTS)
            ) * rng.choice([1, -1])
        case 2:
            update_billed_line(
                line,
                system_quantity=line["system_quantity"]
                + rng.choice([Decimal("0.001"), 2]),
            )
        case 3:
            update_billed_line(
                line,
                system_delivery_price=line["system_delivery_price"]
                + Decimal("0.01234"),
            )
        case 4:
            for day_offset in range(rng.choice([1, 1, 4])):
                extract.post(line, posted_at=posted_at - timedelta(days=day_offset))
        case 5:
            for _ in range(rng.randint(1, 2)):
                extract.post(
                    line,
                    component_name="Manual Adjustment",
                    applied_price_year=None,
                    posted_at=posted_at,
                )
        case 6:
            line["component_name"] = rng.choice(
                [line["component_name"].upper(), line["component_name"] + " "]
            )
        case 7:
            line.update(
                rng.choice(
                    [
                        {"billing_month": "2025-13"},
                        {"icp_id": "nowhere"},
                        {"retailer_id": "R2"},
                    ]
                )
            )


def _corrupt_usage(extract: Extract, rng: random.Random, usage: dict) -> None:
    period_start = usage["billing_period_start"]
    fault = rng.choice(
        [
            {"peak_kwh": Decimal(-400), "off_peak_kwh": Decimal("-0.001")},
            {
                "total_kwh": usage["total_kwh"]
                + rng.choice([Decimal("0.001"), Decimal("0.002")])
            },
            {"icp_days": rng.choice([0, -3, 45])},
            {"billing_period_end": period_start - timedelta(days=5)},
            {"billing_period_start": date(2016, 1, 1)},
            {"billing_period_end": date(2036, 1, 1)},
            {
                "billing_month": rng.choice(
                    ["2026-04", "2025-04", "2026-4", "June", "2031-01"]
                )
            },
            {"icp_id": rng.choice(["nowhere", extract.usage[0]["icp_id"]])},
            {"consumption_id": usage["consumption_id"] + " "},
            dict.fromkeys([*BAND_COLUMNS, "total_kwh"], Decimal(0)) | {"icp_days": 0},
            dict.fromkeys(BAND_COLUMNS, Decimal("999999999.999")),
        ]
    )
    if rng.random() < 0.5:
        usage.update(fault)
    else:
        revised_at = usage["received_at"] + rng.choice(
            [timedelta(microseconds=1), timedelta(-1), timedelta(100)]
        )
        extract.usage.append(usage | fault | {"received_at": revised_at})


def _add_drafts(extract: Extract, rng: random.Random) -> None:
    faults = [
        {"unit": "$/kwh"},
        {"component_name": "Peek"},
        {"price_category_code": "EVF"},
        {"price_year": 2062},
        {"component_code": "LUN-DAY"},
        {"effective_from": date(2026, 3, 31)},
        {"effective_to": date(2026, 4, 1)},
        *[
            {column: None}
            for column in TABLES["prices"][1].names
            if column != "price_year"
        ],
    ]
    for draft_id, fault in enumerate(faults, start=10):
        for row in rng.sample(extract.draft(draft_id), rng.choice([1, 3, 48])):
            row.update(fault)
    for draft_id, price_change in enumerate(["0", "0.00001", "-0.01"], start=1):
        extract.draft(draft_id, price_change)
    extract.draft(4)[0]["transmission_price"] += Decimal("0.0001")
    extract.draft(5)[0]["transmission_price"] += Decimal("0.00011")
    extract.drafts.append(extract.draft(6)[24] | {"line_no": 49})
    extract.drafts.remove(extract.draft(7)[30])

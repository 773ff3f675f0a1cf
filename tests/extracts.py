"""Plain-Python builders for small billing extracts. All names, rates and readings are synthetic."""

import calendar
import itertools
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridtally.components import BAND_COLUMNS, COMPONENTS
from gridtally.rules import DEFAULT_RULES
from gridtally.sources import schemas

# Maps each table attribute of `Extract` to its file name and schema.
TABLES = {
    "prices": ("price_schedule", schemas.PRICE_SCHEDULE),
    "drafts": ("price_drafts", schemas.PRICE_DRAFTS),
    "retailers": ("retailer_master", schemas.RETAILERS),
    "connections": ("icp_master", schemas.CONNECTIONS),
    "corrections": ("icp_corrections", schemas.CORRECTIONS),
    "usage": ("monthly_consumption", schemas.USAGE),
    "usage_file_lines": ("consumption_csv_lines", schemas.USAGE_FILE_LINES),
    "billed_lines": ("system_billing_detail", schemas.BILLED_LINES),
    "statements": ("system_billing", schemas.STATEMENTS),
    "rebill_lines": ("rebill_detail", schemas.REBILL_LINES),
    "audits": ("audited_bills", schemas.AUDITS),
}

# Price years by category. The nth category is charged n times the base rates.
CATEGORY_YEARS = {
    "LUN": (2024, 2025, 2026),
    "LUC": (2024, 2025, 2026),
    "GUN": (2024, 2025, 2026),
    "GUC": (2024, 2025, 2026),
    "NST": (2024, 2025),
    "EVF": (2026,),
}
BASE_RATES = {
    "DAY": "1",
    "WE": "0.05",
    "PK": "0.2",
    "SD": "0.1",
    "LO": "0.02",
    "ZR": "0",
}
YEAR_FACTORS = {2024: "0.9", 2025: "1", 2026: "1.1"}


class Extract:
    """Input tables held as lists of dicts. Methods add valid rows, which tests can modify to inject errors.

    The default bill is for June 2025 on plan LUN with 100 kWh per band: $30 in fixed and $37 in usage charges.
    """

    def __init__(self) -> None:
        for table in TABLES:
            setattr(self, table, [])
        self._serial = itertools.count(1)
        self.prices = [
            row
            for code, years in CATEGORY_YEARS.items()
            for y in years
            for row in make_rate_rows(code, y)
        ]
        for number in (1, 2, 3):
            self.retailers.append(
                {
                    "retailer_id": f"R{number}",
                    "retailer_name": f"Retailer {number}",
                    "data_origin": "Simulated",
                }
            )

    def connect(
        self,
        icp_id: str,
        category: str | None = "LUN",
        retailer: str | None = "R1",
        **overrides,
    ) -> dict:
        """Add a connection to the ICP master table."""
        return _append_row(
            self.connections, _make_connection(icp_id, category, retailer) | overrides
        )

    def read(
        self,
        icp_id: str,
        month: str = "2025-06",
        kwh=(100,) * 5,
        period=None,
        **overrides,
    ) -> dict:
        """Add a usage row covering ``period``, or the whole month by default."""
        year, month_num = map(int, month.split("-"))
        start, end = period or (
            date(year, month_num, 1),
            date(year, month_num, calendar.monthrange(year, month_num)[1]),
        )
        kwh_by_band = dict(zip(BAND_COLUMNS, map(Decimal, kwh)))
        row = {
            "consumption_id": f"{icp_id}-{month}",
            "icp_id": icp_id,
            "billing_month": month,
            "billing_period_start": start,
            "billing_period_end": end,
            "icp_days": (end - start).days + 1,
            **kwh_by_band,
            "total_kwh": sum(kwh_by_band.values()),
            "data_origin": "Simulated",
            "received_at": datetime.combine(end + timedelta(days=2), time(9)),
        }
        return _append_row(self.usage, row | overrides)

    def charge(
        self, usage: dict, category: str = "LUN", year: int | None = None
    ) -> list[dict]:
        """Add the six billed lines for a usage row. ``year`` defaults to the price year of the period start."""
        start = usage["billing_period_start"]
        rates = make_rate_rows(category, year or start.year - (start.month < 4))
        return [
            self.post(
                {
                    key: usage[key]
                    for key in ("consumption_id", "icp_id", "billing_month")
                },
                retailer_id="R1",
                component_name=component.name,
                applied_price_category_code=category,
                applied_price_year=rate["price_year"],
                system_component_code=rate["component_code"],
                system_quantity=Decimal(usage[component.usage_column]),
                system_delivery_price=rate["delivery_price"],
                system_charge_unrounded=usage[component.usage_column]
                * rate["delivery_price"],
                posted_at=usage["received_at"] + timedelta(days=3),
            )
            for component, rate in zip(COMPONENTS, rates)
        ]

    def post(self, template: dict, **overrides) -> dict:
        """Add a billed line copied from ``template``, with a new line ID."""
        return _append_row(
            self.billed_lines,
            template | {"system_line_id": f"L{next(self._serial):05d}"} | overrides,
        )

    def state(self, consumption_id: str, **overrides) -> dict:
        """Add a statement that reconciles with the bill's current lines, deduplicated by line ID."""
        lines = {
            line["system_line_id"]: line
            for line in self.billed_lines
            if line["consumption_id"] == consumption_id
        }
        first_line = next(iter(lines.values()))
        amount = sum(
            line["system_charge_unrounded"] or Decimal(0) for line in lines.values()
        )
        row = {
            key: first_line[key]
            for key in ("consumption_id", "icp_id", "retailer_id", "billing_month")
        } | {
            "system_billed_amount_unrounded": amount,
            "system_line_count": len(lines),
            "system_billed_amount": round(amount, 2),
            "issued_at": first_line["posted_at"] + timedelta(days=1),
        }
        return _append_row(self.statements, row | overrides)

    def bill(
        self,
        icp_id: str,
        month: str = "2025-06",
        category: str = "LUN",
        off_by="0",
        **usage_kwargs,
    ) -> dict:
        """Add a bill's usage row, billed lines and statement, adding ``off_by`` to the fixed charge."""
        if not any(connection["icp_id"] == icp_id for connection in self.connections):
            self.connect(icp_id, category)
        usage = self.read(icp_id, month, **usage_kwargs)
        self.charge(usage, category)[0]["system_charge_unrounded"] += Decimal(off_by)
        self.state(usage["consumption_id"])
        return usage

    def rebill(self, consumption_id: str, rebill_no: int, *charges: str | None) -> None:
        """Add a rebill with one line per charge."""
        for component, charge in zip(COMPONENTS, charges):
            line = {
                "rebill_line_id": next(self._serial),
                "consumption_id": consumption_id,
                "rebill_no": rebill_no,
                "component_name": component.name,
                "system_charge_unrounded": None if charge is None else Decimal(charge),
                "posted_at": datetime(2026, 7, rebill_no),
            }
            self.rebill_lines.append(line)

    def audit(
        self,
        consumption_id: str,
        exception_type: str,
        impact: str | None = None,
        on=datetime(2026, 1, 5),
    ) -> dict:
        """Add an audit result for a bill."""
        row = {
            "consumption_id": consumption_id,
            "audited_exception_type": exception_type,
            "audited_financial_impact": None if impact is None else Decimal(impact),
            "audited_at": on,
        }
        return _append_row(self.audits, row)

    def correct(
        self,
        icp_id: str,
        changed_at: datetime,
        received_at: datetime,
        category=None,
        retailer="R1",
    ) -> dict:
        """Add an ICP master correction. A correction without a category is a delete."""
        metadata = {
            "correction_id": next(self._serial),
            "changed_at": changed_at,
            "received_at": received_at,
        }
        payload = (
            _make_connection(icp_id, category, retailer)
            if category
            else {"icp_id": icp_id}
        )
        return _append_row(
            self.corrections, metadata | payload | {"is_delete": category is None}
        )

    def draft(self, draft_id: int, rate_increase: str = "0") -> list[dict]:
        """Add a valid price draft whose nonzero 2026 rates exceed the approved rates by ``rate_increase``."""
        rows = [
            row
            for year in (2025, 2026)
            for code in DEFAULT_RULES.categories
            for row in make_rate_rows(code, year)
        ]
        for line_no, row in enumerate(rows, start=1):
            row.update(draft_id=draft_id, line_no=line_no)
            if row["price_year"] == 2026 and row["delivery_price"]:
                row["delivery_price"] += Decimal(rate_increase)
                row["distribution_price"] += Decimal(rate_increase)
        self.drafts.extend(rows)
        return rows

    def write(self, folder: Path) -> str:
        """Write all tables as Parquet files and return the folder path."""
        folder.mkdir(exist_ok=True)
        for table, (file_name, schema) in TABLES.items():
            arrow_table = pa.Table.from_pylist(
                getattr(self, table), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, folder / f"{file_name}.parquet")
        return str(folder)


def make_rate_rows(category: str, year: int) -> list[dict]:
    """Build the six price schedule rows for a category and price year."""
    factor = (list(CATEGORY_YEARS).index(category) + 1) * Decimal(YEAR_FACTORS[year])
    return [
        {
            "price_year": year,
            "effective_from": date(year, 4, 1),
            "effective_to": date(year + 1, 3, 31) if year < 2026 else None,
            **_make_plan(category),
            "component_name": component.name,
            "component_code": f"{category}-{suffix}",
            "distribution_price": Decimal(rate) * factor * Decimal("0.7"),
            "pass_through_recoverable_price": Decimal(rate) * factor * Decimal("0.1"),
            "transmission_price": Decimal(rate) * factor * Decimal("0.2"),
            "delivery_price": Decimal(rate) * factor,
            "unit": component.price_unit,
        }
        for component, (suffix, rate) in zip(COMPONENTS, BASE_RATES.items())
    ]


def update_billed_line(line: dict, **updates) -> None:
    """Update a billed line's quantity or rate in place and recalculate its charge."""
    line.update(updates)
    line["system_charge_unrounded"] = (
        line["system_quantity"] * line["system_delivery_price"]
    )


def spotless() -> Extract:
    """Build an extract that passes every data quality check, with an audited bill for each of the five root causes."""
    extract = Extract()
    for index, category in enumerate(DEFAULT_RULES.categories):
        extract.connect(f"C{index}", category, f"R{index % 3 + 1}")
        for month in DEFAULT_RULES.months:
            extract.bill(f"C{index}", month, category)

    extract.connect("F")
    usage = {month: extract.read("F", month) for month in DEFAULT_RULES.months}
    pricing_errors = {"2025-06": {"year": 2024}, "2025-09": {"category": "LUC"}}
    lines = {
        month: extract.charge(row, **pricing_errors.get(month, {}))
        for month, row in usage.items()
    }
    update_billed_line(lines["2025-10"][0], system_quantity=Decimal(33))
    extract.post(lines["2025-11"][2])
    lines["2025-12"][1]["system_charge_unrounded"] += 4
    for row in usage.values():
        extract.state(row["consumption_id"])

    extract.audit("F-2025-05", "NO_ISSUE", "0")
    extract.audit("F-2025-06", "OLD_PRICE_APPLIED", "-6.7")
    extract.audit("F-2025-09", "WRONG_PRICE_CATEGORY", "67")
    extract.audit("F-2025-10", "INCORRECT_ICP_DAYS", "2")
    extract.audit("F-2025-11", "DUPLICATE_CONSUMPTION", "20")
    extract.audit("F-2025-12", "CALCULATION_ERROR", "4")
    return extract


def _make_plan(category: str | None) -> dict:
    code = category or "LUN"
    return {
        "connection_group": f"Group {code[0]}",
        "control_type": f"Type {code[-1]}",
        "price_category_code": category,
    }


def _make_connection(icp_id: str, category: str | None, retailer: str | None) -> dict:
    defaults = {
        "region": "North",
        "connection_start_date": date(2020, 1, 1),
        "status": "Active",
    }
    return {
        "icp_id": icp_id,
        "retailer_id": retailer,
        **_make_plan(category),
        **defaults,
        "data_origin": "Simulated",
    }


def _append_row(table: list[dict], row: dict) -> dict:
    table.append(row)
    return row

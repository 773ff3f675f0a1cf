"""Test CSV ingestion against a character-by-character reference parser.

The lines generated here are synthetic, and most are deliberately malformed.
"""

import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from gridtally.plans.loading import ingest_consumption_csv
from gridtally.sources.schemas import USAGE_RECORD
from tests.results import collect_by_key

VALID_LINE = (
    "A-1,A,2026-06,2026-06-01,2026-06-30,30,1.5,-2,0.125,,999999999.999,7,Simulated"
)
EDGE_CASE_QUOTES = (
    '""',
    '"a,b"',
    '"a""b"',
    '""""',
    'a"b',
    '"a"b',
    '"open',
    ' "a"',
    '"' + 'y""' * 7_000 + '"',
)
EDGE_CASE_STRINGS = ("", " ", "\\", "a\nb", "電", "x" * 20_000)
EDGE_CASE_DATES = (
    "2026-02-29",
    "2024-02-29",
    "2026-6-01",
    "0000-01-01",
    "2026-06-01T00",
    '"2026-06-01"',
)
EDGE_CASE_NUMBERS = (
    "+1",
    "1.",
    ".5",
    "1.2345",
    "1e3",
    " 1",
    "1\n",
    "-0",
    "007",
    "1234567890",
    "١٢",
    "NaN",
    '"12"',
    "--1",
)
EDGE_CASE_FIELDS = (
    EDGE_CASE_QUOTES + EDGE_CASE_STRINGS + EDGE_CASE_DATES + EDGE_CASE_NUMBERS
)


def split_fields(line):
    fields, current_field, state = [], "", "start"
    for char in line:
        if char == "," and state != "quoted":
            fields = [*fields, current_field]
            current_field = ""
            state = "start"
        elif char == '"':
            if state == "bare":
                raise ValueError(line)
            current_field += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            raise ValueError(line)
        else:
            current_field = current_field + char
            state = "quoted" if state == "quoted" else "bare"
    if state == "quoted":
        raise ValueError(line)
    return [*fields, current_field]


def require_digits(text, min_length, max_length):
    if not (min_length <= len(text) <= max_length and set(text) <= set("0123456789")):
        raise ValueError(text)


def parse_field(text, type_name):
    if not text or type_name == "string":
        return text or None
    if type_name == "date":
        for part, length in zip(text.split("-"), (4, 2, 2), strict=True):
            require_digits(part, length, length)
        return date.fromisoformat(text)
    integer_part, decimal_point, fractional_part = text.removeprefix("-").partition(".")
    require_digits(integer_part, 1, 9)
    if decimal_point:
        require_digits(fractional_part, 1, 3)
    return Decimal(text) if type_name == "decimal" else int(text)


def parse_line(line):
    try:
        fields = zip(split_fields(line), USAGE_RECORD, strict=True)
        values = [
            parse_field(text, field.dataType.typeName()) for text, field in fields
        ]
    except ValueError:
        values = [None]
    return (True, *values) if values[0] else (False, *[None] * len(USAGE_RECORD))


def assert_matches_reference_parser(result_df, rows):
    raw_lines = {row["line_id"]: row["raw_line"] for row in rows}
    expected = {
        line_id: parse_line(line)
        for line_id, line in raw_lines.items()
        if line and not line.startswith("consumption_id,")
    }
    assert (
        collect_by_key(result_df, "line_id", "accepted", *USAGE_RECORD.names)
        == expected
    )
    assert {values[0] for values in expected.values()} == {True, False}


def make_raw_line_rows(lines):
    return [
        {"line_id": n, "file_name": "june.csv", "line_no": n, "raw_line": line}
        for n, line in enumerate(lines, 1)
    ]


def test_sample_files_match_reference_parser(spark, medium_extract):
    rows = pq.read_table(f"{medium_extract}/consumption_csv_lines.parquet").to_pylist()
    assert_matches_reference_parser(ingest_consumption_csv(spark, medium_extract), rows)


def test_edge_cases_and_fuzzed_lines_match_reference_parser(extract, run):
    rng = random.Random(0)
    fields = VALID_LINE.split(",")
    lines = [
        ",".join(USAGE_RECORD.names),
        "",
        " ",
        VALID_LINE,
        VALID_LINE,
        VALID_LINE + ",",
        VALID_LINE + "\r",
        "," * 12,
    ]
    lines += [
        ",".join([*fields[:index], edge_case, *fields[index + 1 :]])
        for index in range(13)
        for edge_case in EDGE_CASE_FIELDS
    ]
    for _ in range(1000):
        index = rng.randrange(len(VALID_LINE))
        lines.append(
            VALID_LINE[:index]
            + "".join(rng.choices('",.-9 ', k=rng.randrange(3)))
            + VALID_LINE[index + 1 :]
        )
    extract.usage_file_lines = make_raw_line_rows(lines)
    assert_matches_reference_parser(
        run(ingest_consumption_csv), extract.usage_file_lines
    )


def test_invalid_lines_are_quarantined_with_reason_and_reload_adds_only_new_lines(
    extract, run, out
):
    reasons_by_line = {
        VALID_LINE + '"': "MALFORMED_QUOTES",
        VALID_LINE + ",more": "WRONG_FIELD_COUNT",
        VALID_LINE.removeprefix("A-1"): "MISSING_CONSUMPTION_ID",
        VALID_LINE.replace("06-30", "06-31"): "BAD_BILLING_PERIOD_END",
    }
    extract.usage_file_lines = make_raw_line_rows([VALID_LINE, *reasons_by_line])
    assert run(ingest_consumption_csv, out_dir=out.location.path).count() == 5
    assert (
        collect_by_key(out.read("quarantine"), "raw_line", "reason") == reasons_by_line
    )

    extract.usage_file_lines = make_raw_line_rows(
        [VALID_LINE, *reasons_by_line, VALID_LINE]
    )
    assert run(ingest_consumption_csv, out_dir=out.location.path).count() == 6
    assert collect_by_key(out.read("usage"), "line_id", "consumption_id") == {6: "A-1"}

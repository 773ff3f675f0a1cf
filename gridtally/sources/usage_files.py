"""Strict line-by-line parsing of retailers' CSV usage files.

Spark's CSV reader tolerates stray quotes, rounds excess decimal places and accepts scientific notation. Such
records must be rejected rather than billed, so fields are extracted and validated with regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructField

from gridtally.functions.logic import first_matching_label
from gridtally.sources.schemas import USAGE_RECORD

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid backtracking on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Required text format for each data type.
_TYPE_PATTERNS = {
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    IntegerType: r"\A-?[0-9]{1,9}\z",
    DecimalType: r"\A-?[0-9]{1,9}(?:\.[0-9]{1,3})?\z",
}


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed usage columns and a rejection ``reason``, skipping empty lines and headers.

    ``reason`` is null for valid records. Otherwise it names the first failed check, and the usage columns are null.
    """
    line = F.col("raw_line")
    records = lines.filter((line != "") & ~line.startswith(f"{USAGE_RECORD.names[0]},"))
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    records = records.withColumn("_fields", F.transform(fields, _unquote_field))

    raw_values = {
        field: F.get("_fields", position) for position, field in enumerate(USAGE_RECORD)
    }
    rejection_rules = {
        "MALFORMED_QUOTES": ~line.rlike(_CSV_LINE_PATTERN),
        "WRONG_FIELD_COUNT": F.size("_fields") != len(USAGE_RECORD),
        "MISSING_CONSUMPTION_ID": raw_values[USAGE_RECORD["consumption_id"]].isNull(),
    }
    for field, raw in raw_values.items():
        if type(field.dataType) in _TYPE_PATTERNS:
            rejection_rules[f"BAD_{field.name.upper()}"] = _has_type_mismatch(
                raw, field
            )

    is_valid = F.isnull("reason")
    typed_values = {
        field.name: F.when(is_valid, raw.try_cast(field.dataType))
        for field, raw in raw_values.items()
    }
    return (
        records.withColumn("reason", first_matching_label(rejection_rules))
        .withColumns(typed_values)
        .drop("_fields")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _has_type_mismatch(raw: Column, field: StructField) -> Column:
    matches_type = (
        raw.rlike(_TYPE_PATTERNS[type(field.dataType)])
        & raw.try_cast(field.dataType).isNotNull()
    )
    return raw.isNotNull() & ~matches_type

"""Data quality checks for the raw inputs: the price schedule, master data and usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.components import BAND_COLUMNS
from gridtally.functions.logic import lookup_value, null_as_true
from gridtally.functions.money import sum_columns, total
from gridtally.functions.readings import has_wrong_band_total, has_wrong_day_count
from gridtally.operators import quality, tariffs
from gridtally.operators.records import once, union_by_name
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.suites.report import (
    Check,
    abs_difference,
    measure,
    build_report,
    row_count,
)

_MAX_REPORTED_VIOLATIONS = 100


def validate_prices(prices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Check that each rate in the approved schedule equals the sum of its parts and has the correct unit."""
    metrics = measure(
        prices,
        wrong_buildups=F.count_if(tariffs.has_wrong_buildup(rules)),
        wrong_units=F.count_if(tariffs.has_wrong_unit()),
    )
    checks = [
        Check(
            "rate_buildup",
            "Rates that are not the sum of their parts",
            "wrong_buildups",
        ),
        Check("units", "Rates with the wrong unit", "wrong_units"),
    ]
    return build_report([metrics], checks)


def validate_inputs(
    retailers: DataFrame,
    connections: DataFrame,
    usage: DataFrame,
    prices: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check raw row counts, keys, relationships, months, day counts, quantities and provenance (I01 to I15)."""
    wrong_origin_count = F.count_if(_is_mislabelled(rules))
    metrics = [
        measure(retailers, retailer_master=F.count("*"), I15=wrong_origin_count),
        measure(connections, icp_master=F.count("*"), I15=wrong_origin_count),
        measure(
            usage,
            monthly_consumption=F.count("*"),
            **_build_reading_failure_aggs(),
            I15=wrong_origin_count,
        ),
        measure(usage, bill_ids=F.count_distinct("consumption_id")),
        row_count(quality.check_value_set(usage, "billing_month", rules.months), "I10"),
        measure(
            _summarise_connection_usage(usage, connections, rules),
            icp_ids=F.count_if(F.col("registrations") > 0),
            I07=F.count_if(F.col("registrations") == 0),
            I11=F.count_if("is_incomplete"),
        ),
        *[
            row_count(df, test_id)
            for test_id, df in _find_connection_violations(
                connections, retailers, prices
            ).items()
        ],
    ]
    derived_counts = {
        "I01": _has_wrong_size(F.col("retailer_master"), "retailer_master", rules),
        "I02": _has_wrong_size(F.col("icp_master"), "icp_master", rules),
        "I03": _has_wrong_size(
            F.col("monthly_consumption"), "monthly_consumption", rules
        ),
        "I04": abs_difference("icp_master", "icp_ids"),
        "I05": abs_difference("monthly_consumption", "bill_ids"),
    }
    checks = [
        Check(test_id, name, derived_counts.get(test_id, test_id))
        for test_id, name in _get_check_names(rules).items()
    ]
    return build_report(metrics, checks)


def find_input_violations(
    retailers: DataFrame,
    connections: DataFrame,
    usage: DataFrame,
    prices: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each value (``offender``) that fails :func:`validate_inputs`, with its check, table and failure count."""
    wrong_origin_count = F.count_if(_is_mislabelled(rules))
    num_rows = F.count("*")

    def count_failures(
        df: DataFrame, key_column: str | None, **failure_aggs: Column
    ) -> DataFrame:
        entries = [
            F.struct(F.lit(test_id), count.cast("long"))
            for test_id, count in failure_aggs.items()
        ]
        keys = [] if key_column is None else [F.col(key_column).alias("offender")]
        aggregated = df.groupBy(*keys).agg(
            F.map_from_entries(F.array(*entries)).alias("counts")
        )
        return aggregated.select(
            "*", F.explode("counts").alias("test_id", "failure_count")
        ).drop("counts")

    counts_by_table = {
        "retailer_master": [
            count_failures(retailers, "retailer_id", I15=wrong_origin_count),
            count_failures(
                retailers, None, I01=_has_wrong_size(num_rows, "retailer_master", rules)
            ),
        ],
        "icp_master": [
            count_failures(
                connections, "icp_id", I04=num_rows - 1, I15=wrong_origin_count
            ),
            count_failures(
                connections, None, I02=_has_wrong_size(num_rows, "icp_master", rules)
            ),
            *[
                count_failures(df, df.columns[0], **{test_id: num_rows})
                for test_id, df in _find_connection_violations(
                    connections, retailers, prices
                ).items()
            ],
        ],
        "monthly_consumption": [
            count_failures(
                usage,
                "consumption_id",
                I05=num_rows - 1,
                **_build_reading_failure_aggs(),
                I15=wrong_origin_count,
            ),
            count_failures(
                usage, None, I03=_has_wrong_size(num_rows, "monthly_consumption", rules)
            ),
            count_failures(
                quality.check_value_set(usage, "billing_month", rules.months),
                "column_value",
                I10=num_rows,
            ),
            count_failures(
                _summarise_connection_usage(usage, connections, rules),
                "icp_id",
                I07=F.count_if(F.col("registrations") == 0),
                I11=F.count_if("is_incomplete"),
            ),
        ],
    }
    violations = union_by_name(
        *[
            union_by_name(*dfs).withColumn("table_name", F.lit(table))
            for table, dfs in counts_by_table.items()
        ]
    )
    test_name = lookup_value("test_id", _get_check_names(rules)).alias("test_name")
    return violations.filter("failure_count > 0").select(
        "test_id", test_name, "table_name", "offender", "failure_count"
    )


def build_violation_report(
    violations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report every check's name, status, failure count and first 100 values from :func:`find_input_violations`."""
    names = _get_check_names(rules)
    metrics = measure(
        violations,
        **{
            test_id: total("failure_count", F.col("test_id") == test_id)
            for test_id in names
        },
    )
    report = build_report(
        [metrics], [Check(test_id, name, test_id) for test_id, name in names.items()]
    )
    row_number = F.row_number().over(Window.partitionBy("test_id").orderBy("offender"))
    samples = violations.withColumn("place", row_number).filter(
        F.col("place") <= _MAX_REPORTED_VIOLATIONS
    )
    quoted = F.coalesce(F.concat(F.lit("'"), "offender", F.lit("'")), F.lit("null"))
    samples_by_check = samples.groupBy("test_id").agg(
        F.array_join(F.sort_array(F.collect_list(quoted)), ", ").alias("offenders")
    )
    return report.join(samples_by_check, "test_id", "left").select(
        "test_id",
        lookup_value("test_id", names).alias("test_name"),
        "test_status",
        "failure_count",
        "offenders",
    )


def _get_check_names(rules: Rules) -> dict[str, str]:
    return {
        "I01": "Retailer table of the wrong size",
        "I02": "Connection table of the wrong size",
        "I03": "Usage table of the wrong size",
        "I04": "Surplus rows per connection id",
        "I05": "Surplus rows per consumption id",
        "I06": "Unknown retailers in the register",
        "I07": "Unknown connections in the usage",
        "I08": "Categories not priced in every year",
        "I09": "Categories with several groups or control types",
        "I10": "Unexpected or missing billing months",
        "I11": f"Connections without {len(rules.months)} months",
        "I12": "Rows with a wrong day count",
        "I13": "Negative band values",
        "I14": "Rows whose bands miss their total",
        "I15": f"Rows not labelled {rules.data_origin}",
    }


def _has_wrong_size(num_rows: Column, table: str, rules: Rules) -> Column:
    expected_count = rules.control_row_counts.get(table)
    return (
        num_rows == 0 if expected_count is None else num_rows != expected_count
    ).cast("int")


def _is_mislabelled(rules: Rules) -> Column:
    return ~F.col("data_origin").eqNullSafe(rules.data_origin)


def _build_reading_failure_aggs() -> dict[str, Column]:
    return {
        "I12": F.count_if(null_as_true(has_wrong_day_count())),
        "I13": sum_columns(F.count_if(F.col(band) < 0) for band in BAND_COLUMNS),
        "I14": F.count_if(null_as_true(has_wrong_band_total())),
    }


def _summarise_connection_usage(
    usage: DataFrame, connections: DataFrame, rules: Rules
) -> DataFrame:
    """Return the ``registrations`` count and ``is_incomplete`` usage flag for each connection in either table."""
    combined = union_by_name(
        once(usage, "icp_id", "billing_month"),
        connections.select("icp_id", F.lit(True).alias("known")),
    )
    is_incomplete = ~F.count("billing_month").isin(0, len(rules.months))
    return combined.groupBy("icp_id").agg(
        F.count("known").alias("registrations"), is_incomplete.alias("is_incomplete")
    )


def _find_connection_violations(
    connections: DataFrame, retailers: DataFrame, prices: DataFrame
) -> dict[str, DataFrame]:
    """Return the distinct unknown retailers, unpriced categories and ambiguous categories, keyed by check ID."""
    category_column = "price_category_code"
    plan_columns = ["connection_group", "control_type"]
    unpriced = quality.check_common_domain(
        once(connections, category_column), category_column, prices, "price_year"
    )
    return {
        "I06": quality.check_references(
            once(connections, "retailer_id"), retailers, ["retailer_id"]
        ),
        "I08": unpriced.select(category_column),
        "I09": once(
            quality.check_functional_dependency(
                connections, category_column, plan_columns, "icp_id"
            ),
            category_column,
        ),
    }

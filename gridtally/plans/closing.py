"""Point-in-time month-end close, using only the data available at each month end."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import closing
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables
from gridtally.suites import published


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report revenue, unbilled revenue and exceptions as of each month end, with restatements from late data.

    Writes the closing figures and the changed bills for each close. A rerun on unchanged inputs writes nothing.
    """
    tables = Tables(spark, data_dir)
    folder = OutputFolder.of(spark, out_dir, "month_end_close")
    fingerprint_file = folder.location / "_RUN"
    fingerprint = (
        f"{rules}\n{tables.fingerprint(*stages.RATING_TABLES, 'system_billing')}"
    )
    if folder.is_released and fingerprint_file.read_text() == fingerprint:
        return folder.read("closes")

    folder.begin()
    fingerprint_file.write_text(fingerprint)
    histories = materialize(
        closing.build_bill_histories(
            tables.usage, tables.statements, tables.connections, tables.prices
        )
    )
    closes, _ = folder.write_all(
        Output("closes", closing.compute_closing_figures(histories, rules)),
        Output(
            "changed_bills",
            closing.changed_bills(histories),
            partition_by=["close_month"],
        ),
    )
    folder.publish_if_valid(published.validate_closes(closes, histories))
    return closes

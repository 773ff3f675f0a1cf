"""Staged control runs. Each stage writes its outputs, check report and status to its own subfolder."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.logic import concat_matching_labels
from gridtally.operators import (
    rating,
    reconciliation,
    reporting,
    root_causes,
    scenarios,
    screening,
)
from gridtally.operators.reconciliation import RECONCILIATION_COLUMNS
from gridtally.plans import stages
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import checkpoint, materialize, scoped_shuffle_partitions
from gridtally.sources import schemas
from gridtally.sources.outputs import Output, OutputFolder
from gridtally.sources.tables import Tables
from gridtally.suites import billing, inputs, outputs, published
from gridtally.views import register_views, view

_BILLABLE_COLUMNS = (*schemas.USAGE.names, *rating.CONNECTION_ATTRIBUTES)


class RunStopped(Exception):
    """Raised when a run stops after writing the output named by ``stop_after_output``."""


class StageOutcome(NamedTuple):
    """The result of a stage: ``PASSED``, ``FAILED`` with its failed checks, or ``SKIPPED``."""

    name: str
    status: str
    failed_checks: list[str]


class StagedRun(ABC):
    """A pipeline of stages run in a fixed order. Each reads only the inputs and earlier stages' stored outputs."""

    def __init__(
        self, tables: Tables, folder: OutputFolder, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.extract = tables
        self.folder = folder
        self.rules = rules

    @property
    def tables(self) -> Tables:
        """The input tables that the stages read."""
        return self.extract

    @abstractmethod
    def stages(self) -> dict[str, Callable[[OutputFolder], None]]:
        """Return the stages by name. Each ends by marking its folder as released or recording its failed checks."""

    def run(self) -> bool:
        """Run the unreleased stages, stopping at the first failure. Return True if the run is complete."""
        self._claim_folder()
        if self.folder.is_released:
            return True
        self.folder.begin()
        for name, stage in self.stages().items():
            folder = self.folder.subfolder(name)
            if not folder.is_released:
                folder.begin()
                stage(folder)
            if not folder.is_released:
                self.folder.finish([f"{name}: {', '.join(folder.failed_checks)}"])
                return False
        self.folder.finish()
        return True

    def outcomes(self) -> list[StageOutcome]:
        """Return the outcome recorded in each stage's folder."""
        return [self._outcome(name) for name in self.stages()]

    def published(self, stage: str, name: str) -> DataFrame:
        """Read a stage's output. Raise an error unless the whole run is complete."""
        self.folder.require_released()
        return self._stored(stage, name)

    def _stored(self, stage: str, name: str) -> DataFrame:
        return self.folder.subfolder(stage).read(name)

    def _outcome(self, stage: str) -> StageOutcome:
        folder = self.folder.subfolder(stage)
        if folder.failed_checks:
            return StageOutcome(stage, "FAILED", folder.failed_checks)
        return StageOutcome(stage, "PASSED" if folder.is_released else "SKIPPED", [])

    def _claim_folder(self) -> None:
        """Record or verify the run signature. Reusing completed stages requires the same run type, inputs and rules."""
        marker_file = self.folder.location / "_RUN"
        stored_signature = marker_file.read_text()
        signature = f"{type(self).__name__}\n{self.rules}\n{self.extract.fingerprint()}"
        if not stored_signature:
            marker_file.write_text(signature)
        elif stored_signature != signature:
            raise ValueError(
                f"{self.folder.location.path} belongs to a run with other inputs or rules"
            )


class ControlRun(StagedRun):
    """The month-end run, which quarantines bills that fail screening and publishes the rest.

    The inputs stage denormalises each bill's usage, statement and lines into one stored row. Rating,
    reconciliation and reporting then use those rows without joining large tables again.
    ``stop_after_output`` stops the run as soon as the named dataset is written, leaving its stage incomplete.
    """

    def __init__(
        self,
        tables: Tables,
        folder: OutputFolder,
        rules: Rules = DEFAULT_RULES,
        stop_after_output: str | None = None,
    ) -> None:
        super().__init__(tables, folder, rules)
        self.stop_after_output = stop_after_output

    def stages(self) -> dict[str, Callable[[OutputFolder], None]]:
        """Return the schedule, inputs, rating, reconciliation, reporting and SQL cross-check stages."""
        return {
            "schedule": self._analyse_schedule,
            "inputs": self._hold_back,
            "rating": self._rate,
            "reconciliation": self._reconcile,
            "reporting": self._report,
            "sql": self._cross_check,
        }

    def _analyse_schedule(self, folder: OutputFolder) -> None:
        prices = self.tables.prices
        schedule_outputs = stages.build_schedule_outputs(
            stages.price_changes(prices, self.rules), prices, self.rules
        )
        folder.publish_if_valid(
            inputs.validate_prices(prices, self.rules), always=schedule_outputs
        )

    def _hold_back(self, folder: OutputFolder) -> None:
        """Quarantine invalid bills. Failed input checks are stored as findings and do not fail the run."""
        tables = self.tables

        def build_screened_bills() -> DataFrame:
            usage = screening.screen_usage(
                stages.flag_conflicting_bills(tables), tables.retailers, self.rules
            )
            usage = usage.select(
                *_BILLABLE_COLUMNS, "connection_conflict", "usage_conflict", "reasons"
            )
            return screening.screen_bills(
                usage, tables.billed_lines, tables.statements, self.rules
            )

        with scoped_shuffle_partitions(tables.billed_lines):
            screened_bills, _ = self._write(
                folder,
                Output("screened_bills", build_screened_bills),
                Output(
                    "input_findings",
                    partial(stages.input_checks, tables, self.rules),
                    "csv",
                ),
            )
            quarantine_output = Output(
                "held_bills",
                screened_bills.filter(~screening.passes_screening()).drop("evidence"),
            )
            folder.publish_if_valid(
                published.validate_screening(screened_bills), always=[quarantine_output]
            )

    def _rate(self, folder: OutputFolder) -> None:
        lines, bills = self._write(
            folder,
            stages.build_line_output(self._rated),
            stages.build_bill_output(self._rated),
        )
        folder.publish_if_valid(published.validate_rollup(lines, bills, self._accepted))

    def _reconcile(self, folder: OutputFolder) -> None:
        diagnosed_bills = root_causes.classify_from_evidence(
            reconciliation.with_variance(self._rated, self.rules)
        )
        (bills,) = self._write(
            folder,
            Output("reconciliation", diagnosed_bills.select(*RECONCILIATION_COLUMNS)),
        )
        report = published.validate_variances(
            bills, self._stored("rating", "expected_bills")
        )
        folder.publish_if_valid(
            report, always=[stages.build_exception_output(bills, self.rules)]
        )

    def _report(self, folder: OutputFolder) -> None:
        bills = self._stored("reconciliation", "reconciliation")
        summary, _ = self._write(
            folder,
            Output(
                "summary",
                reporting.compute_performance_by_level(
                    reporting.revenue_cells(bills, rules=self.rules)
                ),
            ),
            stages.build_impact_output(
                scenarios.price_impact(self._accepted, self.tables.prices, self.rules)
            ),
        )
        report = published.validate_summary(summary, bills, self.rules)
        folder.publish_if_valid(report, always=stages.build_summary_outputs(summary))

    def _cross_check(self, folder: OutputFolder) -> None:
        quarantined_bills = self._stored("inputs", "held_bills")
        sql_bills = view(self.tables, "sql_expected_bills", self.rules).join(
            quarantined_bills, "consumption_id", "left_anti"
        )
        main_bills = self._stored("rating", "expected_bills")
        with scoped_shuffle_partitions(self.tables.usage):
            folder.publish_if_valid(
                published.validate_parity(sql_bills, main_bills, self.rules)
            )

    @cached_property
    def _accepted(self) -> DataFrame:
        return self._stored("inputs", "screened_bills").filter(
            screening.passes_screening()
        )

    @cached_property
    def _rated(self) -> DataFrame:
        return rating.add_bill_totals(
            rating.attach_rates(self._accepted, self.tables.prices)
        )

    def _write(self, folder: OutputFolder, *datasets: Output) -> list[DataFrame]:
        stored_dfs = folder.write_all(*datasets)
        if any(dataset.name == self.stop_after_output for dataset in datasets):
            raise RunStopped(f"Stopped after writing {self.stop_after_output}")
        return stored_dfs


class DeliveryRun(ControlRun):
    """The month-end run with an ingestion stage that converts raw files to typed tables, so CSV is parsed once."""

    def stages(self) -> dict[str, Callable[[OutputFolder], None]]:
        """Return the ``delivery`` ingestion stage followed by the month-end stages."""
        return {"delivery": self._take_in} | super().stages()

    @cached_property
    def tables(self) -> Tables:
        """The input tables, filtered to the rows accepted during ingestion."""
        return self.extract.replacing(
            **{name: self._delivered(name) for name in schemas.NON_NULLABLE_COLUMNS}
        )

    def _delivered(self, name: str) -> DataFrame:
        return (
            self._stored("delivery", name)
            .filter("disposition = 'accepted'")
            .select(*schemas.TABLES[name].names)
        )

    def _take_in(self, folder: OutputFolder) -> None:
        """Ingest rows in parse order. Partitioning by disposition would force each task to sort all of its input."""

        def read_and_validate(name: str) -> DataFrame:
            null_columns = concat_matching_labels(
                {
                    column: F.isnull(column)
                    for column in schemas.NON_NULLABLE_COLUMNS[name]
                }
            )
            disposition = F.when(null_columns == "", "accepted").otherwise("rejected")
            return self.extract.read(name).withColumns(
                {"missing_columns": null_columns, "disposition": disposition}
            )

        folder.write_all(
            *[
                Output(name, partial(read_and_validate, name))
                for name in schemas.NON_NULLABLE_COLUMNS
            ]
        )
        folder.finish()


class StrictRun(StagedRun):
    """The fail-fast run: every check in every suite must pass on the unfiltered inputs."""

    def stages(self) -> dict[str, Callable[[OutputFolder], None]]:
        """Return the schedule, inputs, rating, billed feed, reconciliation, reporting and SQL cross-check stages."""
        return {
            "schedule": self._analyse_schedule,
            "inputs": self._validate_inputs,
            "rating": self._rate,
            "billed_feed": self._accept_feed,
            "reconciliation": self._reconcile,
            "reporting": self._report,
            "sql": self._cross_check,
        }

    def _analyse_schedule(self, folder: OutputFolder) -> None:
        prices = self.tables.prices
        schedule_outputs = stages.build_schedule_outputs(
            stages.price_changes(prices, self.rules), prices, self.rules
        )
        folder.publish_if_valid(
            inputs.validate_prices(prices, self.rules), *schedule_outputs
        )

    def _validate_inputs(self, folder: OutputFolder) -> None:
        tables = self.tables
        usage = rating.get_billable_usage(tables.usage, tables.connections).select(
            *_BILLABLE_COLUMNS
        )
        folder.publish_if_valid(
            stages.input_checks(tables, self.rules), Output("usage", usage)
        )

    def _rate(self, folder: OutputFolder) -> None:
        rated_bills = rating.add_bill_totals(
            rating.attach_rates(self._stored("inputs", "usage"), self.tables.prices)
        )
        line_output = stages.build_line_output(rated_bills)
        bill_output = stages.build_bill_output(rated_bills)
        report = billing.validate_billing(
            line_output.rows, bill_output.rows, self.tables.usage, self.rules
        )
        folder.publish_if_valid(report, line_output, bill_output)

    def _accept_feed(self, folder: OutputFolder) -> None:
        tables = self.tables
        summary = materialize(
            root_causes.line_summary(self.tables.billed_lines, self.rules)
        )
        totals = summary.withColumnRenamed("line_count", "system_line_count")
        report = billing.validate_billed_feed(
            tables.billed_lines, totals, tables.statements, tables.audits, self.rules
        )
        folder.publish_if_valid(report, Output("line_summary", summary))

    def _reconcile(self, folder: OutputFolder) -> None:
        tables = self.tables
        usage = self._stored("inputs", "usage")
        expected = reconciliation.attach_usage_total(
            self._stored("rating", "expected_bills"), usage
        )
        summary = self._stored("billed_feed", "line_summary")
        diagnosed_bills = materialize(
            reconciliation.reconcile_and_diagnose_bills(
                expected, tables.statements, summary, self.rules
            )
        )
        report = billing.validate_reconciliation(
            diagnosed_bills, tables.usage, tables.audits
        )
        folder.publish_if_valid(
            report, *stages.build_reconciliation_outputs(diagnosed_bills, self.rules)
        )

    def _report(self, folder: OutputFolder) -> None:
        bills = self._stored("reconciliation", "reconciliation")
        summary = checkpoint(
            reporting.compute_performance_by_level(
                reporting.revenue_cells(bills, rules=self.rules)
            )
        )
        impact = scenarios.price_impact(
            self._stored("inputs", "usage"), self.tables.prices, self.rules
        )
        report = outputs.validate_reports(impact, summary, bills, self.rules)
        folder.publish_if_valid(
            report,
            stages.build_impact_output(impact),
            *stages.build_summary_outputs(summary),
        )

    def _cross_check(self, folder: OutputFolder) -> None:
        views = register_views(self.tables, self.rules, stored=["sql_expected_bills"])
        bills = self._stored("reconciliation", "reconciliation")
        folder.publish_if_valid(outputs.validate_sql_parity(views, bills, self.rules))

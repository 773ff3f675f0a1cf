"""Spark SQL views that reimplement the billing calculation as an independent check on the DataFrame version.

The views share no billing logic with the operators. They price each charge line individually and are stricter: a
bill is excluded unless one price year covers its whole period, and is reconciled only if it exists on both sides.
"""

from collections.abc import Collection, Iterable
from importlib import resources

from pyspark.sql import DataFrame

from gridtally.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    profile_skew,
    build_salt_map,
)
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import materialize
from gridtally.sources.tables import Tables

# Maps each view, defined in <name>.sql, to the input tables and views it depends on.
VIEWS = {
    "sql_expected_lines": ("monthly_consumption", "icp_master", "price_schedule"),
    "sql_expected_bills": ("sql_expected_lines",),
    "sql_reconciliation": ("sql_expected_bills", "system_billing"),
    "sql_monthly_performance": ("sql_reconciliation",),
    "sql_retailer_performance": ("sql_reconciliation",),
    "sql_data_quality": ("sql_expected_bills", "retailer_master"),
}


def register_views(
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    names: Iterable[str] = VIEWS,
    stored: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Create or replace the named temp views (all by default) and their dependencies, and return them all by name.

    Views listed in ``stored`` are materialized eagerly to avoid recomputation when they are read several times.
    """
    salt_buckets = (
        {}
        if can_broadcast(tables.connections)
        else profile_skew(tables.usage, ["icp_id"]).slices
    )
    parameters = {
        "materiality": rules.materiality,
        "band_tolerance": rules.band_tolerance,
        "slices": build_salt_map(salt_buckets),
    }
    inputs = tables.replacing(price_schedule=broadcast_if_small(tables.prices))
    registered: dict[str, DataFrame] = {}
    for name in _resolve_dependencies(names):
        if name in VIEWS:
            query = (
                resources.files(__name__)
                .joinpath(f"{name}.sql")
                .read_text(encoding="utf-8")
            )
            df = tables.spark.sql(query, args=parameters)
        else:
            df = inputs.read(name)
        registered[name] = materialize(df) if name in stored else df
        registered[name].createOrReplaceTempView(name)
    return registered


def view(tables: Tables, name: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Create or replace one temp view and its dependencies, and return the view as a DataFrame."""
    return register_views(tables, rules, [name])[name]


def _resolve_dependencies(names: Iterable[str]) -> list[str]:
    return list(
        dict.fromkeys(
            node
            for name in names
            for node in (*_resolve_dependencies(VIEWS.get(name, ())), name)
        )
    )

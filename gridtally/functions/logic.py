"""Null-safe predicates and helpers for mapping conditions to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return condition.eqNullSafe(True)


def null_as_true(condition: Column) -> Column:
    """Return the condition, treating null as true so that an inconclusive check counts as a fault."""
    return ~condition.eqNullSafe(False)


def is_distinct_from(left: str, right: str) -> Column:
    """Check whether two columns differ, using a null-safe comparison."""
    return ~F.col(left).eqNullSafe(F.col(right))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(default)
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose conditions are true, comma-separated and in order; empty if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def lookup_value(column: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the column's value in ``mapping``, returning null for a missing key."""
    return F.try_element_at(
        F.map_from_arrays(string_array(mapping), string_array(mapping.values())), column
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal, which may be empty."""
    return F.lit(list(values)).cast("array<string>")


def pass_or_fail(condition: Column) -> Column:
    """Return ``PASS`` if the condition is true, or ``FAIL`` if it is false or null."""
    return F.when(condition, "PASS").otherwise("FAIL")

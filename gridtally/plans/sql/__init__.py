"""Reference implementations of each query under the default rules, in plain DuckDB SQL over the input tables.

The statements favour readability over performance, and the tests compare the Spark results against them. Each file
is named after its query, or after a step shared by several queries, and may select from other files by name.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    files = [
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def names() -> set[str]:
    """Return the names of the queries and shared steps that have a SQL file."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a runnable SQL statement for ``name``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_sql_files()[step]})" for step in _resolve_steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_steps(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [step for table in dependencies for step in _resolve_steps(table)] + [name]
        )
    )

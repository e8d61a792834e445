"""Reference definitions of each query in plain DuckDB SQL.

The statements live in a ``sql`` folder next to the code they describe. They are written for
readability rather than scale: they materialize every pair and sort every group. The tests
compare the output of the Spark jobs against them.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_definition_sql(name: str) -> str:
    """Build a query's SQL over the input tables, with its dependencies prepended as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    return name in _load_sql_statements()


@cache
def _load_sql_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_NAME.findall(_load_sql_statements()[name])
        if has_definition(table)
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )

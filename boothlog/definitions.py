"""Reference SQL definitions of the queries.

Each ``<name>.sql`` file next to a query's code defines its expected result in plain DuckDB SQL,
without optimizing for scale. The tests validate the Spark plans against these definitions.
``${other}`` includes another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Samples, sketches and fitted models do not."""
    return name in _find_definition_files()


def load_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` with includes expanded. It expects a view per input table."""
    sql = _find_definition_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )

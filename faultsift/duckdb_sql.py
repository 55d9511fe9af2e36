"""DuckDB reference SQL for the named queries, independent of the Spark implementation.

Each statement is a file in the ``sql`` directory of the query's package and references input tables
by name. A ``-- uses: a, b`` directive makes other SQL files available as relations.
"""

import re
from importlib import resources
from string import Template

from faultsift.functions.text import MISSING_MARKERS

_SPACE = r"\t\n\v\f\r\x{85}\p{Z}"

# Literals substituted for $NAME placeholders in the statements.
_CONSTANTS = {
    "MISSING": "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")",
    "NUMBER": r"'[ \t\n\v\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\v\f\r]*'",
    "PADDING": f"'^[{_SPACE}]+|[{_SPACE}]+$'",
    "TOKEN": f"'[^{_SPACE}]+'",
}

_STATEMENTS = {
    file.name.removesuffix(".sql"): file
    for package in ("faultsift.plans", "faultsift.streaming")
    for file in (resources.files(package) / "sql").iterdir()
}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _STATEMENTS


def duckdb_sql(name: str) -> str:
    """Build a self-contained statement with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _STATEMENTS[relation].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, Template(sql).safe_substitute(_CONSTANTS))

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

"""Reference DuckDB SQL for the job results under the 2019 rules, used as documentation and in tests.

Each statement is in a `sql/` folder next to the code that computes the same result. A first line such as
`-- uses: candidates, winners` declares the other statements it depends on.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql` in topological order."""
    dependencies = {}
    for names in _USES_PATTERN.findall(sql):
        for name in names.split(", "):
            dependencies |= _resolve_dependencies(_text(name)) | {name: _text(name)}
    return dependencies


def compose_sql(sql: str) -> str:
    """Prepend the dependencies of `sql` as CTEs so it can run against views of the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load `sql/NAME.sql` with its dependencies as a runnable statement."""
    return compose_sql(_text(name))

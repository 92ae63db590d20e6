"""Reference implementations of the jobs in DuckDB SQL, used to compute expected results in tests.

The queries read views named `bank_<table>` and favor clarity over performance. A query that starts
with the comment `-- uses: a, b` can reference the results of queries `a` and `b` by name.
"""

from __future__ import annotations

import re
from importlib import resources


def expected_sql(name: str) -> str:
    """Return the query in `<name>.sql` with its dependencies included."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of `query` as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_sql_file(name)})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    uses_match = re.match(r"\s*-- uses: (.+)", query)
    names = uses_match.group(1).split(", ") if uses_match else []
    return [
        dep
        for name in names
        for dep in (*_resolve_dependencies(_read_sql_file(name)), name)
    ]

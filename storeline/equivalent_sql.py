"""Reference implementations of each job as plain DuckDB SQL over the input tables.

The queries are stored in a ``sql`` directory next to the job's code. They are independent of the
Spark plans, so tests can compare the two results. A ``-- uses: a, b`` line declares other queries
that a query reads as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def equivalent_sql(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs."""
    files = sql_files()
    queries: dict[str, str] = {}

    def load_query(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in queries:
                    load_query(dependency)
        queries[query_name] = sql

    load_query(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"

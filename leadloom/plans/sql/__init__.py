"""DuckDB reference queries. The tests compare each job's output with its reference query.

The queries favour clarity over scalability and are never run by the jobs. A ``-- uses: a, b`` line
declares a query's dependencies on other queries.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses: "


def _collect_sql_dependencies(name: str, texts: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                _collect_sql_dependencies(dependency, texts)
    texts.setdefault(name, sql)


def statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    texts: dict[str, str] = {}
    _collect_sql_dependencies(name, texts)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in texts.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"

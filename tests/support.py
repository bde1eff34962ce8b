"""Test helpers for building input tables and comparing results."""

import io
import json
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom.plans.sql import statement
from leadloom.sources.outputs import VersionedOutput
from leadloom.sources.schemas import TABLE_SCHEMAS

Row = dict[str, object]

# Matches cross joins, nested-loop joins, Python UDFs and unpartitioned windows in a query plan.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    r"|windowspecdefinition\([^,]* (?:ASC|DESC) NULLS"
)


def url(profile_key: str) -> str:
    return f"https://social.example/in/{profile_key}"


def post(activity_id: int) -> str:
    return f"urn:li:activity:{activity_id}"


def build_arrow_table(name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def table_rows(data_dir: str, name: str) -> list[Row]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | Iterable[Row]) -> list[Row]:
    if isinstance(result, DataFrame):
        return [row.asDict(recursive=True) for row in result.collect()]
    return list(result)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def sent_bodies(spark, output_dir) -> dict[str, list[list[dict]]]:
    """Parse each request body as strict JSON and return its items, grouped by action directory."""

    def reject_non_finite(constant: str):
        raise AssertionError(f"{constant} in a request body")

    bodies = {}
    for action_dir in sorted(
        Path(VersionedOutput(spark, f"{output_dir}/requests").current()).glob("?-*")
    ):
        lines = [
            line
            for part in action_dir.glob("part-*")
            for line in part.read_bytes().splitlines()
        ]
        batches = sorted(
            (int(n), body) for n, body in (line.split(b"\t") for line in lines)
        )
        assert [batch_no for batch_no, _ in batches] == list(range(len(batches)))
        bodies[action_dir.name] = [
            json.loads(b, parse_constant=reject_non_finite)["items"] for _, b in batches
        ]
    return bodies


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement(name)))


def get_sql_rows(name: str, data_dir: str) -> list[Row]:
    return run_statement(name, data_dir).to_pylist()


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def _sort_key(row: Row) -> str:
    return repr([row[name] for name in sorted(row) if not isinstance(row[name], float)])


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: DataFrame | Iterable[Row]
) -> None:
    """Assert that two results match, ignoring row order and allowing floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert rows_match, f"\n got: {actual_row}\nwant: {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"

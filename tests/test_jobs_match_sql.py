"""Check that every job with a reference SQL query returns the same rows and column types."""

from importlib.resources import files

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from leadloom.jobs import discover_jobs
from leadloom.plans import sql
from tests.support import assert_same_rows, run_statement

JOBS = discover_jobs()
STATEMENTS = {
    name: name.removeprefix("stream_").removeprefix("approx_") for name in JOBS
}
JOBS_WITH_SQL = [
    job for job, name in STATEMENTS.items() if (files(sql) / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_reference(spark, data_dir, empty_dir, job):
    expected = run_statement(STATEMENTS[job], data_dir)
    result_df = JOBS[job](spark, data_dir)

    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(result_df, expected.to_pylist())
    assert (expected.num_rows == 0) == (data_dir == empty_dir)

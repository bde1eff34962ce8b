import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from leadloom.operators.skew import HOT_GROUP_SETTING
from leadloom.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import UNSCALABLE_PLAN_PATTERN, get_query_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tuned for thousands of tiny queries: small pages, C1-only JIT, fixed young generation.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables covering about 1,300 people."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with ties, nulls, duplicates, hot keys and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_plans(spark):
    """Force large-table plans on small tables: split skewed groups and disable auto-broadcast."""
    with session_settings(
        spark, {HOT_GROUP_SETTING: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def scalable_plans(monkeypatch):
    """Fail if the test writes or collects a DataFrame whose query plan would not scale."""

    def with_plan_check(action):
        def wrapper(df):
            assert UNSCALABLE_PLAN_PATTERN.findall(get_query_plan(df)) == []
            return action(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "collect", with_plan_check(DataFrame.collect))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over all datasets. The edge-case one also forces and checks large-table plans."""
    if request.param == "awkward":
        request.getfixturevalue("cluster_plans")
        request.getfixturevalue("scalable_plans")
    return request.getfixturevalue(f"{request.param}_dir")


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when executors are lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def losses_after_every_write(spark, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)

import pytest

from leadloom.llm.frames import add_library_to_workers
from leadloom.session import session_settings


@pytest.fixture
def spark(spark):
    """Yield the shared session with auto-broadcast off, so joins are planned as for large tables."""
    add_library_to_workers(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, settings):
        yield spark

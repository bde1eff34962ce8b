"""Check that jobs recover when all executor state is lost between any two steps."""

import pytest

from leadloom.plans import crm, messages, sync
from tests import brute_force
from tests.support import assert_same_rows, get_sql_rows


@pytest.mark.usefixtures("cluster_plans", "losses_after_every_write")
@pytest.mark.parametrize("job", [sync.engagement_sync, crm.identity_clusters])
def test_jobs_with_materialized_steps_recover_from_executor_loss(
    spark, awkward_dir, job
):
    assert_same_rows(job(spark, awkward_dir), get_sql_rows(job.__name__, awkward_dir))


@pytest.mark.usefixtures("cluster_plans", "losses_after_every_write")
def test_path_search_over_cached_edges_recovers_from_executor_loss(spark, awkward_dir):
    expected = brute_force.introduction_paths(awkward_dir)

    assert_same_rows(messages.introduction_paths(spark, awkward_dir), expected)

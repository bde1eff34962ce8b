"""Check core job query plans for redundant work. The ``data_dir`` fixture checks other plans."""

import pytest

from leadloom.plans import crm, messages, sync
from tests.support import get_query_plan


@pytest.mark.usefixtures("scalable_plans")
def test_plan_check_rejects_unpartitioned_windows_and_cross_joins(spark):
    df = spark.range(9)

    with pytest.raises(AssertionError, match="windowspecdefinition"):
        df.selectExpr("rank() OVER (ORDER BY id)").collect()
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        df.crossJoin(df).write.format("noop").mode("append").save()


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    ("job", "tables"), [(sync.engagement_rollup, 2), (messages.message_summary, 1)]
)
def test_core_jobs_scan_and_shuffle_each_table_once(spark, sample_dir, job, tables):
    plan = get_query_plan(job(spark, sample_dir))

    assert plan.count(") Scan parquet") == plan.count(") Exchange") == tables


def test_jobs_downstream_of_rollup_prune_columns_and_push_down_filters(
    spark, sample_dir
):
    plan = get_query_plan(crm.crm_presence_flags(spark, sample_dir))

    assert (
        "struct<record_id:bigint,source:string,profile_url:string,full_name:string>"
        in plan
    )
    assert "IsNotNull(profile_url)" in plan
    assert "collect_list" not in plan


def test_excluded_list_columns_are_not_aggregated(spark, sample_dir):
    rollup_df = sync.engagement_rollup(
        spark, sample_dir, leave_out=["comment_urls", "comment_texts"]
    )

    assert "collect_list" not in get_query_plan(rollup_df)

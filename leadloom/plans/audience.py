"""Audience analytics jobs: reach, engagement trends, and similarity."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import audience, sketches
from leadloom.operators.crm import with_crm_presence
from leadloom.operators.records import post_links, post_mentions, timed_records
from leadloom.operators.rollup import build_rollup
from leadloom.operators.similarity import similar_sets
from leadloom.sources.outputs import append
from leadloom.sources.tables import read_table, read_tables
from leadloom.workspace import materialize, resolve_output_dir


def _read_timed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_records(read_table(spark, data_dir, "engagements"))


def _load_post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(post_links(read_table(spark, data_dir, "engagements")))


def post_engagement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes, comments and distinct people per post."""
    return audience.post_stats(read_table(spark, data_dir, "engagements"))


def distinct_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts and days per person and page, so duplicates cannot inflate totals."""
    return audience.distinct_activity(read_table(spark, data_dir, "engagements"))


def account_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's engagement, number of people in the CRM, and most active person."""
    engagements, leads, crm = read_tables(
        spark, data_dir, "engagements", "leads", "crm_people"
    )
    return audience.company_totals(
        with_crm_presence(build_rollup(engagements, leads), crm)
    )


def top_engagers_by_month(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the most active people per page and month."""
    return audience.monthly_leaders(_read_timed_records(spark, data_dir), places)


def daily_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity, new engagers and total audience per page, with a weekly average."""
    return audience.daily_trend(_read_timed_records(spark, data_dir))


def engagement_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new engagers."""
    return audience.monthly_cohort_retention(_read_timed_records(spark, data_dir))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audience cube by page, connection degree and route, including all subtotals."""
    return audience.build_audience_cube(
        *read_tables(spark, data_dir, "engagements", "leads", "dispositions")
    )


def co_engaged_posts(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.2, min_shared: int = 5
) -> DataFrame:
    """Find all pairs of posts whose audience similarity meets ``threshold``."""
    audiences = _load_post_links(spark, data_dir).selectExpr(
        "post_urn AS set_id", "profile_key AS element"
    )
    return similar_sets(audiences, threshold, min_shared).toDF(
        "post_a", "post_b", "people_a", "people_b", "shared_people", "similarity"
    )


def approx_lookalike_people(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5, min_posts: int = 5
) -> DataFrame:
    """Find pairs of people who engage with mostly the same posts: lookalikes or duplicate profiles.

    An approximation would suffice, but the exact join is used as it prunes well at this threshold.
    """
    person_posts = _load_post_links(spark, data_dir).selectExpr(
        "profile_key AS set_id", "post_urn AS element"
    )
    return similar_sets(person_posts, threshold, min_size=min_posts).selectExpr(
        "set_a AS key_a", "set_b AS key_b", "shared AS shared_posts", "similarity"
    )


def approx_post_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-snapshot ``sketches`` and merge them to estimate each post's reach.

    Sketches are appended in ``output_dir``, so incremental runs only need new snapshots as input.
    """
    post_sketches = sketches.post_sketches(
        post_mentions(read_table(spark, data_dir, "engagements"))
    )
    return sketches.post_reach(
        append(post_sketches, f"{resolve_output_dir(spark, output_dir)}/sketches")
    )


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's rolling 7-day and 28-day audience for every active day."""
    return sketches.rolling_audience(_read_timed_records(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap between the company and personal pages per pair of months."""
    monthly_sketches = sketches.monthly_sketches(_read_timed_records(spark, data_dir))
    return sketches.audience_overlap(materialize(monthly_sketches))

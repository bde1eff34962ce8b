"""Exact audience metrics by post, company, person and period.

Windows run over pre-aggregated days or months, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.lists import item_count, post_urns
from leadloom.functions.times import month_start, scrape_time
from leadloom.operators.decisions import with_latest_decision
from leadloom.operators.ordered import top_rows
from leadloom.operators.records import SOURCES, keyed_records
from leadloom.operators.rollup import attach_leads, summarize_leads, summarize_records


def _sum_across_sources(action: str) -> Column:
    return F.expr(" + ".join(f"{action}_{source}" for source in SOURCES))


def _records_with_posts(engagements: DataFrame) -> DataFrame:
    return keyed_records(engagements).select(
        "profile_key",
        "source",
        F.to_date(scrape_time("seen_at")).alias("day"),
        post_urns("posts_url").alias("liked"),
        post_urns("comment_url").alias("commented"),
    )


def post_stats(engagements: DataFrame) -> DataFrame:
    """Aggregate likes, comments, distinct people and first and last activity dates per post."""
    per_person = (
        _records_with_posts(engagements)
        .selectExpr("*", "stack(2, true, liked, false, commented) AS (like, posts)")
        .withColumn("post_urn", F.explode("posts"))
        .groupBy("post_urn", "profile_key")
        .agg(
            F.expr("count_if(like) AS likes"),
            F.expr("count_if(NOT like) AS comments"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
        )
    )
    return per_person.groupBy("post_urn").agg(
        F.expr("sum(likes) AS likes"),
        F.expr("sum(comments) AS comments"),
        F.expr("count_if(likes > 0) AS likers"),
        F.expr("count_if(comments > 0) AS commenters"),
        F.expr("count(*) AS people"),
        F.expr("min(first_day) AS first_seen_on"),
        F.expr("max(last_day) AS last_seen_on"),
    )


def distinct_activity(engagements: DataFrame) -> DataFrame:
    """Count distinct liked posts, commented posts and active days per person and page."""
    # Unpivot the day alongside the posts, so a single pass deduplicates all values.
    distinct_items = (
        _records_with_posts(engagements)
        .selectExpr(
            "profile_key",
            "source",
            """stack(3, 'like', liked, 'comment', commented, 'day', array(string(day)))
               AS (kind, items)""",
        )
        .withColumn("item", F.explode("items"))
        .groupBy("profile_key", "source", "item")
        .agg(
            F.expr("bool_or(kind = 'like') AS liked"),
            F.expr("bool_or(kind = 'comment') AS commented"),
            F.expr("bool_or(kind = 'day' AND item IS NOT NULL) AS is_day"),
        )
    )
    return distinct_items.groupBy("profile_key", "source").agg(
        F.expr("count_if(liked) AS posts_liked"),
        F.expr("count_if(commented) AS posts_commented"),
        F.expr("count_if(liked AND commented) AS posts_both"),
        F.expr("count_if(is_day) AS active_days"),
    )


def company_totals(people: DataFrame) -> DataFrame:
    """Aggregate the rollup by company, using its most frequent name. Requires ``in_crm``."""
    per_name_variant = (
        people.filter("company_id <> ''")
        .withColumns(
            {
                "likes": _sum_across_sources("likes"),
                "comments": _sum_across_sources("comments"),
            }
        )
        .groupBy("company_id", "company_name")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("count_if(in_crm) AS people_in_crm"),
            F.expr("sum(likes) AS likes"),
            F.expr("sum(comments) AS comments"),
            F.expr("min(struct(-(likes + comments) AS rank, profile_key)) AS top"),
        )
    )
    name_sort_key = (
        "IF(company_name <> '', struct(-people AS rank, company_name), NULL)"
    )
    return per_name_variant.groupBy("company_id").agg(
        F.expr(f"min({name_sort_key}).company_name AS company_name"),
        *[
            F.sum(name).alias(name)
            for name in ("people", "people_in_crm", "likes", "comments")
        ],
        F.expr("min(top).profile_key AS top_profile_key"),
    )


def monthly_leaders(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` people by total likes and comments for each page and month."""
    totals = (
        records.groupBy("source", month_start("seen").alias("month"), "profile_key")
        .agg(
            F.sum(item_count("posts_url")).alias("likes"),
            F.sum(item_count("comments")).alias("comments"),
        )
        .withColumn("actions", F.expr("likes + comments"))
        .filter("actions > 0")
    )
    leaders = top_rows(
        totals, ["source", "month"], [F.desc("actions"), "profile_key"], top_n
    )
    return leaders.select(
        "source", "month", "place", "profile_key", "likes", "comments"
    )


def daily_trend(records: DataFrame) -> DataFrame:
    """Count records, people and new people per page and day, filling date gaps with zeros."""
    window_spec = "PARTITION BY source ORDER BY day"
    active_days = (
        records.groupBy("source", "profile_key", F.expr("to_date(seen) AS day"))
        .count()
        .selectExpr(
            "*", "day = min(day) OVER (PARTITION BY source, profile_key) AS is_new"
        )
        .groupBy("source", "day")
        .agg(
            F.expr("sum(count) AS records"),
            F.expr("count(*) AS people"),
            F.expr("count_if(is_new) AS new_people"),
        )
    )
    count_cols = ("records", "people", "new_people")
    return (
        active_days.withColumn(
            "quiet_until", F.expr(f"nvl(lead(day) OVER ({window_spec}) - 1, day)")
        )
        .selectExpr(
            "source",
            "posexplode(sequence(day, quiet_until)) AS (since, day)",
            *count_cols,
        )
        .selectExpr(
            "source",
            "day",
            *[f"IF(since = 0, {name}, 0) AS {name}" for name in count_cols],
        )
        .selectExpr(
            "*",
            f"sum(new_people) OVER ({window_spec}) AS audience",
            f"avg(records) OVER ({window_spec} ROWS 6 PRECEDING) AS records_7d_avg",
        )
    )


def monthly_cohort_retention(records: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first engagement."""
    cohort_window = Window.partitionBy("cohort_month")
    return (
        records.groupBy("profile_key")
        .agg(F.collect_set(month_start("seen")).alias("months"))
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.expr("count(*) AS active_people"))
        .withColumn("cohort_size", F.max("active_people").over(cohort_window))
        .selectExpr("*", "active_people / cohort_size AS retention")
    )


def build_audience_cube(
    engagements: DataFrame, leads: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Build a cube of people, likes and comments by page, degree and route; null means all."""
    audience = F.expr("IF(min(source) = max(source), min(source), 'both') AS audience")
    people = attach_leads(
        summarize_records(engagements, extra=[audience]), summarize_leads(leads)
    )
    dimensions = ("audience", "degree", "route")
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_totals = (
        with_latest_decision(people, decisions)
        .withColumn("degree", F.expr("coalesce(nullif(degree, ''), 'unknown')"))
        .groupBy(*dimensions)
        .agg(
            F.expr("count(*) AS people"),
            F.sum(_sum_across_sources("likes")).alias("likes"),
            F.sum(_sum_across_sources("comments")).alias("comments"),
        )
    )
    return base_totals.cube(*dimensions).agg(
        *[F.sum(n).alias(n) for n in ("people", "likes", "comments")]
    )

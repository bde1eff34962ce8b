"""Approximate distinct audience counts using mergeable Theta sketches.

A Theta sketch keeps the smallest hashes of a set. It is exact up to 2 ** ``precision`` people and
then has a standard error of 2 ** (-``precision`` / 2). A merged sketch depends only on the set, so
duplicates and input order do not affect the estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.times import month_start

PRECISION = 13


def _sketch_agg(precision: int) -> Column:
    # Hash the key first, because sketches ignore the empty string, which is a valid key here.
    return F.theta_sketch_agg(F.xxhash64("profile_key"), precision).alias("sketch")


def _union_sketches(sketches: Column | str, precision: int) -> Column:
    return F.theta_union_agg(sketches, precision)


def post_sketches(mentions: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Build one audience sketch per post and snapshot."""
    return mentions.groupBy("post_urn", "snapshot_no").agg(_sketch_agg(precision))


def post_reach(sketches: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Estimate each post's audience across all snapshots. Duplicate sketches count once."""
    return sketches.groupBy("post_urn").agg(
        F.expr("bigint(size(collect_set(snapshot_no))) AS snapshots"),
        F.theta_sketch_estimate(_union_sketches("sketch", precision)).alias(
            "people_estimate"
        ),
    )


def rolling_audience(
    records: DataFrame,
    window_days: tuple[int, ...] = (7, 28),
    precision: int = PRECISION,
) -> DataFrame:
    """Estimate distinct people per page and active day over trailing calendar-day windows."""
    daily = records.groupBy("source", F.expr("to_date(seen) AS day")).agg(
        F.expr("count(*) AS records"), _sketch_agg(precision)
    )
    estimates = [
        F.theta_sketch_estimate(
            _union_sketches(F.expr(f"IF(age < {days}, sketch, NULL)"), precision)
        )
        for days in window_days
    ]
    return (
        daily.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy("source", F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr("max(IF(age = 0, records, NULL)) AS records"),
            *[
                estimate.alias(f"people_{days}d")
                for days, estimate in zip(window_days, estimates)
            ],
        )
        .filter("records IS NOT NULL")
    )


def monthly_sketches(records: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Build one audience sketch per page and month."""
    daily = records.groupBy("source", F.expr("to_date(seen) AS day")).agg(
        _sketch_agg(precision)
    )
    return daily.groupBy("source", month_start("day").alias("month")).agg(
        _union_sketches("sketch", precision).alias("sketch")
    )


def audience_overlap(monthly: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Estimate the audience union and intersection for each company month and personal month.

    The result has one row per pair of months, so its size depends only on the number of months.
    """
    company, personal = (
        monthly.filter(f"source = '{page}'")
        .select("month", "sketch")
        .toDF(f"{page}_month", page)
        for page in ("company", "personal")
    )
    personal_months = personal.agg(F.collect_list("personal_month")).scalar()
    union_size = F.theta_sketch_estimate(
        F.theta_union("company", "personal", precision)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("company", "personal")
    )
    return (
        company.withColumn("personal_months", personal_months)
        .withColumn("personal_month", F.explode("personal_months"))
        .join(personal, "personal_month")
        .select(
            "company_month",
            "personal_month",
            union_size.alias("either_estimate"),
            F.least(intersection_size, union_size).alias("shared_estimate"),
        )
    )

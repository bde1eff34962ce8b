"""Per-profile engagement history at the action and record level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.lists import items, post_urns
from leadloom.operators.ordered import previous_row, with_window_measures, top_rows
from leadloom.operators.records import TIMELINE_ORDER


def actions(records: DataFrame) -> DataFrame:
    """Explode keyed records into one row per like or comment."""
    by_kind = F.create_map(
        F.lit("like"), items("posts_url"), F.lit("comment"), items("comments")
    )
    return (
        records.select("*", F.explode(by_kind).alias("kind", "items"))
        .select("*", F.posexplode("items").alias("position", "item"))
        .select(
            "record_id", "kind", "position", "profile_key", "source", "item", "seen_at"
        )
    )


def comments_by_post(engagements: DataFrame) -> DataFrame:
    """Pair each record's commented posts with its comment texts by position.

    URLs without a post URN are dropped first, the longer list is truncated, and duplicate posts
    keep their last comment. All operations are row-local, so no shuffle is needed.
    """
    return (
        engagements.filter("comment_url IS NOT NULL AND comments IS NOT NULL")
        .withColumns({"posts": post_urns("comment_url"), "texts": items("comments")})
        .selectExpr(
            "record_id",
            """sort_array(transform(
                   slice(posts, 1, size(texts)),
                   (post, i) -> struct(post AS post_urn, i AS turn, texts[i] AS comment_text)
               )) AS pairs""",
        )
        .selectExpr(
            "record_id",
            "inline(filter(pairs, (pair, i) -> NOT pair.post_urn <=> get(pairs, i + 1).post_urn))",
        )
        .drop("turn")
    )


def with_previous_record(records: DataFrame) -> DataFrame:
    """Return each timestamped record with the previous record for the same profile."""
    previous = previous_row("record_id", "seen_at", "source")
    return with_window_measures(
        records, ["profile_key"], TIMELINE_ORDER, before=previous
    ).selectExpr(
        "record_id",
        "profile_key",
        "source",
        "seen_at",
        "before IS NULL AS is_first",
        "before.record_id AS previous_record_id",
        "before.seen_at AS previous_seen_at",
        "before.source AS previous_source",
    )


def latest_visits(records: DataFrame) -> DataFrame:
    """Summarize the two most recent timestamped records for each profile."""
    descending_order = [F.desc(col_name) for col_name in TIMELINE_ORDER]
    return (
        top_rows(records, ["profile_key"], descending_order, 2)
        .groupBy("profile_key")
        .agg(
            F.expr("max(IF(place = 1, seen_at, NULL)) AS latest_seen_at"),
            F.expr("count(*) = 1 AS is_first"),
            F.expr("max(IF(place = 2, seen_at, NULL)) AS previous_seen_at"),
            F.expr("max(IF(place = 2, source, NULL)) AS previous_source"),
        )
    )


def headline_changes(records: DataFrame) -> DataFrame:
    """Return the timestamped records where a profile's headline differs from its previous one."""
    with_headline = records.filter("profile_key <> '' AND occupation <> ''")
    previous = previous_row("occupation", "seen")
    return (
        with_window_measures(
            with_headline, ["profile_key"], TIMELINE_ORDER, before=previous
        )
        .filter("occupation <> before.occupation")
        .selectExpr(
            "record_id",
            "profile_key",
            "before.occupation AS old_occupation",
            "occupation AS new_occupation",
            "to_date(before.seen) AS last_old_on",
            "to_date(seen) AS changed_on",
        )
    )

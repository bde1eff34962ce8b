"""Checks that show what a sync would lose, miscount or leave behind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import fingerprint, null_to_zero
from leadloom.functions.keys import clean_key, last_segment, percent_decode, profile_key
from leadloom.functions.lists import item_count, piece_count
from leadloom.functions.times import scrape_time
from leadloom.operators.ordered import aggregate_with_list
from leadloom.operators.records import DELIVERY_COLUMNS, keyed_leads, keyed_records
from leadloom.operators.rollup import LEAD_COLUMNS, summarize_leads, summarize_records
from leadloom.operators.skew import find_hot_keys, lookup_join
from leadloom.workspace import materialize


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(holds, name) for name, holds in conditions.items()])
    )


def content_fingerprint(engagements: DataFrame) -> Column:
    """A digest that two records share if one is the other delivered again."""
    return fingerprint(
        [name for name in engagements.columns if name not in DELIVERY_COLUMNS]
    )


def with_validation_errors(engagements: DataFrame) -> DataFrame:
    """Add to each record the list of its ``problems``, empty for a sound one.

    Repeats are found on digests and joined back by record id, so neither wide rows nor a record
    that was delivered a billion times pile up anywhere.
    """
    originals = (
        engagements.groupBy(content_fingerprint(engagements))
        .agg(F.expr("min(record_id) AS record_id"))
        .selectExpr("record_id", "true AS _original")
    )
    problems = _matching_condition_names(
        {
            "no_key": F.isnull("profile_url") | (last_segment("profile_url") == ""),
            "bad_time": F.isnull(scrape_time("seen_at")),
            "like_mismatch": piece_count("posts_url") != item_count("posts_url"),
            "comment_mismatch": item_count("comment_url") != item_count("comments"),
            "repeat": F.isnull("_original"),
        }
    )
    checked = engagements.join(originals, "record_id", "left").withColumn(
        "problems", problems
    )
    return checked.drop("_original")


def resolve_urls(urls: DataFrame) -> DataFrame:
    """Each distinct ``url`` with its key, its number of uses and its key's number of spellings."""
    resolved = (
        urls.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(F.expr("count(*) AS uses"))
        .withColumn("segment", last_segment("url"))
        .select(
            "url", "segment", percent_decode("segment").alias("profile_key"), "uses"
        )
    )
    # Counting `uses` keeps both branches of the plan alike, so that they share one scan.
    spellings = resolved.groupBy("profile_key").agg(
        F.expr("count_if(uses > 0) AS spellings")
    )
    return lookup_join(resolved, spellings, ["profile_key"])


def find_key_conflicts(engagements: DataFrame) -> DataFrame:
    """The pairs of a clean key and a profile key that do not stand for just each other.

    A person ``is_split`` over several profile keys, or a profile key ``is_mixed`` from several
    people. ``main_key`` is the most used of a person's keys that are theirs alone.
    """
    pairs = materialize(
        engagements.groupBy("profile_url")
        .count()
        .groupBy(
            clean_key("profile_url").alias("clean_key"),
            profile_key("profile_url").alias("profile_key"),
        )
        .agg(F.expr("sum(count) AS records"))
        .filter("clean_key <> ''")
    )
    mixing = pairs.groupBy("profile_key").agg(F.expr("count(*) > 1 AS is_mixed"))
    judged = lookup_join(pairs, mixing, ["profile_key"], "inner")
    splitting = judged.groupBy("clean_key").agg(
        F.expr("count(*) > 1 AS is_split"),
        F.expr(
            "min(IF(is_mixed, NULL, struct(-records, profile_key))).profile_key AS main_key"
        ),
    )
    return (
        lookup_join(judged, splitting, ["clean_key"], "inner")
        .filter("is_split OR is_mixed")
        .select(
            "clean_key", "profile_key", "records", "is_split", "is_mixed", "main_key"
        )
    )


def reconcile_contacts(engagements: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every key of either table as matched, new or stale, with the rows that a sync passes over."""
    scraped = (
        keyed_records(engagements)
        .groupBy("profile_key")
        .agg(F.expr("count(*) AS records"))
    )
    figures = [
        F.expr("count(*) AS contact_rows"),
        F.expr("max(row_id) AS row_id"),
        F.expr("min(nullif(tags, '')) <> max(nullif(tags, '')) AS tags_conflict"),
    ]
    hot = find_hot_keys(contacts, ["profile_key"])
    stored = aggregate_with_list(
        contacts, ["profile_key"], figures, "row_ids", F.col("row_id"), ["row_id"], hot
    )
    keyed = "profile_key <> ''"
    return (
        scraped.filter(keyed)
        .join(stored.filter(keyed), "profile_key", "full")
        .selectExpr(
            "profile_key",
            """CASE WHEN contact_rows IS NULL THEN 'new'
                    WHEN records IS NULL THEN 'stale'
                    ELSE 'matched' END AS state""",
            "coalesce(records, 0) AS records",
            "coalesce(contact_rows, 0) AS contact_rows",
            "row_id",
            "coalesce(array_remove(row_ids, row_id), array()) AS shadowed_row_ids",
            "coalesce(tags_conflict, false) AS tags_conflict",
        )
    )


def lead_fanout(engagements: DataFrame, leads: DataFrame) -> DataFrame:
    """The keys that several leads share, and the likes and comments this adds to the rollup."""
    repeated = (
        keyed_leads(leads.filter("slug IS NOT NULL"))
        .groupBy("profile_key")
        .agg(
            F.expr("count(*) AS lead_rows"),
            F.count_distinct(F.struct(*LEAD_COLUMNS)).alias("variants"),
        )
        .filter("lead_rows > 1")
    )
    activity = (
        keyed_records(engagements)
        .groupBy("profile_key")
        .agg(
            F.expr("count(*) AS records"),
            F.sum(null_to_zero(piece_count("posts_url"))).alias("likes"),
            F.sum(item_count("comments")).alias("comments"),
        )
    )
    return (
        repeated.join(activity, "profile_key", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "likes * (lead_rows - 1) AS excess_likes",
            "comments * (lead_rows - 1) AS excess_comments",
        )
    )


def find_missing_attributes(engagements: DataFrame, leads: DataFrame) -> DataFrame:
    """The people whose degree, job title or company is not known yet, and which are ``missing``."""
    missing = _matching_condition_names(
        {
            name: F.expr(f"coalesce({name}, '') = ''")
            for name in ("degree", *LEAD_COLUMNS)
        }
    )
    return (
        summarize_records(engagements)
        .join(summarize_leads(leads), "profile_key", "left")
        .select(
            "profile_key",
            "profile_url",
            F.expr("lead_rows IS NOT NULL AS has_lead"),
            missing.alias("missing"),
            "last_seen_date",
        )
        .filter("profile_key <> '' AND size(missing) > 0")
    )


def snapshot_health(engagements: DataFrame) -> DataFrame:
    """Per page and snapshot, its size, its unusable records, and how many of its people are new.

    The window runs over a person's snapshots, of which there is at most one per scrape.
    """
    scrape = ["source", "snapshot_no"]
    return (
        engagements.groupBy(*scrape, profile_key("profile_url").alias("profile_key"))
        .agg(
            F.expr("count(*) AS records"),
            F.count(scrape_time("seen_at")).alias("timed"),
        )
        .selectExpr(
            "*", "min(snapshot_no) OVER (PARTITION BY source, profile_key) AS debut"
        )
        .groupBy(*scrape)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(IF(profile_key <> '', 0, records)) AS keyless_records"),
            F.expr("sum(records - timed) AS untimed_records"),
            F.expr("count_if(profile_key <> '') AS people"),
            F.expr("count_if(profile_key <> '' AND snapshot_no = debut) AS new_people"),
            F.expr(
                "max(IF(profile_key <> '', records, 0)) / sum(records) AS busiest_share"
            ),
        )
    )

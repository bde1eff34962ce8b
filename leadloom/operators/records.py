"""Derive profile keys, timestamps and post URNs from scraped engagement records and leads."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.keys import percent_decode, profile_key
from leadloom.functions.lists import post_urns
from leadloom.functions.times import epoch_millis_date, scrape_time

# Scraped source pages, in order of precedence.
SOURCES = ("company", "personal")

# Sort columns that order a profile's records chronologically.
TIMELINE_ORDER = ("seen", "source_rank", "record_id")

# Ingestion metadata columns, as opposed to the record's payload.
DELIVERY_COLUMNS = ("record_id", "snapshot_no")


def validate_sources(sources: Sequence[str]) -> None:
    """Check that source labels are safe to use in column names and unique ignoring case."""
    if isinstance(sources, str) or not sources:
        raise ValueError("Give the source labels as a list with at least one label")
    if len({label.lower() for label in sources}) != len(sources):
        raise ValueError(
            f"Source labels must differ by more than case: {list(sources)}"
        )
    if any(not label or "." in label or "`" in label for label in sources):
        raise ValueError(
            f"Source labels cannot be empty or hold '.' or '`': {list(sources)}"
        )


def union_sources(source_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-source DataFrames by column name, adding each label as ``source``."""
    validate_sources(list(source_dfs))
    tagged_dfs = [
        df.withColumn("source", F.lit(label)) for label, df in source_dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def keyed_records(
    engagements: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Filter to records with a profile URL and add ``profile_key`` and ``source_rank``."""
    return engagements.filter("profile_url IS NOT NULL").withColumns(
        {
            "profile_key": profile_key("profile_url"),
            "source_rank": F.array_position(F.lit(list(sources)), F.col("source")),
        }
    )


def timed_records(engagements: DataFrame) -> DataFrame:
    """Return the keyed records that have a valid timestamp, parsed into ``seen``."""
    records = keyed_records(engagements).withColumn("seen", scrape_time("seen_at"))
    return records.filter("seen IS NOT NULL")


def post_mentions(engagements: DataFrame) -> DataFrame:
    """Explode keyed records into one row per liked or commented ``post_urn``."""
    posts = F.concat(post_urns("posts_url"), post_urns("comment_url"))
    return keyed_records(engagements).withColumn("post_urn", F.explode(posts))


def post_links(engagements: DataFrame) -> DataFrame:
    """Return the distinct (``profile_key``, ``post_urn``) engagement pairs."""
    return post_mentions(engagements).select("profile_key", "post_urn").distinct()


def keyed_leads(leads: DataFrame) -> DataFrame:
    """Add each lead's percent-decoded slug as ``profile_key``."""
    return leads.withColumn("profile_key", percent_decode("slug"))


def with_history_dates(
    leads: DataFrame,
    zone: str = "UTC",
    names: tuple[str, str] = ("first_engagement", "last_engagement"),
) -> DataFrame:
    """Add the dates, in time zone ``zone``, of the first and last history entries by position."""
    timestamps = [
        F.try_element_at("history.timestamp", F.lit(index)) for index in (1, -1)
    ]
    return leads.withColumns(
        {name: epoch_millis_date(ts, zone) for name, ts in zip(names, timestamps)}
    )

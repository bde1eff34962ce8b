"""The engagement rollup: one enriched row for each person who liked or commented.

The rollup is defined as a join of every record to every lead with the same key, so a duplicate lead
doubles the person's counts and comments. That join is never computed. Records and leads are each
aggregated to one row per person first, and the result is then multiplied by the lead count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import first_present, null_to_zero
from leadloom.functions.lists import item_count, items, piece_count
from leadloom.operators.ordered import (
    aggregate_with_list,
    running_total,
    with_window_measures,
)
from leadloom.operators.records import (
    SOURCES,
    validate_sources,
    keyed_leads,
    keyed_records,
)
from leadloom.operators.skew import HotKeys, find_hot_keys, salted_join

PROFILE_COLUMNS = ("profile_url", "first_name", "last_name", "full_name", "degree")
LEAD_COLUMNS = ("job_title", "company_name", "company_id")
TIME_COLUMNS = ("last_seen_date", "last_commented_at")
LIST_COLUMNS = ("comment_urls", "comment_texts")

_HAS_COMMENTS = "comment_url <> '' OR comments <> ''"


def count_columns(sources: Sequence[str] = SOURCES) -> list[str]:
    """Return the ``likes_<source>`` column names, followed by the ``comments_<source>`` names."""
    return [
        f"{action}_{source}" for action in ("likes", "comments") for source in sources
    ]


def rollup_columns(sources: Sequence[str] = SOURCES) -> list[str]:
    """Return the rollup's column names in output order."""
    base_columns = [
        "profile_key",
        *PROFILE_COLUMNS,
        *LEAD_COLUMNS,
        *TIME_COLUMNS,
        *LIST_COLUMNS,
    ]
    return base_columns + count_columns(sources)


def first_non_null_by_source(
    column: str, order_by: Sequence[str] = ("record_id",)
) -> Column:
    """Aggregate keyed records to the column's first non-null value, by source then ``order_by``."""
    return first_present(column, F.struct("source_rank", *order_by)).alias(column)


def with_source_counts(
    records: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Add like and comment counts per source, set to 0 for sources other than the record's own."""
    validate_sources(sources)
    counts = [
        piece_count("posts_url").cast("bigint"),
        item_count("comments").cast("bigint"),
    ]
    conditions = [F.col("source") == source for source in sources]
    values = [
        F.when(condition, count).otherwise(0)
        for count in counts
        for condition in conditions
    ]
    return records.withColumns(dict(zip(count_columns(sources), values)))


def _records_with_counts(engagements: DataFrame, sources: Sequence[str]) -> DataFrame:
    records = with_source_counts(keyed_records(engagements, sources), sources)
    return records.filter(F.col("source").isin(*sources))


def _comment_lists() -> list[Column]:
    return [items("comment_url").alias("urls"), items("comments").alias("texts")]


def find_hot_profiles(engagements: DataFrame) -> HotKeys:
    """Find the hot profile keys, whose comment lists should be collected in chunks."""
    return find_hot_keys(keyed_records(engagements), ["profile_key"])


def summarize_records(
    engagements: DataFrame,
    sources: Sequence[str] = SOURCES,
    order_by: Sequence[str] = ("record_id",),
    extra: Sequence[Column] = (),
    busy: HotKeys | None = None,
) -> DataFrame:
    """Reduce the records of the given sources to one row per person in a single aggregation.

    ``commented`` holds the ordered comment URLs and texts of the records that have any. It is the
    only column that grows with a person's activity, and it is pruned unless selected. Jobs that
    select it should pass the hot keys as ``busy``. ``extra`` adds aggregates over the keyed records.
    """
    records = _records_with_counts(engagements, sources).withColumn(
        "arrival", F.struct("source_rank", *order_by)
    )
    sort_key = F.col("arrival")
    comments = F.when(F.expr(_HAS_COMMENTS), F.struct(sort_key, *_comment_lists()))
    aggregates = [
        *[first_present(name, sort_key).alias(name) for name in PROFILE_COLUMNS],
        F.expr("left(max(seen_at), 10) AS last_seen_date"),
        F.expr("max(last_commented_at) AS last_commented_at"),
        *[null_to_zero(F.sum(name)).alias(name) for name in count_columns(sources)],
        *extra,
    ]
    return aggregate_with_list(
        records,
        ["profile_key"],
        aggregates,
        "commented",
        comments,
        ["source_rank", *order_by],
        busy,
    )


def summarize_leads(
    leads: DataFrame,
    order_by: Sequence[str] = ("lead_id",),
    columns: Sequence[str] = LEAD_COLUMNS,
) -> DataFrame:
    """Aggregate leads by key to a ``lead_rows`` count and each column's first non-null value."""
    sort_key = F.struct(*order_by)
    return (
        keyed_leads(leads.filter("slug IS NOT NULL"))
        .groupBy("profile_key")
        .agg(
            F.expr("count(*) AS lead_rows"),
            *[first_present(name, sort_key).alias(name) for name in columns],
        )
    )


def attach_leads(
    record_summary: DataFrame, lead_summary: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Join the two summaries and repeat each record's counts and comments once per lead."""
    fanout = F.expr("CAST(coalesce(lead_rows, 1) AS INT)")

    def repeat_per_lead(column: str) -> Column:
        return F.flatten(
            F.transform(column, lambda arr: F.flatten(F.array_repeat(arr, fanout)))
        )

    return (
        record_summary.join(lead_summary, "profile_key", "left")
        .withColumns(
            {
                "comment_urls": repeat_per_lead("commented.urls"),
                "comment_texts": repeat_per_lead("commented.texts"),
                **{name: F.col(name) * fanout for name in count_columns(sources)},
            }
        )
        .drop("commented")
    )


def build_rollup(
    engagements: DataFrame,
    leads: DataFrame,
    sources: Sequence[str] = SOURCES,
    record_order: Sequence[str] = ("record_id",),
    lead_order: Sequence[str] = ("lead_id",),
    split_busy: bool = False,
) -> DataFrame:
    """Build one row per person with profile and company details, comments and counts per source.

    Each descriptive column takes its first non-null value, ordered by position in ``sources``, then
    ``record_order``, then ``lead_order``. Timestamps are compared as strings. Set ``split_busy`` to
    split hot keys if the comment lists will be used; it costs a scan of the profile URLs.
    """
    hot_keys = find_hot_profiles(engagements) if split_busy else None
    record_summary = summarize_records(
        engagements, sources, record_order, busy=hot_keys
    )
    enriched = attach_leads(record_summary, summarize_leads(leads, lead_order), sources)
    return enriched.select(*rollup_columns(sources))


def comment_rows(
    engagements: DataFrame, leads: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return the rollup's two comment lists as rows of ``list_name``, ``position`` and ``item``.

    Positions come from running totals, which avoids collecting all of a person's comments.
    """
    order_by = ["source_rank", "record_id"]
    commented = _records_with_counts(engagements.filter(_HAS_COMMENTS), sources)
    records = commented.select("profile_key", *order_by, *_comment_lists())
    hot_keys = find_hot_keys(records, ["profile_key"])
    totals = {
        f"{name}_so_far": running_total(F.size(name)) for name in ("urls", "texts")
    }
    with_totals = with_window_measures(
        records, ["profile_key"], order_by, hot_keys, **totals
    )
    return (
        salted_join(with_totals, summarize_leads(leads, columns=()), hot_keys, "left")
        .selectExpr(
            "profile_key",
            "int(coalesce(lead_rows, 1)) AS pairings",
            """stack(2, 'comment_urls', urls, urls_so_far, 'comment_texts', texts, texts_so_far)
               AS (list_name, items, so_far)""",
        )
        .selectExpr("*", "(so_far - size(items)) * pairings AS earlier")
        .selectExpr(
            "*", "posexplode(flatten(array_repeat(items, pairings))) AS (nth, item)"
        )
        .selectExpr("profile_key", "list_name", "earlier + nth AS position", "item")
    )


def person_names(engagements: DataFrame) -> DataFrame:
    """Return only the rollup's ``profile_key`` and ``full_name``, which do not depend on leads."""
    return (
        keyed_records(engagements)
        .groupBy("profile_key")
        .agg(first_non_null_by_source("full_name"))
    )


def enrich_records(
    engagements: DataFrame, leads: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Left join records to their leads, returning the rollup's unaggregated detail rows."""
    count_names = count_columns(sources)
    records = with_source_counts(keyed_records(engagements, sources), sources).select(
        "profile_key", "record_id", "source", *count_names
    )
    lead_details = keyed_leads(leads.filter("slug IS NOT NULL")).select(
        "profile_key", "lead_id", *LEAD_COLUMNS
    )
    hot_records, hot_leads = (
        find_hot_keys(df, ["profile_key"]) for df in (records, lead_details)
    )
    return salted_join(records, lead_details, hot_records, "left", hot_leads).select(
        "record_id", "lead_id", "profile_key", "source", *LEAD_COLUMNS, *count_names
    )

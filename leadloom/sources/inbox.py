"""Parse paginated inbox downloads. Page 0 of each download gives the total page count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.skew import lookup_join
from leadloom.sources.responses import (
    entry_columns,
    explode_objects,
    latest_responses,
    parse_bodies,
    string_struct_schema,
)

# Maps the JSON fields of a downloaded message to column names.
MESSAGE_FIELDS = {
    "CONVERSATION ID": "conversation_id",
    "SENDER PROFILE URL": "sender_url",
    "FROM": "sender_name",
    "RECIPIENT PROFILE URLS": "recipient_urls",
    "TO": "recipient_name",
    "DATE": "sent_at",
}

MESSAGE_ORDER = ("fetch_id", "page_no", "position")

_PAGE_SCHEMA = f"""struct<
    paging struct<total bigint>,
    elements array<struct<snapshotData array<{string_struct_schema(MESSAGE_FIELDS)}>>>
>"""


def parse_inbox_pages(responses: DataFrame) -> DataFrame:
    """Parse each page's latest response. ``content`` holds the page ``total`` and ``messages``."""
    latest = latest_responses(responses, "inbox", ["fetch_id", "page_no"])
    content = F.struct(
        F.col("parsed.paging.total"),
        F.expr("get(parsed.elements, 0).snapshotData AS messages"),
    )
    return parse_bodies(
        latest, _PAGE_SCHEMA, F.when(F.isnotnull("parsed.elements"), content)
    )


def _with_total_pages(pages: DataFrame) -> DataFrame:
    totals = pages.filter("page_no = 0").selectExpr(
        "fetch_id", "content.total AS total_pages"
    )
    return lookup_join(pages, totals, ["fetch_id"], "inner").filter(
        "total_pages IS NOT NULL"
    )


def inbox_messages(pages: DataFrame) -> DataFrame:
    """Return one row per message on the readable pages within each download's page range."""
    return (
        _with_total_pages(pages)
        .filter("page_no >= 0 AND page_no < total_pages")
        .select("fetch_id", "page_no", explode_objects("content.messages"))
        .filter("entry IS NOT NULL")
        .selectExpr(*MESSAGE_ORDER, *entry_columns(MESSAGE_FIELDS))
    )


def download_gaps(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each download's page counts by status and the page to resume from.

    Missing pages are counted rather than enumerated, so an implausibly large total adds no cost.
    """
    flagged_pages = _with_total_pages(pages).selectExpr(
        "fetch_id",
        "total_pages",
        "CAST(page_no AS BIGINT) AS page_no",
        "page_no >= 0 AND page_no < total_pages AS expected",
        "content IS NOT NULL AS readable",
    )
    counts = flagged_pages.groupBy("fetch_id").agg(
        F.expr("max(total_pages) AS total_pages"),
        F.expr("count_if(expected AND readable) AS pages_ok"),
        F.expr("count_if(expected AND NOT readable) AS pages_unreadable"),
        F.expr("greatest(max(total_pages), 0) - count_if(expected) AS pages_missing"),
        F.expr("count_if(page_no >= total_pages) AS pages_surplus"),
    )
    # Page 0 is valid whenever there is a total, so the first gap directly follows a valid page.
    valid_pages = flagged_pages.filter("expected AND readable")
    first_gaps = (
        valid_pages.filter("page_no + 1 < total_pages")
        .selectExpr("fetch_id", "page_no + 1 AS page_no")
        .join(valid_pages, ["fetch_id", "page_no"], "left_anti")
        .groupBy("fetch_id")
        .agg(F.expr("min(page_no) AS first_gap"))
    )
    return (
        responses.filter("kind = 'inbox'")
        .groupBy("fetch_id")
        .agg(F.expr("count(*) AS responses"))
        .join(counts, "fetch_id", "left")
        .join(first_gaps, "fetch_id", "left")
        .selectExpr(
            "* EXCEPT (first_gap)",
            "IF(total_pages IS NULL, 0, first_gap) AS resume_page",
        )
    )

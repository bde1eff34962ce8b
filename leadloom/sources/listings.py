"""Parse paginated listings of a hosted table, where each page links to the next."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.graph import traverse_chains
from leadloom.operators.ordered import keep_first_per_key
from leadloom.operators.skew import lookup_join
from leadloom.sources.responses import entry_columns, explode_objects, parse_bodies

# Maps each column of a listed row to its JSON field and data type.
ROW_FIELDS = {
    "row_id": ("id", "bigint"),
    "profile_key": ("profile_key", "string"),
    "full_name": ("full_name", "string"),
    "tags": ("tags", "string"),
}
ALL_FIELDS = tuple(ROW_FIELDS)

ROW_ORDER = ("fetch_id", "page_index", "position")


def parse_listing_pages(
    responses: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse one page per listing and URL, reading only the selected row ``fields``.

    The latest page 0 of a listing is flagged ``is_start``. It takes precedence over other responses
    for the same URL, so a link back to it is detected as a cycle.
    """
    if not fields or set(fields) - set(ROW_FIELDS):
        raise ValueError(f"Choose fields from {list(ROW_FIELDS)}, not {list(fields)}")
    listing_responses = responses.filter("kind = 'contacts'")
    start_pages = (
        listing_responses.filter("page_no = 0")
        .groupBy("fetch_id")
        .agg(F.expr("max(response_id) AS response_id"))
        .selectExpr("response_id", "true AS is_start")
    )
    pages = keep_first_per_key(
        listing_responses.join(start_pages, "response_id", "left"),
        ["fetch_id", "url"],
        [F.desc("is_start"), F.desc("response_id")],
    )
    fields_ddl = ", ".join(" ".join(ROW_FIELDS[name]) for name in fields)
    return parse_bodies(
        pages, f"struct<next string, error string, results array<struct<{fields_ddl}>>>"
    )


def reachable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages reachable by links from the start page, each with its ``page_index``."""
    targets = pages.selectExpr("fetch_id", "url AS link", "response_id AS successor")
    next_links = pages.selectExpr(
        "fetch_id",
        "nullif(content.next, '') AS link",
        "response_id AS node",
        "is_start",
    )
    edges = lookup_join(next_links, targets, ["fetch_id", "link"])
    visited = traverse_chains(edges).selectExpr(
        "node AS response_id", "step AS page_index", "successor AS next_response_id"
    )
    return pages.join(visited, "response_id")


def listed_rows(
    visited_pages: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Return one row per result object on the visited pages."""
    field_mapping = {ROW_FIELDS[name][0]: name for name in fields}
    return (
        visited_pages.select(
            "fetch_id", "page_index", explode_objects("content.results")
        )
        .filter("entry IS NOT NULL")
        .selectExpr(*ROW_ORDER, *entry_columns(field_mapping))
    )


def incomplete_listings(pages: DataFrame, visited_pages: DataFrame) -> DataFrame:
    """Return listings whose pagination did not finish, with the last page and the ``problem``."""
    last_pages = keep_first_per_key(visited_pages, ["fetch_id"], [F.desc("page_index")])
    return (
        pages.select("fetch_id")
        .distinct()
        .join(last_pages, "fetch_id", "left")
        .selectExpr(
            "fetch_id",
            "page_index AS last_page_index",
            "url AS last_url",
            """CASE WHEN page_index IS NULL THEN 'no_start'
                    WHEN content IS NULL THEN 'unreadable_page'
                    WHEN next_response_id IS NOT NULL THEN 'loop'
                    WHEN content.next <> '' THEN 'missing_page'
                    WHEN content.error IS NOT NULL THEN 'error_page' END AS problem""",
        )
        .filter("problem IS NOT NULL")
    )

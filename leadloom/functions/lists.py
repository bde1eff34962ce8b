"""Parse the pipe-delimited lists of liked posts, comment links and comments in scraped data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.columns import ColumnOrName

# Matches the URN that identifies a post in the social network's URLs.
POST_URN = "urn:li:(?:ugcPost|activity):[0-9]+"

# Matches one pipe-delimited item, excluding leading and trailing Unicode whitespace.
_ITEM_PATTERN = r"(?U)[^|\s](?:[^|]*[^|\s])?"


def _extract_matches(text: ColumnOrName, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def items(text: ColumnOrName) -> Column:
    """Split on pipes into trimmed, non-empty items. Return an empty array for null."""
    return _extract_matches(text, _ITEM_PATTERN, 0)


def item_count(text: ColumnOrName) -> Column:
    """Count the non-empty items in the list. Return 0 for null."""
    return F.size(items(text))


def piece_count(text: ColumnOrName) -> Column:
    """Count all items, including empty ones, as the sync does for likes. Return null for null."""
    return F.array_size(F.split(text, r"\|"))


def post_urns(text: ColumnOrName) -> Column:
    """Extract the first post URN from each item, in order. Items without one are skipped."""
    return _extract_matches(text, f"({POST_URN})[^|]*", 1)

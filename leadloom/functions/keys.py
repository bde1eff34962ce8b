"""The profile key: the join key for a person across scrapes, leads, messages and the CRM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.columns import ColumnOrName, as_column

# Replacements that make Spark's form decoder (url_decode) act as a lenient URL path decoder.
_PRE_DECODE_REPLACEMENTS = (
    # Treat a percent sign as a literal unless it starts a valid escape.
    ("%(?![0-9A-Fa-f]{2})", "%25"),
    # In a URL path, a plus sign does not encode a space.
    (r"\+", "%2B"),
    # The JVM emits one U+FFFD for an entire encoded surrogate; Unicode recommends one per byte.
    ("(?i)%ED(?=%[AB][0-9A-F])", "%FF"),
)


def last_segment(url: ColumnOrName) -> Column:
    """Return the last path segment, ignoring trailing slashes. Input with no slash is unchanged."""
    return F.substring_index(F.rtrim(url, F.lit("/")), "/", -1)


def percent_decode(text: ColumnOrName) -> Column:
    """Decode UTF-8 percent escapes once. Malformed escapes are kept; invalid bytes become U+FFFD."""
    text = as_column(text)
    escaped = text
    for pattern, replacement in _PRE_DECODE_REPLACEMENTS:
        escaped = F.regexp_replace(escaped, pattern, replacement)
    return F.when(F.contains(text, F.lit("%")), F.url_decode(escaped)).otherwise(text)


def profile_key(url: ColumnOrName) -> Column:
    """Return the decoded last segment of a profile URL, preserving case and query strings."""
    return percent_decode(last_segment(url))


def _strip_query_and_fragment(text: ColumnOrName) -> Column:
    return F.trim(F.substring_index(F.substring_index(text, "?", 1), "#", 1))


def clean_key(url: ColumnOrName) -> Column:
    """Return the lowercase profile key after stripping the URL's query, fragment and outer spaces."""
    return F.lower(profile_key(_strip_query_and_fragment(url)))


def clean_stored_key(key: ColumnOrName) -> Column:
    """Normalize an already extracted and decoded key the same way as :func:`clean_key`."""
    return F.lower(_strip_query_and_fragment(key))

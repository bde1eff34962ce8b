"""Small general-purpose column expressions and order-aware aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def empty_to_null(column: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.nullif(column, F.lit(""))


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with zero, for example after an outer join or a sum over no rows."""
    return F.coalesce(column, F.lit(0))


def first_present(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the first non-null value in a group, ordered by ``order``."""
    return F.min_by(value, F.when(F.isnotnull(value), as_column(order)))


def last_present(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the last non-null value in a group, ordered by ``order``."""
    return F.max_by(value, F.when(F.isnotnull(value), as_column(order)))


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns to a 32-byte SHA-256 digest, to compare wide rows without shuffling them.

    Null and the empty string produce different digests.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))

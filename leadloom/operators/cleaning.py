"""Clean records for upserts and strict JSON serialization."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leadloom.functions.columns import empty_to_null
from leadloom.functions.finite import (
    FLOAT_TYPES,
    count_non_finite,
    first_non_finite,
    sanitize,
)
from leadloom.functions.strict_json import to_json_with_nulls


def require_columns(
    df: DataFrame, columns: Iterable[str], label: str = "The table"
) -> None:
    """Raise ``ValueError`` if any of the required columns is missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{label} lacks required columns: {', '.join(missing)}")


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace top-level empty strings, NaN and infinities with null, leaving nested values as is."""
    cleaned = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            cleaned[field.name] = empty_to_null(field.name)
        elif isinstance(field.dataType, FLOAT_TYPES):
            cleaned[field.name] = sanitize(F.col(field.name), field.dataType)
    return df.withColumns(cleaned)


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key. Raise ``ValueError`` if the key column is missing."""
    require_columns(df, [key], "The source")
    return df.filter(F.isnotnull(key))


def clean_records(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Normalize missing values, drop null keys and deduplicate, keeping the first row per key.

    ``dropped_repeats`` counts the duplicates removed for each key.
    """
    keyed = drop_null_keys(normalize_missing(df), key)
    values = F.struct(
        *[name for name in df.columns if name not in (key, "dropped_repeats")]
    )
    return (
        keyed.groupBy(key)
        .agg(
            F.min_by(values, order_by).alias("first"),
            F.expr("count(*) - 1 AS dropped_repeats"),
        )
        .select(key, "first.*", "dropped_repeats")
    )


def sanitize_rows(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all columns, including nested values."""
    return df.withColumns(
        {f.name: sanitize(F.col(f.name), f.dataType) for f in df.schema}
    )


def audit_non_finite(df: DataFrame, id_column: str) -> DataFrame:
    """Report each row's strict JSON validity, non-finite value count and first violation."""
    record = F.struct(*df.columns)
    return df.select(
        id_column,
        count_non_finite(record, df.schema).alias("bad_values"),
        first_non_finite(record, df.schema).alias("first_bad"),
    ).select(id_column, F.expr("bad_values = 0 AS is_valid"), "bad_values", "first_bad")


def with_json_payload(df: DataFrame, exclude_columns: Sequence[str]) -> DataFrame:
    """Serialize each row to a strict JSON ``payload`` and count its top-level ``null_members``."""
    payload_columns = df.drop(*exclude_columns).columns
    null_flags = [F.isnull(name).cast("int") for name in payload_columns]
    return sanitize_rows(df).withColumns(
        {
            "payload": to_json_with_nulls(F.struct(*payload_columns)),
            "null_members": reduce(operator.add, null_flags),
        }
    )

"""Detect and replace NaN and infinity (invalid in strict JSON) in nested structs, arrays and maps.

Each function traverses the column's schema once and builds a single expression. Branches without
floating-point fields are skipped and add no runtime cost.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from leadloom.functions.columns import null_to_zero

FLOAT_TYPES = (DoubleType, FloatType)


def _contains_floats(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return bool(_float_fields(dtype))
    if isinstance(dtype, ArrayType):
        return _contains_floats(dtype.elementType)
    if isinstance(dtype, MapType):
        return _contains_floats(dtype.valueType)
    return isinstance(dtype, FLOAT_TYPES)


def _float_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if _contains_floats(field.dataType)]


def _is_non_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison covers NaN, +inf and -inf.
    return F.abs(value) >= math.inf


def sanitize(value: Column, dtype: DataType) -> Column:
    """Recursively replace non-finite numbers with null, leaving other values unchanged."""
    if not _contains_floats(dtype):
        return value
    if isinstance(dtype, StructType):
        fields = [sanitize(value[f.name], f.dataType).alias(f.name) for f in dtype]
        return F.when(F.isnotnull(value), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: sanitize(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(value, lambda _, v: sanitize(v, dtype.valueType))
    return F.when(~_is_non_finite(value), value)


def count_non_finite(value: Column, dtype: DataType) -> Column:
    """Recursively count the non-finite numbers in the value. Return 0 for null."""
    zero = F.expr("0L")
    if not _contains_floats(dtype):
        return zero
    if isinstance(dtype, StructType):
        counts = [
            count_non_finite(value[f.name], f.dataType) for f in _float_fields(dtype)
        ]
        return reduce(operator.add, counts)
    if isinstance(dtype, ArrayType):
        return null_to_zero(
            F.aggregate(
                value, zero, lambda acc, x: acc + count_non_finite(x, dtype.elementType)
            )
        )
    if isinstance(dtype, MapType):
        return count_non_finite(F.map_values(value), ArrayType(dtype.valueType))
    return F.when(_is_non_finite(value), 1).otherwise(zero)


def first_non_finite(value: Column, dtype: DataType) -> Column:
    """Return the path and value of the first non-finite number, or null if there is none.

    The search is depth-first, and the result is formatted like ``root.a[1] = nan``.
    """
    return _prefixed_path(F.lit("root"), value, dtype)


def _prefixed_path(prefix: Column, value: Column, dtype: DataType) -> Column:
    return F.concat(prefix, _non_finite_path(value, dtype))


def _non_finite_path(value: Column, dtype: DataType) -> Column:
    if not _contains_floats(dtype):
        return F.lit(None).cast("string")
    if isinstance(dtype, StructType):
        fields = _float_fields(dtype)
        paths = [
            _prefixed_path(F.lit(f".{f.name}"), value[f.name], f.dataType)
            for f in fields
        ]
        return F.coalesce(*paths)
    if isinstance(dtype, ArrayType):
        paths = F.transform(
            value,
            lambda x, i: _prefixed_path(
                F.format_string("[%s]", i), x, dtype.elementType
            ),
        )
        return F.get(F.array_compact(paths), 0)
    if isinstance(dtype, MapType):
        paths = F.transform_values(
            value,
            lambda k, v: _prefixed_path(
                F.concat(F.lit("."), k.cast("string")), v, dtype.valueType
            ),
        )
        return F.get(F.array_compact(F.map_values(paths)), 0)
    return (
        F.when(F.isnan(value), " = nan")
        .when(value == math.inf, " = inf")
        .when(value == -math.inf, " = -inf")
    )

"""JSON parsing and serialization with stricter validation than Spark's defaults."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from leadloom.functions.columns import ColumnOrName
from leadloom.functions.finite import count_non_finite, first_non_finite

_NO_LIMIT = str(2**31 - 1)
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": "misfit",
}

# Two parser limits are not configurable: variant size (128 MiB) and field name length (below).
_MAX_NAME_LENGTH = 50_000


def _shallow_schema(kind: DataType, is_root: bool = True) -> DataType:
    """Return the top-level schema, with variants in place of field values and array elements."""
    if isinstance(kind, StructType) and is_root:
        return StructType(
            [StructField(f.name, _shallow_schema(f.dataType, False)) for f in kind]
        )
    return ArrayType(VariantType()) if isinstance(kind, ArrayType) else VariantType()


def _type_to_sql(kind: DataType, int_type: str) -> str:
    """Render the data type as SQL DDL, replacing each ``bigint`` with ``int_type``."""
    if isinstance(kind, StructType):
        return f"struct<{', '.join(f'`{f.name}` {_type_to_sql(f.dataType, int_type)}' for f in kind)}>"
    if isinstance(kind, ArrayType):
        return f"array<{_type_to_sql(kind.elementType, int_type)}>"
    return int_type if isinstance(kind, LongType) else kind.simpleString()


def _transform_children(
    value: Column, kind: DataType, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to each array element or struct field, passing its value and data type."""
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: func(x, kind.elementType))
    fields = [func(value[f.name], f.dataType).alias(f.name) for f in kind]
    return F.when(value.isNotNull(), F.struct(*fields))


def _cast_integers(value: Column, kind: DataType) -> Column:
    if isinstance(kind, LongType):
        return json_integer(value)
    has_integers = _type_to_sql(kind, "bigint") != _type_to_sql(kind, "variant")
    return _transform_children(value, kind, _cast_integers) if has_integers else value


def _from_variant(value: Column, kind: DataType) -> Column:
    # A plain cast would coerce true, "7" and 7.9 to integers, so read bigints as variants first.
    return _cast_integers(
        F.try_variant_get(value, "$", _type_to_sql(kind, "variant")), kind
    )


def _from_shallow(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType):
        return _transform_children(value, kind, _from_variant)
    return _from_variant(value, kind)


def _parse_wrapped(
    text: ColumnOrName, prefix: str, suffix: str, *fields: StructField
) -> Column:
    """Parse the text inside a wrapper object that ends with the text's ``checksum``."""
    trailer = F.format_string(suffix + ',"checksum":%d}', F.xxhash64(text))
    wrapper_schema = StructType([*fields, StructField("checksum", LongType())])
    return F.from_json(
        F.concat(F.lit(prefix), text, trailer), wrapper_schema, STRICT_OPTIONS
    )


def _parse_in_array(text: ColumnOrName) -> Column:
    return _parse_wrapped(text, '{"skipped":[', "]")


def _parse_as_member(text: ColumnOrName, kind: DataType) -> Column:
    """Parse permissively into ``value``, setting the corrupt-record field ``misfit`` on mismatch."""
    fields = StructField("value", kind), StructField("misfit", StringType())
    return _parse_wrapped(text, '{"value":', "", *fields)


def is_json(text: ColumnOrName) -> Column:
    """Check whether the entire text is exactly one valid JSON value of any type.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    parsed twice, as an array element and as an object field, each time followed by its checksum.
    Only a single complete value is valid in both positions.
    """
    results = _parse_in_array(text), _parse_wrapped(text, '{"skipped":', "")
    return reduce(
        operator.and_,
        [parsed.checksum.eqNullSafe(F.xxhash64(text)) for parsed in results],
    )


def _has_overflow(text: ColumnOrName, kind: DataType, shallow_value: Column) -> Column:
    """Check for structurally valid data that is missing from ``shallow_value`` due to its size.

    Reparses without variants, so parsing can fail on a schema mismatch but not on the size limit.
    """
    if isinstance(kind, ArrayType):
        elements = _parse_as_member(
            text, DataType.fromDDL("array<struct<unread string>>")
        ).value
        return shallow_value.isNull() & F.forall(elements, lambda x: x.isNotNull())
    raw_types = {True: ArrayType(StringType()), False: StringType()}
    raw_fields = [
        StructField(f.name, raw_types[isinstance(f.dataType, ArrayType)]) for f in kind
    ]

    def has_dropped_field(raw: Column) -> Column:
        return reduce(
            operator.or_,
            [raw[n].isNotNull() & shallow_value[n].isNull() for n in kind.names],
        )

    return F.exists(
        F.array(_parse_as_member(text, StructType(raw_fields)).value), has_dropped_field
    )


def _has_long_name(text: ColumnOrName, kind: DataType) -> Column:
    """Check whether the text has the expected outer brackets and a field name too long to parse."""
    opening, closing = "[]" if isinstance(kind, ArrayType) else "{}"
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    pattern = F.lit(rf'[{{,]\s*+"[^"]{{{_MAX_NAME_LENGTH},}}+"\s*:')
    return (
        trimmed.startswith(opening) & trimmed.endswith(closing) & F.rlike(text, pattern)
    )


def parse_strict_json(
    text: ColumnOrName, schema: str, record_id: Column | None = None
) -> Column:
    """Parse a JSON object or array of objects that passes :func:`is_json`; otherwise return null.

    A field of the wrong type becomes null without affecting other fields, and only JSON integer
    literals are accepted as ``bigint``. Arrays may have any length, and a structural mismatch
    returns null regardless of size. The job fails only when structurally valid text exceeds a
    parser limit, such as a single 128 MiB element. The error message includes ``record_id``.
    """
    kind = DataType.fromDDL(schema)
    checksum = F.xxhash64(text)

    def validate_and_cast(parsed: Column) -> Column:
        is_valid_in_array = parsed.listed.checksum == checksum
        member = parsed.member
        too_large = (
            member.misfit.isNotNull()
            & is_json(text)
            & _has_overflow(text, kind, member.value)
        )
        name_too_long = is_valid_in_array.isNull() & _has_long_name(text, kind)
        error_message = F.concat_ws(
            " ",
            F.lit("Beyond the limits of the JSON parser:"),
            F.lit(record_id).cast("string"),
        )
        convert = _from_variant if isinstance(kind, ArrayType) else _from_shallow
        return F.when(too_large | name_too_long, F.raise_error(error_message)).when(
            is_valid_in_array & (member.checksum == checksum),
            _transform_children(member.value, kind, convert),
        )

    in_array = _parse_in_array(text).alias("listed")
    as_member = _parse_as_member(text, _shallow_schema(kind))
    # A single-element array binds the parse results to a lambda variable, so they are evaluated once.
    return F.get(
        F.transform(
            F.array(F.struct(in_array, as_member.alias("member"))), validate_and_cast
        ),
        0,
    )


def json_integer(value: ColumnOrName) -> Column:
    """Extract a JSON integer from a variant. Return null for ``"3"``, ``2.5`` or ``true``."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def json_string(value: ColumnOrName) -> Column:
    """Extract a JSON string from a variant. Return null for ``3``, ``true`` or an array."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def quote_huge_integers(text: ColumnOrName) -> Column:
    """Quote integer field values longer than 38 digits, which the parser would otherwise round."""
    return F.regexp_replace(
        text, r'"(?<=\w")\s*:\s*(-?[1-9][0-9]{38,}+)(?=\s*[,}])', '":"$1"'
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize with explicit nulls, so that consumers clear a field instead of keeping its value."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def to_strict_json(value: Column, kind: DataType) -> Column:
    """Serialize with explicit nulls. Fail the job on NaN or infinity, reporting the field path."""
    error_message = F.concat(
        F.lit("Not valid in strict JSON: "), first_non_finite(value, kind)
    )
    is_valid = count_non_finite(value, kind) == 0
    return F.when(is_valid, to_json_with_nulls(value)).otherwise(
        F.raise_error(error_message)
    )

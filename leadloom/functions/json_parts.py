"""Lossless parsing, editing and serialization of valid JSON.

Spark's parser would round long decimals, turn ``1e400`` into a string, and return the same text for
``"7"`` and ``7``. To avoid this, :func:`parse_json_part` first encodes every scalar as a string
prefixed with a one-letter type tag. A *part* is an array or object encoded this way, or the content
of a tagged string.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.columns import ColumnOrName
from leadloom.functions.strict_json import STRICT_OPTIONS

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NEXT_LITERAL_PATTERN = (
    rf'\G((?:"{_REST_OF_STRING}|[\s\[\]{{}}:,]++)*+)([^\s"\[\]{{}}:,]++)'
)


def parse_json_part(text: ColumnOrName) -> Column:
    """Encode a JSON array or object as a part: tag strings and keys ``s``, other scalars ``n``."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    tagged = F.regexp_replace(trimmed, f'"({_REST_OF_STRING})', '"s$1')
    return F.regexp_replace(tagged, _NEXT_LITERAL_PATTERN, '$1"n$2"')


def literal_part(text: str) -> Column:
    """Return the part for ``null``, ``true``, a number, or an empty array or object."""
    return F.lit(text if text[0] in "[{" else f"n{text}")


def _part_to_json(part: Column) -> Column:
    quoted = F.btrim(F.to_json(F.array(part)), F.lit("[]"))
    return F.when(part.startswith("[") | is_object(part), part).otherwise(quoted)


def closed(part: Column) -> Column:
    """Serialize a part to untagged JSON. Parts extracted from an array or object are single-line."""
    return F.regexp_replace(
        _part_to_json(part), f'"n([^"]*+)"|(")s({_REST_OF_STRING})', "$1$2$3"
    )


def is_object(part: Column) -> Column:
    """Check whether the part is a JSON object."""
    return part.startswith("{")


def entries(part: Column) -> Column:
    """Return the elements of a JSON array as parts, or null if the part is not an array."""
    return F.when(
        part.startswith("["), F.from_json(part, "array<string>", STRICT_OPTIONS)
    )


def members(part: Column, keys: Sequence[str]) -> Column:
    """Extract the given keys into a struct of parts, or return null if the part is not an object."""
    tagged_ddl, untagged_ddl = (
        ", ".join(f"`{tag}{key}` string" for key in keys) for tag in ("s", "")
    )
    parsed = F.from_json(part, tagged_ddl, STRICT_OPTIONS).cast(
        f"struct<{untagged_ddl}>"
    )
    return F.when(is_object(part), parsed)


def string(part: Column) -> Column:
    """Return the unescaped value of a JSON string, or null if the part is not a string."""
    return F.when(part.startswith("s"), F.substr(part, F.lit(2)))


def transform_entries(part: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the whole array of element parts. Non-array parts are unchanged."""
    joined = F.array_join(F.transform(func(entries(part)), _part_to_json), ",")
    return F.when(
        part.startswith("["), F.concat(F.lit("["), joined, F.lit("]"))
    ).otherwise(part)


def transform_members(
    part: Column, transforms: Mapping[str, Callable[[Column], Column]]
) -> Column:
    """Apply per-key transforms to a JSON object's values. Non-object parts are unchanged."""

    def transform_value(key: Column, value: Column) -> Column:
        cases = [
            F.when(key == f"s{name}", func(value)) for name, func in transforms.items()
        ]
        return F.coalesce(*cases, value)

    def serialize_member(member: Column) -> Column:
        return F.concat(
            _part_to_json(member.key), F.lit(":"), _part_to_json(member.value)
        )

    updated = F.transform_values(
        F.from_json(part, "map<string, string>", STRICT_OPTIONS), transform_value
    )
    joined = F.array_join(F.transform(F.map_entries(updated), serialize_member), ",")
    return F.when(is_object(part), F.concat(F.lit("{"), joined, F.lit("}"))).otherwise(
        part
    )


def edited(text: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Parse a JSON array or object, apply ``func`` to its part, and serialize the result."""
    # A single-element array binds each step's result to a lambda variable, so it is evaluated once.
    return F.transform(F.transform(F.array(parse_json_part(text)), func), closed)[0]


def extract_json_entries(text: ColumnOrName, key: str) -> Column:
    """Return the JSON text of each element in the array stored under ``key`` in a JSON object."""
    elements = F.from_json(
        parse_json_part(text), f"`s{key}` array<string>", STRICT_OPTIONS
    )[f"s{key}"]
    return F.transform(elements, closed)

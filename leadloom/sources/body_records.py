"""Extract and redact person records in any saved JSON request or response body.

Records are the objects in a top-level array, in the ``items`` and ``results`` arrays, and in
``elements[*].snapshotData``. A body that is not entirely valid JSON yields no records.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions import json_parts
from leadloom.functions.strict_json import is_json

# JSON fields that identify a person, mapped to their output column names.
IDENTIFIER_FIELDS = {
    "profileUrl": "profile_url",
    "profileSlug": "slug",
    "SENDER PROFILE URL": "sender_url",
    "RECIPIENT PROFILE URLS": "recipient_urls",
    "profile_key": "profile_key",
}

_TOP, _ROW_LISTS = "top", ("items", "results")


def _record_lists(body: Column) -> Column:
    """Return the candidate record arrays in a parsed body, each labelled with its ``list`` name."""

    def label_list(name: Column | str, part: Column) -> Column:
        return F.struct(F.lit(name).cast("string").alias("list"), part.alias("part"))

    def extract_snapshot_data(element: Column, index: Column) -> Column:
        return label_list(
            index, json_parts.members(element, ["snapshotData"]).snapshotData
        )

    def extract_lists(root: Column) -> Column:
        root_lists = F.array(
            label_list(_TOP, body),
            *[label_list(name, root[name]) for name in _ROW_LISTS]
        )
        elements = F.coalesce(json_parts.entries(root.elements), F.array())
        return F.concat(root_lists, F.transform(elements, extract_snapshot_data))

    return F.transform(
        F.array(json_parts.members(body, [*_ROW_LISTS, "elements"])), extract_lists
    )[0]


def explode_body_records(df: DataFrame, body: str) -> DataFrame:
    """Explode ``body`` into one row per record, with ``list``, ``position`` and its identifiers."""
    other_columns = df.drop(body).columns
    parsed = F.when(is_json(body), F.array(json_parts.parse_json_part(body)))
    identifiers = [
        json_parts.string(F.col("entry")[f]).alias(c)
        for f, c in IDENTIFIER_FIELDS.items()
    ]
    return (
        df.select(
            *other_columns,
            F.inline_outer(F.flatten(F.transform(parsed, _record_lists)))
        )
        .select(
            *other_columns,
            "list",
            F.posexplode_outer(json_parts.entries(F.col("part")))
        )
        .filter(json_parts.is_object(F.col("col")))
        .withColumn("entry", json_parts.members(F.col("col"), list(IDENTIFIER_FIELDS)))
        .select(*other_columns, "list", F.col("pos").alias("position"), *identifiers)
    )


def without_records(body: str, get_positions: Callable[[Column], Column]) -> Column:
    """Redact records from a valid JSON body, given the sorted positions to redact in each list.

    All other values keep their positions. The placeholder is an empty object in a top-level array,
    where readers only accept objects, and ``null`` elsewhere, which readers skip.
    """

    def make_redactor(
        name: Column | str, placeholder: str
    ) -> Callable[[Column], Column]:
        def build_mask(positions: Column) -> Column:
            def build_segment(position: Column, index: Column) -> Column:
                num_skipped = position - F.coalesce(
                    F.get(positions, index - 1) + 1, F.lit(0)
                )
                return F.array_append(F.array_repeat(F.lit(False), num_skipped), True)

            return F.coalesce(
                F.flatten(F.transform(positions, build_segment)), F.array()
            )

        def redact_entry(entry: Column, should_redact: Column) -> Column:
            return F.when(
                should_redact & entry.isNotNull(), json_parts.literal_part(placeholder)
            ).otherwise(entry)

        mask = F.transform(
            F.array(get_positions(F.lit(name).cast("string"))), build_mask
        )[0]
        return lambda part: json_parts.transform_entries(
            part, lambda e: F.zip_with(e, mask, redact_entry)
        )

    def redact_snapshot_data(part: Column, index: Column) -> Column:
        return json_parts.transform_members(
            part, {"snapshotData": make_redactor(index, "null")}
        )

    def redact_elements(part: Column) -> Column:
        return json_parts.transform_entries(
            part, lambda parts: F.transform(parts, redact_snapshot_data)
        )

    def redact_root(part: Column) -> Column:
        redactors = {
            "elements": redact_elements,
            **{name: make_redactor(name, "null") for name in _ROW_LISTS},
        }
        object_case = F.when(
            json_parts.is_object(part), json_parts.transform_members(part, redactors)
        )
        return object_case.otherwise(make_redactor(_TOP, "{}")(part))

    return json_parts.edited(body, redact_root)

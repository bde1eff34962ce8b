"""Shared helpers for parsing the raw JSON bodies of saved responses.

Retries are saved alongside the original attempt, and only the latest is used, even if it is
malformed. A parsed response has typed ``content``, which is null if the body is unreadable. The
raw ``body`` is retained only in that case, so that it can be quarantined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.strict_json import parse_strict_json
from leadloom.operators.ordered import keep_first_per_key
from leadloom.session import session_settings
from leadloom.workspace import materialize


def latest_responses(
    responses: DataFrame, kind: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest response of the given ``kind`` for each combination of ``key_cols``."""
    return keep_first_per_key(
        responses.filter(F.col("kind") == kind), key_cols, [F.desc("response_id")]
    )


def materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with the session settings that its JSON parsing requires."""
    settings = {
        # JSON allows duplicate keys in an object. The last value is used.
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.json.enablePartialResults": "true",
    }
    with session_settings(df.sparkSession, settings):
        return materialize(df)


def parse_bodies(
    responses: DataFrame, schema: str, content: Column | None = None
) -> DataFrame:
    """Parse each body once and materialize the result for reuse by downstream steps.

    ``content`` may transform the ``parsed`` column, or evaluate to null to reject the body.
    """
    response_label = F.format_string("response %d from %s", "response_id", "url")
    return materialize_parsed(
        responses.withColumn(
            "parsed", parse_strict_json("body", schema, response_label)
        )
        .withColumn("content", F.col("parsed") if content is None else content)
        .withColumn("body", F.expr("IF(content IS NULL, body, NULL)"))
        .drop("parsed")
    )


def parse_object_lists(responses: DataFrame, object_schema: str) -> DataFrame:
    """Parse each body as a JSON array, rejecting it unless every entry is an object."""
    validated_content = F.expr(
        "IF(forall(parsed, entry -> entry IS NOT NULL), parsed, NULL)"
    )
    return parse_bodies(responses, f"array<{object_schema}>", validated_content)


def unreadable_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that failed to parse, with their original columns, for quarantine."""
    return parsed.filter("content IS NULL").select(
        "response_id", "fetch_id", "kind", "url", "page_no", "fetched_at", "body"
    )


def string_struct_schema(string_fields: Mapping[str, str], *typed_fields: str) -> str:
    """Build a DDL struct schema with ``string_fields`` as strings, followed by ``typed_fields``."""
    fields = [f"`{field}` string" for field in string_fields]
    return f"struct<{', '.join([*fields, *typed_fields])}>"


def explode_objects(array_col: str) -> Column:
    """Explode an array into one row per element, as ``position`` and ``entry``."""
    return F.posexplode(array_col).alias("position", "entry")


def entry_columns(field_mapping: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that alias each field of ``entry`` to its mapped column name."""
    return [f"entry.`{field}` AS {column}" for field, column in field_mapping.items()]

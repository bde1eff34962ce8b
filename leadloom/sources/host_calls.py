"""Parse the log of API requests to and responses from the host of the contacts table.

A body is readable if it is a single, complete JSON object. Its entries are the objects in one of
its arrays, indexed from 0. Ids and positions must be JSON integers, and keys and reasons must be
JSON strings; values of any other type are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.json_parts import extract_json_entries
from leadloom.functions.strict_json import json_string, parse_strict_json
from leadloom.sources.responses import explode_objects, materialize_parsed

# The host writes each batch atomically. For any other status, the outcome is unknown.
IS_SUCCESS = "status BETWEEN 200 AND 299"
IS_CLIENT_ERROR = "status BETWEEN 400 AND 499"

_ROWS_SCHEMA = "array<struct<id bigint, profile_key variant>>"
_REJECTIONS_SCHEMA = "array<struct<position bigint, reason variant>>"


def _parse_body(body_col: str, fields_ddl: str) -> Column:
    return parse_strict_json(
        body_col,
        f"struct<{fields_ddl}>",
        F.format_string(f"{body_col} of call %d", "call_id"),
    )


def _normalize_rows(rows: Column) -> Column:
    def normalize_row(row: Column) -> Column:
        key = json_string(row.profile_key).alias("profile_key")
        return F.when(row.isNotNull(), F.struct(row.id.alias("row_id"), key))

    return F.transform(rows, normalize_row)


def parse_call_responses(calls: DataFrame) -> DataFrame:
    """Parse each response into ``is_readable``, its returned ``rows`` and ``rejected`` entries."""
    fields_ddl = (
        f"items {_ROWS_SCHEMA}, results {_ROWS_SCHEMA}, rejected {_REJECTIONS_SCHEMA}"
    )
    returned_rows = F.expr("IF(action = 'list', answer.results, answer.items)")
    rejected = F.transform(
        "answer.rejected",
        lambda entry: entry.withField("reason", json_string(entry.reason)),
    )
    return materialize_parsed(
        calls.withColumn("answer", _parse_body("response_body", fields_ddl)).select(
            "call_id",
            "action",
            "status",
            "response_body",
            F.isnotnull("answer").alias("is_readable"),
            _normalize_rows(returned_rows).alias("rows"),
            rejected.alias("rejected"),
        )
    )


def parse_write_requests(calls: DataFrame) -> DataFrame:
    """Parse each create and update request into ``rows``, with their raw JSON as ``items``.

    Numbers keep their original formatting. ``request_body`` is retained only if it is unreadable.
    """
    items = F.when(
        F.isnotnull("request"), extract_json_entries("request_body", "items")
    )
    return materialize_parsed(
        calls.filter("action IN ('create', 'update')")
        .withColumn("request", _parse_body("request_body", f"items {_ROWS_SCHEMA}"))
        .select(
            "call_id",
            "action",
            "status",
            F.expr("IF(request IS NULL, request_body, NULL) AS request_body"),
            F.isnotnull("request").alias("is_readable"),
            _normalize_rows(F.col("request.items")).alias("rows"),
            items.alias("items"),
        )
    )


def sent_items(requests: DataFrame) -> DataFrame:
    """Return one row per request entry: its call, ``position``, ``row_id``, key and JSON ``item``."""
    return (
        requests.withColumn("entries", F.arrays_zip("rows", "items"))
        .select("call_id", "action", "status", explode_objects("entries"))
        .filter("entry.rows IS NOT NULL")
        .selectExpr("* EXCEPT (entry)", "entry.rows.*", "entry.items AS item")
    )


def requested_creates(calls: DataFrame) -> DataFrame:
    """Return one row per create call and distinct ``profile_key`` in its request."""
    rows = _normalize_rows(
        _parse_body("request_body", f"items {_ROWS_SCHEMA}")["items"]
    )
    creates = calls.filter("action = 'create'").select(
        "call_id", rows.profile_key.alias("keys")
    )
    return materialize_parsed(creates).selectExpr(
        "call_id", "explode(array_distinct(keys)) profile_key"
    )


def confirmation_responses(responses: DataFrame) -> DataFrame:
    """Filter to successful create and list responses, which may contain new ids."""
    return responses.filter(f"action IN ('create', 'list') AND {IS_SUCCESS}")


def confirmed_rows(responses: DataFrame) -> DataFrame:
    """Return the call, ``position``, id and key of each entry in :func:`confirmation_responses`."""
    return (
        confirmation_responses(responses)
        .select("call_id", "action", explode_objects("rows"))
        .filter("entry IS NOT NULL")
        .select("call_id", "action", "position", "entry.*")
    )


def id_observations(responses: DataFrame) -> DataFrame:
    """Return the :func:`confirmed_rows` that map a non-empty key to a host row id."""
    return confirmed_rows(responses).filter("row_id IS NOT NULL AND profile_key <> ''")


def read_id_observations(calls: DataFrame) -> DataFrame:
    """Extract :func:`id_observations` from raw calls, parsing only the confirmation responses."""
    return id_observations(parse_call_responses(confirmation_responses(calls)))


def rejections(responses: DataFrame) -> DataFrame:
    """Return one row per call and rejected ``position``, with the first ``reason`` given."""
    return (
        responses.selectExpr("call_id", "posexplode(rejected) AS (turn, entry)")
        .filter("entry.position IS NOT NULL")
        .groupBy("call_id", "entry.position")
        .agg(F.min_by("entry.reason", "turn").alias("reason"))
    )

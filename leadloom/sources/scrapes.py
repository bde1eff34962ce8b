"""Parse the scraping service's output: run logs, the result files they link to, and lead lists."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.strict_json import quote_huge_integers
from leadloom.operators.ordered import with_window_measures, next_non_null
from leadloom.operators.skew import lookup_join
from leadloom.sources.responses import (
    entry_columns,
    explode_objects,
    latest_responses,
    parse_object_lists,
    string_struct_schema,
)

RESULT_HOST = "files.example"

# Map the JSON fields of scraped records and stored leads to column names.
RECORD_FIELDS = {
    "profileUrl": "profile_url",
    "firstName": "first_name",
    "lastName": "last_name",
    "fullName": "full_name",
    "degree": "degree",
    "occupation": "occupation",
    "postsUrl": "posts_url",
    "commentUrl": "comment_url",
    "comments": "comments",
    "timestamp": "seen_at",
    "lastCommentedAt": "last_commented_at",
}
LEAD_FIELDS = {
    "profileSlug": "slug",
    "jobTitle": "job_title",
    "companyName": "company_name",
    "companyId": "company_id",
}

RECORD_ORDER = ("run_id", "position")
LEAD_ORDER = ("response_id", "position")


def with_result_url(runs: DataFrame, host: str = RESULT_HOST) -> DataFrame:
    """Replace each run's log with its first link to a ``result.json`` on ``host``, if any."""
    url_pattern = rf"(?U)https://{re.escape(host)}/\S+?/result\.json"
    return runs.withColumn(
        "result_url", F.regexp_substr("log_text", F.lit(url_pattern))
    ).drop("log_text")


def parse_result_files(responses: DataFrame) -> DataFrame:
    """Parse the latest download of each result file."""
    latest = latest_responses(responses, "result", ["url"])
    return parse_object_lists(latest, string_struct_schema(RECORD_FIELDS))


def _join_result_files(linked_runs: DataFrame, files: DataFrame, how: str) -> DataFrame:
    files_by_url = files.selectExpr("url AS result_url", "response_id", "content")
    return lookup_join(linked_runs, files_by_url, ["result_url"], how)


def file_records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed files into records, each preceded by ``passthrough_cols`` and ``position``."""
    return files.select(*passthrough_cols, explode_objects("content")).selectExpr(
        *passthrough_cols, "position", *entry_columns(RECORD_FIELDS)
    )


def scraped_records(linked_runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per run and record in its linked result file."""
    records = file_records(
        _join_result_files(linked_runs, files, "inner"), "run_id", "source"
    )
    return records.select(*RECORD_ORDER, "source", *RECORD_FIELDS.values())


def failed_runs(linked_runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the runs whose records could not be loaded, with the ``cause``."""
    return (
        _join_result_files(linked_runs, files, "left")
        .filter("content IS NULL")
        .selectExpr(
            "run_id",
            "source",
            "result_url",
            "response_id",
            """CASE WHEN result_url IS NULL THEN 'no_link'
                    WHEN response_id IS NULL THEN 'no_response'
                    ELSE 'unreadable_body' END AS cause""",
        )
    )


def failure_streaks(linked_runs: DataFrame) -> DataFrame:
    """Return each agent's streaks of consecutive runs without a result, with the recovery time.

    Failed runs belong to the same streak exactly when they share the same next successful run.
    """
    successful_run = F.expr("IF(result_url IS NULL, NULL, struct(launched_at, run_id))")
    runs = with_window_measures(
        linked_runs,
        ["agent_id"],
        ["launched_at", "run_id"],
        recovery=next_non_null(successful_run),
    )
    return (
        runs.filter("result_url IS NULL")
        .groupBy("agent_id", "recovery")
        .agg(
            F.expr("min_by(run_id, struct(launched_at, run_id)) AS first_run_id"),
            F.expr("max_by(run_id, struct(launched_at, run_id)) AS last_run_id"),
            F.expr("count(*) AS failed_runs"),
            F.expr("min(launched_at) AS started_at"),
        )
        .selectExpr("* EXCEPT (recovery)", "recovery.launched_at AS recovered_at")
    )


def parse_lead_lists(responses: DataFrame) -> DataFrame:
    """Parse the latest download of each lead list."""
    lead_schema = string_struct_schema(
        LEAD_FIELDS, "editionsHistory array<struct<timestamp bigint>>"
    )
    latest = latest_responses(responses, "leads", ["url"])
    return parse_object_lists(
        latest.withColumn("body", quote_huge_integers("body")), lead_schema
    )


def listed_leads(lead_lists: DataFrame) -> DataFrame:
    """Return one row per lead in the parsed lists, with its edit timestamps as ``history_ms``."""
    return lead_lists.select("response_id", explode_objects("content")).selectExpr(
        *LEAD_ORDER,
        *entry_columns(LEAD_FIELDS),
        "entry.editionsHistory.timestamp AS history_ms",
    )

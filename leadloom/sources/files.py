"""Readers for downloads saved as individual JSON files instead of a responses table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.ordered import with_row_index
from leadloom.operators.records import union_sources
from leadloom.sources import scrapes
from leadloom.sources.schemas import TABLE_SCHEMAS

# Sort order for rows read from files: by file, then by position within the file.
FILE_ORDER = ("response_id", "position")


def read_responses(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read each file under ``path`` as one ``saved_responses`` row, for use by any download job.

    Each directory is one download, and the last number in a file name is its page number. Arrival
    order is inferred by sorting on directory, page number and file name.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    responses = files.selectExpr(
        "path AS url",
        "regexp_replace(path, '/[^/]*$', '') AS folder",
        "coalesce(try_cast(regexp_extract(path, '([0-9]+)[^0-9/]*$') AS INT), 0) AS page_no",
        "convert_timezone('UTC', modificationTime) AS fetched_at",
        "make_valid_utf8(string(content)) AS body",
    ).withColumns({"fetch_id": F.xxhash64("folder"), "kind": F.lit(kind)})
    indexed = with_row_index(responses, ["folder", "page_no", "url"], "response_id")
    return indexed.select(*TABLE_SCHEMAS["saved_responses"].names)


def _require_readable(parsed: DataFrame) -> DataFrame:
    malformed = parsed.filter("content IS NULL").select("url").first()
    if malformed:
        raise ValueError(f"{malformed.url} is not a JSON array of objects")
    return parsed


def read_scrapes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read records from result files, given one path per source label. Fail on a malformed file."""

    def read_records(path: str) -> DataFrame:
        files = scrapes.parse_result_files(read_responses(spark, path, "result"))
        return scrapes.file_records(_require_readable(files), "response_id")

    return union_sources({label: read_records(path) for label, path in paths.items()})


def read_lead_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read leads from the list files under ``path``. Fail on a malformed file."""
    lead_lists = scrapes.parse_lead_lists(read_responses(spark, path, "leads"))
    return scrapes.listed_leads(_require_readable(lead_lists))

"""Incrementally load result files from a stream of saved responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.skew import lookup_join
from leadloom.sources.responses import unreadable_responses
from leadloom.sources.schemas import TABLE_SCHEMAS
from leadloom.sources.scrapes import RECORD_FIELDS, file_records, parse_result_files
from leadloom.streaming.runner import for_each_batch
from leadloom.streaming.table import BatchTable

_LEDGER_SCHEMA = """url string, response_id bigint, attempts bigint, readable boolean, records bigint,
    keyless_records bigint"""
_RECORDS_SCHEMA = "url string, response_id bigint, position int, " + ", ".join(
    f"{column} string" for column in RECORD_FIELDS.values()
)


def _merge_ledger(entries: DataFrame) -> DataFrame:
    outcome_cols = ("readable", "records", "keyless_records")
    return entries.groupBy("url").agg(
        F.expr("max(response_id) AS response_id"),
        F.expr("sum(attempts) AS attempts"),
        *[F.max_by(name, "response_id").alias(name) for name in outcome_cols],
    )


class ResultLoader:
    """Maintains a per-file ``ledger``, each file's latest ``records``, and a ``quarantine`` table.

    The ledger tracks the latest response for each file. The other two tables are filtered to those
    responses, so a retry replaces its file's records regardless of arrival order.
    """

    def __init__(self, responses: DataFrame, output_dir: str):
        spark = responses.sparkSession
        self._results = responses.filter("kind = 'result'")
        self._output_dir = output_dir
        self.ledger = BatchTable(
            spark, f"{output_dir}/ledger", _LEDGER_SCHEMA, _merge_ledger
        )
        self.records = BatchTable(
            spark, f"{output_dir}/records", _RECORDS_SCHEMA, self._standing
        )
        self.quarantine = BatchTable(
            spark,
            f"{output_dir}/quarantine",
            TABLE_SCHEMAS["saved_responses"],
            self._standing,
        )

    def catch_up(self) -> None:
        """Load the responses that have arrived since the last run."""
        for_each_batch(self._results, self._output_dir, self._load)

    def _standing(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df, self.ledger.read().select("response_id"), ["response_id"], "left_semi"
        )

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        files = parse_result_files(batch)
        attempt_counts = batch.groupBy("url").agg(F.expr("count(*) AS attempts"))
        entries = files.selectExpr(
            "url",
            "response_id",
            "content IS NOT NULL AS readable",
            "nvl(array_size(content), 0L) AS records",
            "nvl(array_size(filter(content, r -> r.profileUrl IS NULL)), 0L) AS keyless_records",
        )
        self.records.add(file_records(files, "url", "response_id"), batch_id)
        self.quarantine.add(unreadable_responses(files), batch_id)
        self.ledger.add(entries.join(attempt_counts, "url"), batch_id)

"""A merge-on-read table that a stream updates at a cost proportional to the batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.operators.skew import lookup_join
from leadloom.sources.outputs import VersionedOutput

MergeFunction = Callable[[DataFrame], DataFrame]

BATCHES_PER_COMPACTION_KEY = "spark.leadloom.batchesPerCompaction"
DEFAULT_BATCHES_PER_COMPACTION = 20


class BatchTable:
    """Stores one delta per batch, and combines the deltas with ``merge`` on read.

    Deltas are stored by batch ID, so replaying a batch is idempotent. Earlier deltas are
    periodically compacted to keep reads cheap. Without ``merge``, the table is append-only. With
    ``sorted_by``, files are range-partitioned and sorted by those columns, which enables data
    skipping for filters on the first of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._sorted_by = sorted_by
        self._batches = VersionedOutput(spark, f"{location}/batches")
        self._compacted = VersionedOutput(spark, f"{location}/compacted")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's delta. Rows within the delta must already be merged."""
        interval = int(
            self._spark.conf.get(
                BATCHES_PER_COMPACTION_KEY, str(DEFAULT_BATCHES_PER_COMPACTION)
            )
        )
        if self._merge and batch_id > 0 and batch_id % interval == 0:
            with self._compacted.new_version(batch_id - 1) as path:
                self._write(self.read(before=batch_id), path)
        with self._batches.new_version(batch_id) as path:
            self._write(df, path)

    def _write(self, df: DataFrame, path: str) -> None:
        if self._sorted_by:
            df = df.repartitionByRange(*self._sorted_by).sortWithinPartitions(
                *self._sorted_by
            )
        df.write.parquet(path)

    def last_batch(self) -> int:
        """Return the latest stored batch ID, or -1 if there is none."""
        return max(self._batches.versions(), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state ``before`` the given batch ID."""
        compacted = self._compacted.versions(before)
        last_compacted_id = max(compacted, default=-1)
        paths = [
            p
            for batch_id, p in self._batches.versions(before).items()
            if batch_id > last_compacted_id
        ]
        if compacted:
            paths.append(compacted[last_compacted_id])
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return self._merge(df) if self._merge and len(paths) > 1 else df


def keep_latest_batch_per_key(key: str) -> MergeFunction:
    """Return a merge function that keeps the rows with the highest ``batch_id`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_batches = df.groupBy(key).agg(F.expr("max(batch_id) AS batch_id"))
        return lookup_join(df, latest_batches, [key, "batch_id"], "left_semi")

    return merge

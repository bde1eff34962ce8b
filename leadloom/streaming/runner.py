"""Streaming query runner and shared stateful operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.session import session_settings
from leadloom.workspace import temporary_steps

# Late records are never dropped, so state is unbounded and belongs on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    handler: Callable[[DataFrame, int], None],
    checkpoint_name: str = "progress",
) -> None:
    """Call ``handler`` on each micro-batch of new or updated rows. The last batch may be replayed.

    Runs until all available input is processed. The caller's Spark settings override the state
    store defaults, and each batch's intermediate tables are deleted when it ends.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(batch.sparkSession):
            handler(batch, batch_id)

    spark = stream.sparkSession
    defaults = {
        k: v
        for k, v in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(k, None) is None
    }
    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    checkpoint_path = f"{output_dir}/{checkpoint_name}"
    with session_settings(spark, defaults):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _batch_token(spark: SparkSession) -> Column:
    """Return a random token shared by all rows of a batch, since the subquery runs once per batch."""
    random_uuid = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    return spark.range(0, 1, numPartitions=1).select(F.xxhash64(random_uuid)).scalar()


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with that batch's aggregates.

    ``dropDuplicates`` would send all duplicates of a row to one task and keep an arbitrary one. An
    aggregation combines them before the shuffle and controls which values are kept. A key is new
    while all its rows have the same batch token; no timestamps are used. Requires :func:`for_each_batch`.
    """
    return (
        stream.withColumn("_batch", _batch_token(stream.sparkSession))
        .groupBy(*key_columns)
        .agg(F.expr("min(_batch) = max(_batch) AS _is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )

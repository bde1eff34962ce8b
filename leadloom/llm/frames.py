"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leadloom.llm.arrays import slice_by_bytes
from leadloom.operators.skew import lookup_join
from leadloom.session import session_settings
from leadloom.workspace import materialize


def add_library_to_workers(spark: SparkSession) -> None:
    """Add this library's location to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, install it on the executors or pass it with ``--py-files``.
    """
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    search_paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and root not in search_paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*search_paths, root])
        )


def sanitized_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` cleaned by :func:`sanitized_text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context that deletes shuffle files after each query, not at garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``_copy`` column that numbers identical rows from 0.

    Duplicates are counted, then regenerated in chunks across tasks, so no task receives them all.
    """
    chunks = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"), F.ceil(F.sqrt(F.count("*"))).alias("_run"))
        .withColumn("_first", F.expr("explode(sequence(0L, _copies - 1, _run))"))
        .repartition(get_shuffle_partitions(rows), *rows.columns, "_first")
    )
    copy_indices = F.expr("sequence(_first, least(_first + _run, _copies) - 1)")
    return chunks.select(*rows.columns, F.explode(copy_indices).alias("_copy"))


def assign_balanced_groups(
    rows: DataFrame, id_column: str, group_column: str, num_groups: int | Column
) -> DataFrame:
    """Assign rows to ``num_groups`` roughly equal groups, numbered from 0 in ``group_column``.

    Assignment uses a hash of the row's values, so it is independent of partitioning and retries.
    Duplicates of a row are assigned round-robin to subsequent groups. Only rows that share an id,
    including null, are shuffled to find duplicates.
    """
    base_group = F.pmod(F.xxhash64(*rows.columns), num_groups)
    keyed = rows.withColumn("_id", F.xxhash64(id_column))
    duplicate_ids = keyed.groupBy("_id").count().where("count > 1").select("_id")
    if duplicate_ids.isEmpty():
        return rows.withColumn(group_column, base_group)
    duplicate_ids = materialize(duplicate_ids).hint("shuffle_hash")
    unique, duplicates = (
        lookup_join(keyed, duplicate_ids, ["_id"], how).drop("_id")
        for how in ("anti", "semi")
    )
    numbered = _number_duplicates(duplicates).withColumn(
        group_column, (base_group + F.col("_copy")) % num_groups
    )
    return unique.withColumn(group_column, base_group).union(numbered.drop("_copy"))


def group_round_robin(rows: DataFrame, group_column: str) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin.

    With only a few large groups per partition, hash partitioning would double the load on some.
    """
    keyed = rows.withColumn(group_column, F.col(group_column).cast("int"))
    return keyed.repartitionById(get_shuffle_partitions(rows), group_column).groupBy(
        group_column
    )


def make_text_udf(
    compute: Callable[..., Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column and any extra columns to a ``schema_ddl`` struct.

    ``compute`` receives the columns in slices of bounded size and returns one sequence per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_slice(columns: Sequence[pa.Array]) -> pa.Array:
        values = [
            pa.array(value, field.type)
            for value, field in zip(compute(*columns), arrow_fields)
        ]
        return pa.StructArray.from_arrays(values, fields=arrow_fields)

    @F.arrow_udf(schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            process_slice([column[rows] for column in columns])
            for rows in slice_by_bytes(columns[0])
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    # Prevent the optimizer from inlining the UDF into filters on its result and running it twice.
    return process_batch.asNondeterministic()


def pack(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *[c.alias(name) for name, c in working_columns.items()]
    )


def pack_and_join(
    rows: DataFrame, lookup_table: DataFrame, **join_keys: Column
) -> DataFrame:
    """Pack the rows and left join them to the narrow ``lookup_table`` on ``join_keys``.

    A hash join avoids sorting the wide side, and adaptive execution can split a hot key.
    """
    return lookup_join(
        pack(rows, **join_keys), lookup_table.hint("shuffle_hash"), list(join_keys)
    )


def unpack(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the original columns and add ``new_columns``, replacing any with the same name."""
    columns = []
    for name in packed.schema["row"].dataType.names:
        if name.lower() in new_columns:
            columns.append(new_columns.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(F.col("row")[name].alias(name))
    return packed.select(
        *columns, *[column.alias(name) for name, column in new_columns.items()]
    )

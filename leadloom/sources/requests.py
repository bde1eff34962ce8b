"""Read and write the outbox of request bodies to send to the host of the maintained table.

Each outbox version has one folder per action, named in send order. Each line of its text files
contains a batch number, a tab, and one strict JSON body ``{"items": [...]}``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from leadloom.functions.strict_json import to_strict_json
from leadloom.sources.outputs import VersionedOutput

ACTION_FOLDERS = {"update": "1-update", "create": "2-create"}


def build_bodies_from_items(items: DataFrame) -> DataFrame:
    """Build one ``body`` per ``batch_no`` from each serialized ``item``, ordered by ``position``."""
    return (
        items.groupBy("batch_no")
        .agg(F.expr("sort_array(collect_list(struct(position, item))).item AS items"))
        .selectExpr(
            "batch_no", """concat('{"items":[', array_join(items, ','), ']}') AS body"""
        )
    )


def build_request_bodies(batches: DataFrame, members: Sequence[str]) -> DataFrame:
    """Build one JSON ``body`` per ``batch_no``, with its items ordered by ``position``.

    Fails the job if a body would contain NaN or infinity.
    """
    item = to_strict_json(
        F.struct(*members), StructType([batches.schema[m] for m in members])
    )
    return build_bodies_from_items(
        batches.select("batch_no", "position", item.alias("item"))
    )


def write_outbox(bodies: Mapping[str, DataFrame], location: str) -> None:
    """Replace the outbox with the bodies of each action: first the updates, then the creates.

    Both are committed atomically, so rerunning an interrupted job leaves each item exactly once.
    """
    with VersionedOutput(
        bodies["update"].sparkSession, location
    ).sole_version() as folder:
        for action, subfolder in ACTION_FOLDERS.items():
            lines = bodies[action].select(F.concat_ws("\t", "batch_no", "body"))
            lines.write.text(f"{folder}/{subfolder}")


def write_items(batches: DataFrame, location: str) -> None:
    """Replace the outbox with batches whose ``item`` column is already serialized as JSON."""
    bodies = {
        a: build_bodies_from_items(batches.filter(F.col("action") == a))
        for a in ACTION_FOLDERS
    }
    write_outbox(bodies, location)


def write_requests(batches: DataFrame, members: Sequence[str], location: str) -> None:
    """Replace the outbox with these batches. Updates include ``id``; a missing id fails the job."""
    missing_id_error = F.raise_error(F.lit("An update needs the id of its row"))
    updates = batches.filter("action = 'update'").withColumn(
        "id", F.coalesce("row_id", missing_id_error)
    )
    bodies = {
        "update": build_request_bodies(updates, ["id", *members]),
        "create": build_request_bodies(batches.filter("action = 'create'"), members),
    }
    write_outbox(bodies, location)


def read_request_bodies(spark: SparkSession, location: str) -> DataFrame:
    """Read the current outbox as ``action``, ``batch_no`` and ``body`` columns."""
    folder = VersionedOutput(spark, location).current()
    action_dfs = [
        spark.read.text(f"{folder}/{subfolder}").withColumn("action", F.lit(action))
        for action, subfolder in ACTION_FOLDERS.items()
    ]
    return reduce(DataFrame.union, action_dfs).selectExpr(
        "action",
        r"CAST(substring_index(value, '\t', 1) AS BIGINT) AS batch_no",
        r"substring_index(value, '\t', -1) AS body",
    )


def read_request_items(
    spark: SparkSession, location: str, members: StructType
) -> DataFrame:
    """Read the current outbox as one row per item, parsed with the ``members`` schema."""
    item_schema = StructType([StructField("id", LongType()), *members.fields])
    body_schema = StructType([StructField("items", ArrayType(item_schema))])
    return (
        read_request_bodies(spark, location)
        .withColumn(
            "items", F.from_json("body", body_schema, {"mode": "FAILFAST"})["items"]
        )
        .withColumn("batch_size", F.size("items"))
        .selectExpr(
            "action", "batch_no", "batch_size", "posexplode(items) AS (position, item)"
        )
        .select("action", "batch_no", "position", "batch_size", "item.*")
        .withColumnRenamed("id", "row_id")
    )

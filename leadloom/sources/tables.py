"""Input table readers. ``<data_dir>/<name>.parquet`` is a single file or a folder of files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadloom.operators.cleaning import require_columns
from leadloom.operators.suppression import SuppressionList
from leadloom.operators.upsert import KEY
from leadloom.sources.filesystem import is_file
from leadloom.sources.outputs import read_published
from leadloom.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_unsuppressed_engagements(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Read the engagements, excluding people on the suppression list in ``output_dir``."""
    return SuppressionList.of(spark, output_dir).allowed(
        read_table(spark, data_dir, "engagements")
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, required_cols: Iterable[str]
) -> DataFrame:
    """Read and validate a table that will be written out again.

    The files must contain ``required_cols``. User-added columns outside the declared schema are
    preserved, so rewriting the table never drops them.
    """
    path = f"{data_dir}/{name}.parquet"
    stored = spark.read.parquet(path)
    require_columns(stored, required_cols, f"Table {name}")
    declared_schema = TABLE_SCHEMAS[name]
    extra_fields = [
        field for field in stored.schema if field.name not in declared_schema.names
    ]
    return spark.read.schema(StructType(declared_schema.fields + extra_fields)).parquet(
        path
    )


def read_contacts(
    spark: SparkSession, data_dir: str, contacts_dir: str | None = None, key: str = KEY
) -> DataFrame:
    """Read the latest published contacts from ``contacts_dir`` if given, else from ``data_dir``."""
    if not contacts_dir:
        return read_validated_table(spark, data_dir, "contacts", [key, "row_id"])
    contacts = read_published(spark, contacts_dir)
    require_columns(contacts, [key, "row_id"], "Table contacts")
    return contacts


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file source requires a folder or a glob. The braces turn a single file's name into a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if is_file(spark, path) else path
    )

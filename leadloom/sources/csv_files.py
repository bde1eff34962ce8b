"""Spreadsheet-compatible CSV exports that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from leadloom.sources.outputs import VersionedOutput

# Quotes are doubled per RFC 4180. With default options, the reader would treat NUL as an escape
# character, auto-detect the line separator and rewrite carriage returns inside quoted fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]


def write_csv(rows: DataFrame, location: str) -> None:
    """Overwrite the export at ``location``. Part files have headers; nested columns become JSON."""
    serialized = rows.withColumns(
        {f.name: F.to_json(f.name) for f in _nested_fields(rows.schema)}
    )
    with VersionedOutput(rows.sparkSession, location).sole_version() as version_dir:
        serialized.write.options(**_CSV_OPTIONS, quoteAll="true").csv(version_dir)


def read_csv(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current export with ``schema``, or as string columns. Empty strings become null."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
    version_dir = VersionedOutput(spark, location).current()
    if schema is None:
        return reader.csv(version_dir)
    nested = _nested_fields(schema)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if f in nested else f for f in schema]
    )
    df = reader.schema(csv_schema).csv(version_dir)
    return df.withColumns({f.name: F.from_json(f.name, f.dataType) for f in nested})

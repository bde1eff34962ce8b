"""Stream input history, partitioned so that each batch reads only the partitions it needs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadloom.sources.filesystem import is_folder


@dataclass(frozen=True)
class HistoryTable:
    """A plain Parquet table partitioned by the integer ``column``.

    Appends are not idempotent: a retried batch writes its rows again, so they need an attempt ID.
    """

    spark: SparkSession
    location: str
    schema: StructType
    column: str

    def add(self, df: DataFrame) -> None:
        """Append the rows."""
        df.write.mode("append").partitionBy(self.column).parquet(self.location)

    def read(self, partition_values: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing or opening any others."""
        candidate_paths = (
            f"{self.location}/{self.column}={value}" for value in partition_values
        )
        paths = [path for path in candidate_paths if is_folder(self.spark, path)]
        reader = self.spark.read.schema(self.schema)
        if not paths:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", self.location)
            .parquet(*paths)
            .select(self.schema.names)
        )

"""Suppress people who requested erasure when they reappear in later scrapes.

The suppression list is stored in an output folder and applies to the jobs that write there. It
holds only a SHA-256 digest of each person's clean key, so the requests need not be retained. Anyone
who knows a profile can still test for membership, so the list is as confidential as the contacts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.keys import clean_key, clean_stored_key, profile_key
from leadloom.operators.skew import lookup_join
from leadloom.sources.outputs import VersionedOutput, append

_SUPPRESSION_LIST_PATH = "erasure/suppressed"


def _digest(person_key: Column) -> Column:
    return F.unhex(F.sha2(person_key, 256))


def _person_keys(df: DataFrame) -> list[Column]:
    """Return the clean keys of a row's URL, if present, and of the contact it would write to."""
    if "profile_url" not in df.columns:
        return [clean_stored_key("profile_key")]
    key = "profile_key" if "profile_key" in df.columns else profile_key("profile_url")
    return [clean_key("profile_url"), clean_stored_key(key)]


@dataclass(frozen=True)
class SuppressionList:
    """The ``digests`` of suppressed people, with a ``version`` that increments on each append.

    If no list exists, filtering leaves the query plan unchanged.
    """

    digests: DataFrame | None = None
    version: int = 0

    def __bool__(self) -> bool:
        return self.digests is not None

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str) -> "SuppressionList":
        """Load the digests from all versions of the list in this output folder."""
        folders = VersionedOutput(
            spark, f"{output_dir}/{_SUPPRESSION_LIST_PATH}"
        ).folders()
        if not folders:
            return cls()
        return cls(
            spark.read.schema("digest binary").parquet(*folders).distinct(),
            len(folders),
        )

    @classmethod
    def extend(cls, output_dir: str, requests: DataFrame) -> "SuppressionList":
        """Add each request's ``person``. Writes are append-only, so concurrent runs lose nothing."""
        valid_requests = requests.filter("person IS NOT NULL")
        digests = valid_requests.select(
            _digest(F.col("person")).alias("digest")
        ).distinct()
        if existing := cls.of(requests.sparkSession, output_dir):
            digests = digests.join(existing.digests, "digest", "left_anti")
        append(digests, f"{output_dir}/{_SUPPRESSION_LIST_PATH}")
        return cls.of(requests.sparkSession, output_dir)

    def _marked(self, df: DataFrame) -> DataFrame:
        flagged = df.withColumn("_listed", F.lit(None).cast("binary"))
        for person_key in _person_keys(df) if self else ():
            lookup_df = self.digests.selectExpr("digest AS _digest", "digest AS _found")
            flagged = (
                lookup_join(
                    flagged.withColumn("_digest", _digest(person_key)),
                    lookup_df,
                    ["_digest"],
                )
                .withColumn("_listed", F.coalesce("_listed", "_found"))
                .drop("_digest", "_found")
            )
        return flagged

    def allowed(self, df: DataFrame) -> DataFrame:
        """Return the rows where neither ``profile_url`` nor ``profile_key`` is suppressed."""
        return (
            self._marked(df).filter("_listed IS NULL").drop("_listed") if self else df
        )

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the suppressed rows, the complement of :meth:`allowed`."""
        return self._marked(df).filter("_listed IS NOT NULL").drop("_listed")

    def counts_by_scrape(self, engagements: DataFrame) -> DataFrame:
        """Count total records, suppressed records and suppressed people per scrape and page."""
        return (
            self._marked(engagements)
            .groupBy("snapshot_no", "source")
            .agg(
                F.expr("count(*) AS records"),
                F.expr("count(_listed) AS suppressed_records"),
                F.expr("count(DISTINCT _listed) AS suppressed_people"),
            )
        )

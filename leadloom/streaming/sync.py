"""Incremental sync of scrape snapshots into the contacts table."""

from collections.abc import Iterable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.cleaning import normalize_missing
from leadloom.operators.ordered import keep_first_per_key
from leadloom.operators.records import keyed_records
from leadloom.operators.rollup import attach_leads, summarize_leads, summarize_records
from leadloom.operators.skew import find_hot_keys, lookup_join
from leadloom.operators.suppression import SuppressionList
from leadloom.operators.upsert import KEY, PROTECTED_COLUMNS, upsert, select_writable
from leadloom.sources.outputs import VersionedOutput, publish
from leadloom.streaming.history import HistoryTable
from leadloom.streaming.runner import for_each_batch
from leadloom.streaming.table import BatchTable
from leadloom.workspace import materialize, temporary_steps

_PROFILE_SNAPSHOT_KEYS = [KEY, "snapshot_no"]


def _latest_snapshot_records(batch: DataFrame) -> DataFrame:
    """Return the records from each profile's latest snapshot in the batch."""
    latest_snapshots = batch.groupBy(KEY).agg(F.expr("max(snapshot_no) AS snapshot_no"))
    return lookup_join(batch, latest_snapshots, _PROFILE_SNAPSHOT_KEYS, "left_semi")


def _latest_changes(changes: DataFrame) -> DataFrame:
    return keep_first_per_key(changes, [KEY], [F.desc("snapshot_no"), F.desc("turn")])


def _folder_name(path: str) -> str:
    return path.rpartition("/")[2]


class SnapshotSync:
    """Rolls up a stream of snapshots batch by batch, and upserts the result into a contacts table.

    Values are overwritten, never accumulated, and each profile's latest snapshot takes precedence,
    so late and replayed snapshots are safe. The source ``records`` are retained, so a snapshot may
    arrive in parts: a later part recomputes the profiles that it adds records for.

    Each batch stores ``changes`` only for its own profiles. The full ``table`` is written once per
    run, from the current contacts. All runs must use the same protected columns.

    Records of people on the output directory's suppression list are not ingested, and records
    stored before a person was suppressed are no longer applied to the table.
    """

    def __init__(
        self,
        snapshots: DataFrame,
        leads: DataFrame,
        output_dir: str,
        protected: Sequence[str] = PROTECTED_COLUMNS,
    ):
        spark = snapshots.sparkSession
        self.table = f"{output_dir}/contacts"
        self._output_dir = output_dir
        self._protected = protected
        self._stream = keyed_records(snapshots)
        self._leads = summarize_leads(leads)
        records_schema = self._stream.withColumn("attempt", F.lit("")).schema
        self._records = HistoryTable(
            spark, f"{output_dir}/records", records_schema, "snapshot_no"
        )
        changes_schema = self._rolled_up(self._stream, 0).schema
        self._changes = BatchTable(
            spark, f"{output_dir}/changes", changes_schema, _latest_changes
        )
        self._attempts = VersionedOutput(spark, f"{output_dir}/changes/attempts")
        self._applied = VersionedOutput(spark, f"{output_dir}/changes/applied")
        self._suppressed = SuppressionList.of(spark, output_dir)
        self._heeded = VersionedOutput(spark, f"{output_dir}/changes/heeded")

    def catch_up(self, first: int | None = None, last: int | None = None) -> None:
        """Ingest the available records of snapshots ``first`` to ``last``, inclusive.

        Each range has its own checkpoint, as a file may also contain snapshots outside the range.
        Records already ingested through another range are deduplicated by ID.
        """
        stream, checkpoint_name = self._stream, "progress"
        if first is not None:
            stream = stream.filter(f"snapshot_no >= {first:d}")
            checkpoint_name = f"{checkpoint_name}-from-{first}"
        if last is not None:
            stream = stream.filter(f"snapshot_no <= {last:d}")
            checkpoint_name = f"{checkpoint_name}-to-{last}"
        self._leads.persist()
        try:
            for_each_batch(
                stream,
                self._output_dir,
                lambda batch, _: self._take(batch),
                checkpoint_name,
            )
        finally:
            self._leads.unpersist()

    def is_applied(self) -> bool:
        """Return whether a stored table reflects all changes and the current suppression list."""
        return self._changes.last_batch() < self._applied_turns() and self._is_heeded()

    def apply(self, contacts: DataFrame, only_new: bool) -> DataFrame:
        """Upsert each profile's latest values into the contacts, then publish and return the table.

        With ``only_new``, changes applied by an earlier run are skipped, preserving what other
        jobs have since written to those rows. The exception is a row that mixes its own values
        with those of a newly suppressed person, which is rewritten.
        """
        next_batch_id = self._changes.last_batch() + 1
        changes = self._changes.read()
        is_pending = F.col("turn") >= (self._applied_turns() if only_new else 0)
        if self._is_heeded():
            changes = changes.filter(is_pending)
            suppression_commit = nullcontext()
        else:
            suppression_commit = self._heeded.new_version(self._suppressed.version)
        with temporary_steps(
            contacts.sparkSession
        ), suppression_commit, self._applied.new_version(next_batch_id):
            updates = (
                self._still_allowed(changes, next_batch_id)
                .filter(is_pending)
                .drop("snapshot_no", "turn")
            )
            return publish(upsert(contacts, updates, KEY, self._protected), self.table)

    def _is_heeded(self) -> bool:
        return (
            not self._suppressed or self._suppressed.version in self._heeded.versions()
        )

    def _still_allowed(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the changes, recomputing any that used suppressed records without those records.

        Irregular URLs can map several people to one key, so a change alone does not identify
        whose values it contains.
        """
        if not self._suppressed:
            return changes
        # Safe to collect: one row per scrape.
        snapshot_rows = changes.select("snapshot_no").distinct().collect()
        records = self._stored_records(snapshot_no for (snapshot_no,) in snapshot_rows)
        suppressed_keys = (
            self._suppressed.refused(records).select(_PROFILE_SNAPSHOT_KEYS).distinct()
        )
        stale_keys = materialize(
            suppressed_keys.join(changes, _PROFILE_SNAPSHOT_KEYS, "left_semi")
        )
        allowed = self._suppressed.allowed(
            lookup_join(records, stale_keys, _PROFILE_SNAPSHOT_KEYS, "left_semi")
        )
        unaffected_changes = changes.join(
            stale_keys, _PROFILE_SNAPSHOT_KEYS, "left_anti"
        )
        return unaffected_changes.unionByName(self._rolled_up(allowed, batch_id))

    def _stored_records(self, snapshot_numbers: Iterable[int]) -> DataFrame:
        """Read the snapshots' records, keeping only attempts that also committed their changes."""
        is_committed = F.col("attempt").isin(
            [_folder_name(path) for path in self._attempts.folders()]
        )
        return self._records.read(snapshot_numbers).filter(is_committed)

    def _applied_turns(self) -> int:
        return max(self._applied.versions(), default=0)

    def _rolled_up(self, records: DataFrame, batch_id: int) -> DataFrame:
        hot_keys = None if records.isStreaming else find_hot_keys(records, [KEY])
        latest_snapshot = F.expr("max(snapshot_no) AS snapshot_no")
        profiles = summarize_records(records, extra=[latest_snapshot], busy=hot_keys)
        rollup = normalize_missing(
            attach_leads(profiles, self._leads).drop("lead_rows")
        )
        return select_writable(rollup, KEY, self._protected).withColumn(
            "turn", F.expr(f"{batch_id}L")
        )

    def _take(self, batch: DataFrame) -> None:
        # Safe to collect: one row per scrape. A file delivered twice produces duplicate IDs, and
        # only then do the full records need deduplicating.
        has_duplicates = F.expr("count(*) > count(DISTINCT record_id)")
        snapshots = dict(batch.groupBy("snapshot_no").agg(has_duplicates).collect())
        if not snapshots:
            return
        if any(snapshots.values()):
            batch = keep_first_per_key(batch, ["record_id"], [F.desc("snapshot_no")])

        allowed = self._suppressed.allowed(batch)
        existing = self._stored_records(snapshots)
        with self._attempts.new_version() as attempt_path:
            attempt_id = F.lit(_folder_name(attempt_path))
            new_records = _latest_snapshot_records(allowed).join(
                existing, "record_id", "left_anti"
            )
            self._records.add(new_records.withColumn("attempt", attempt_id))
            appended = self._records.read(snapshots).filter(
                F.col("attempt") == attempt_id
            )
            matched = lookup_join(
                existing,
                appended.select(_PROFILE_SNAPSHOT_KEYS).distinct(),
                _PROFILE_SNAPSHOT_KEYS,
                "left_semi",
            )
            batch_id = self._changes.last_batch() + 1
            self._changes.add(
                self._rolled_up(appended.union(matched), batch_id), batch_id
            )

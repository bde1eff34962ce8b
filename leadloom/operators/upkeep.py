"""Reconcile the contacts table with its host: new ids, failed writes and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import null_to_zero
from leadloom.operators.ordered import aggregate_with_list, keep_first_per_key
from leadloom.operators.skew import find_hot_keys, lookup_join
from leadloom.operators.upsert import KEY, build_key_index
from leadloom.sources.host_calls import IS_CLIENT_ERROR, IS_SUCCESS

_TAG_ARRAY_SQL = (
    "array_remove(transform(split(coalesce(tags, ''), ','), label -> trim(label)), '')"
)


def _latest_entry_per(column: str, entries: DataFrame) -> DataFrame:
    return keep_first_per_key(
        entries, [column], [F.desc("call_id"), F.desc("position")]
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation of each host row id, including its key and call."""
    return _latest_entry_per("row_id", observations)


def host_rows_missing_from_contacts(
    contacts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the latest observation of each host row id that is not in the contacts."""
    return latest_observations(observations).join(contacts, "row_id", "left_anti")


def resolve_row_ids(contacts: DataFrame, observations: DataFrame) -> DataFrame:
    """Resolve each missing ``row_id`` by key, with the ``id_source`` and call that returned it.

    Users can edit keys on the host, so an id belongs to the key of its latest observation. Assigned
    ids are never reused, and keys with more than one row missing an id are skipped.
    """
    unassigned_ids = host_rows_missing_from_contacts(contacts, observations)
    pending_keys = (
        contacts.filter("row_id IS NULL").groupBy(KEY).count().filter("count = 1")
    )
    resolved_ids = _latest_entry_per(KEY, unassigned_ids).join(
        pending_keys, KEY, "left_semi"
    )
    return resolved_ids.selectExpr(KEY, "row_id", "action AS id_source", "call_id")


def backfill_row_ids(contacts: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Fill in missing ids from :func:`resolve_row_ids`. Rows that have an id are not shuffled."""
    pending = contacts.filter("row_id IS NULL").drop("row_id")
    backfilled = lookup_join(pending, resolved_ids.select(KEY, "row_id"), [KEY])
    return contacts.filter("row_id IS NOT NULL").unionByName(backfilled)


def with_id_source(contacts: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Add ``id_source``, the origin of each row's id, or ``pending`` if it has none yet."""
    return (
        contacts.filter("row_id IS NOT NULL")
        .join(resolved_ids.drop(KEY), "row_id", "left")
        .fillna("stored", "id_source")
        .unionByName(contacts.filter("row_id IS NULL"), allowMissingColumns=True)
        .fillna("pending", "id_source")
    )


def reconcile_with_host(contacts: DataFrame, host_rows: DataFrame) -> DataFrame:
    """Update contact ids and keys from :func:`latest_observations` and add a ``host_state``.

    A row with an id is ``confirmed``, ``rekeyed`` from its ``previous_key``, or ``unseen``. Unseen
    rows are retained because pages may be missing. A row without an id is ``identified`` by
    :func:`resolve_row_ids`, or remains ``pending``. A key that exists only on the host is ``added``
    with its most recently observed id. Additional ids for a key are ignored, so that merged
    duplicates are never reinserted.
    """
    state_sql = f"""CASE WHEN _host_key IS NULL THEN 'unseen'
                     WHEN _host_key = {KEY} THEN 'confirmed' ELSE 'rekeyed' END"""
    with_id = (
        contacts.filter("row_id IS NOT NULL")
        .join(
            host_rows.selectExpr("row_id", f"{KEY} AS _host_key", "call_id"),
            "row_id",
            "left",
        )
        .withColumn("host_state", F.expr(state_sql))
        .withColumn("previous_key", F.expr(f"IF(host_state = 'rekeyed', {KEY}, NULL)"))
        .withColumn(KEY, F.coalesce("_host_key", KEY))
    )
    pending = contacts.filter("row_id IS NULL").drop("row_id")
    without_id = lookup_join(
        pending, resolve_row_ids(contacts, host_rows).drop("id_source"), [KEY]
    ).withColumn("host_state", F.expr("IF(row_id IS NULL, 'pending', 'identified')"))
    stored_keys = with_id.select(KEY).union(pending.select(KEY)).distinct()
    added = (
        _latest_entry_per(KEY, host_rows_missing_from_contacts(contacts, host_rows))
        .join(stored_keys, KEY, "left_anti")
        .selectExpr("row_id", KEY, "'added' AS host_state", "call_id")
    )
    return (
        with_id.unionByName(without_id, allowMissingColumns=True)
        .unionByName(added, allowMissingColumns=True)
        .select(*contacts.columns, "host_state", "previous_key", "call_id")
    )


def write_outcomes(
    sent_items: DataFrame, observations: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Return the number of ``attempts``, the latest attempt and its ``outcome`` for each sent key.

    The outcome is ``applied`` if the host has the record, and ``rejected`` if the host reported it
    as invalid. It is ``held`` if a retry is impossible, or could create a duplicate because an
    attempt may have succeeded without a definitive response. Anything else is safe to ``resend``.
    """
    last_attempt_sql = (
        "max(struct(call_id, position, action, status, row_id, item)) AS last"
    )
    return (
        sent_items.filter(f"{KEY} <> ''")
        .groupBy(KEY)
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(f"count_if({IS_CLIENT_ERROR}) < count(*) AS may_exist"),
            F.expr(last_attempt_sql),
        )
        .join(
            observations.selectExpr(KEY, "true AS is_sighted").distinct(), KEY, "left"
        )
        .select("*", "last.*")
        .join(
            rejections.withColumn("is_named", F.lit(True)),
            ["call_id", "position"],
            "left",
        )
        .selectExpr(
            KEY,
            "attempts",
            "call_id",
            "action",
            "status",
            "IF(action = 'update', row_id, NULL) AS row_id",
            f"""CASE WHEN {IS_SUCCESS} OR (action = 'create' AND is_sighted) THEN 'applied'
                     WHEN is_named THEN 'rejected'
                     WHEN IF(action = 'update', row_id IS NULL, may_exist) THEN 'held'
                     ELSE 'resend' END AS outcome""",
            "reason",
            "item",
        )
        .withColumn("reason", F.expr("IF(outcome = 'rejected', reason, NULL)"))
    )


def merge_proposals(contacts: DataFrame) -> DataFrame:
    """For each duplicated key, return the row that a sync updates, with the tags of all its rows.

    ``tags`` is a comma-separated list. ``added_tags`` lists the tags that are new to the surviving
    row, and ``merged_row_ids`` lists the rows that it replaces.
    """
    keyed = contacts.filter(f"{KEY} <> ''")
    # Collect only ids and tags. The surviving row's other columns are joined back by its id.
    exploded_tags = keyed.selectExpr(
        KEY, "row_id", f"posexplode_outer({_TAG_ARRAY_SQL}) AS (nth, label)"
    )
    aggregates = [
        F.expr("max(row_id) AS row_id"),
        F.expr("sort_array(collect_set(label)) AS _labels"),
    ]
    id_on_first_tag = F.expr("IF(nth > 0, NULL, row_id)")
    hot_keys = find_hot_keys(keyed, [KEY])
    groups = aggregate_with_list(
        exploded_tags,
        [KEY],
        aggregates,
        "_row_ids",
        id_on_first_tag,
        ["row_id"],
        hot_keys,
    )
    groups = groups.filter("size(_row_ids) > 1")
    merge_columns = {
        "tags": F.expr("nullif(array_join(_labels, ','), '')"),
        "added_tags": F.expr(f"array_except(_labels, {_TAG_ARRAY_SQL})"),
        "merged_row_ids": F.expr("array_remove(_row_ids, row_id)"),
    }
    return (
        keyed.join(groups, [KEY, "row_id"])
        .withColumns(merge_columns)
        .drop("_row_ids", "_labels")
    )


def merge_duplicates(contacts: DataFrame) -> DataFrame:
    """Return all rows with the :func:`merge_proposals` applied, without collecting ids per key.

    Surviving rows get the merged tags. ``merged_into`` is the survivor's id for replaced rows, and
    null otherwise. Rows without an id may not exist on the host yet, so they are left unchanged.
    """
    merges = (
        contacts.filter(f"{KEY} <> '' AND row_id IS NOT NULL")
        .selectExpr(KEY, "row_id", f"explode_outer({_TAG_ARRAY_SQL}) AS label")
        .groupBy(KEY)
        .agg(
            F.expr("nullif(max(row_id), min(row_id)) AS _survivor"),
            F.expr(
                "nullif(array_join(sort_array(collect_set(label)), ','), '') AS _tags"
            ),
        )
        .filter("_survivor IS NOT NULL")
    )
    merge_columns = {
        "tags": F.expr("IF(row_id = _survivor, _tags, tags)"),
        "merged_into": F.expr("IF(row_id <> _survivor, _survivor, NULL)"),
    }
    return (
        lookup_join(contacts, merges, [KEY])
        .withColumns(merge_columns)
        .drop("_survivor", "_tags")
    )


def find_duplicate_host_rows(
    contacts: DataFrame, observations: DataFrame, creates: DataFrame
) -> DataFrame:
    """Return the ``keep_id`` and each ``delete_id`` for keys with multiple new rows on the host.

    The most recently observed id is kept, consistent with :func:`resolve_row_ids`. Ids that are
    already in the contacts, or whose key was edited by a user, are never marked for deletion.
    """
    unassigned_ids = (
        observations.groupBy("row_id")
        .agg(
            F.expr(f"IF(min({KEY}) = max({KEY}), min({KEY}), NULL) AS {KEY}"),
            F.expr("min(call_id) AS call_id"),
            F.expr("max(struct(call_id, position)) AS last_seen"),
        )
        .filter(F.isnotnull(KEY))
        .join(contacts.filter("row_id IS NOT NULL"), "row_id", "left_anti")
    )
    duplicate_keys = (
        unassigned_ids.groupBy(KEY)
        .agg(
            F.expr("max_by(row_id, last_seen) AS keep_id"),
            F.expr("count(*) AS host_rows"),
        )
        .filter("host_rows > 1")
        .join(creates.groupBy(KEY).count(), KEY, "left")
    )
    return (
        lookup_join(unassigned_ids, duplicate_keys, [KEY], "inner")
        .filter("row_id <> keep_id")
        .withColumns(
            {"delete_id": F.col("row_id"), "create_calls": null_to_zero("count")}
        )
        .select(KEY, "keep_id", "delete_id", "host_rows", "call_id", "create_calls")
    )


def detect_key_drift(
    contacts: DataFrame, observations: DataFrame, synced_keys: DataFrame
) -> DataFrame:
    """Return the rows whose latest observed host key differs from their stored key.

    ``would_overwrite`` is true if a sync of ``synced_keys`` would update the row with the wrong
    person's values. ``next_row_id`` is the correct update target, if the host has one.
    """
    stored = contacts.filter("row_id IS NOT NULL").select("row_id", KEY)
    observed = latest_observations(observations).selectExpr(
        "row_id", f"{KEY} AS host_key", "call_id"
    )
    current = stored.join(observed, "row_id", "full").withColumn(
        KEY, F.coalesce("host_key", KEY)
    )
    update_targets = (
        build_key_index(stored)
        .join(synced_keys, KEY, "left_semi")
        .withColumnRenamed("row_id", "updated_id")
        .join(
            build_key_index(current).withColumnRenamed("row_id", "next_row_id"),
            KEY,
            "full",
        )
        .filter(f"{KEY} <> ''")
    )
    drifted = stored.join(observed, "row_id").filter(f"NOT {KEY} <=> host_key")
    return lookup_join(drifted, update_targets, [KEY]).selectExpr(
        "row_id",
        f"{KEY} AS stored_key",
        "host_key",
        "call_id",
        "row_id <=> updated_id AS would_overwrite",
        "next_row_id",
    )

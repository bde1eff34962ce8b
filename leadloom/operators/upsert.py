"""Protected upsert: update existing keys and insert new ones, preserving user-edited columns.

Planning and applying are separate steps, so the same *changes* can be applied to a stored table,
sent to the host API, or previewed. The host assigns ``row_id``, so it is null for new rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.cleaning import drop_null_keys, require_columns
from leadloom.operators.ordered import keep_first_per_key, with_row_index

KEY = "profile_key"
# Columns that users edit manually in the target table.
PROTECTED_COLUMNS = ("tags",)
# Maximum number of items the host API accepts per request.
BATCH_SIZE = 200
# Matches updates to previously created rows whose ID is not yet known. These cannot be sent.
IS_PENDING = "action = 'update' AND row_id IS NULL"


def build_key_index(
    target: DataFrame, key: str = KEY, order: Sequence[str] | None = None
) -> DataFrame:
    """Map each key to the ``row_id`` to update: the highest, or the last by ``order`` if given."""
    require_columns(target, [key, "row_id"], "The target")
    row_id_expr = F.max_by("row_id", F.struct(*order)) if order else F.max("row_id")
    return target.filter(F.isnotnull(key)).groupBy(key).agg(row_id_expr.alias("row_id"))


def with_actions(
    source: DataFrame,
    target: DataFrame,
    key: str = KEY,
    target_order: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``action`` (update or create) and the target ``row_id`` to each source row."""
    require_columns(source, [key], "The source")
    source_values = source.drop("row_id")
    key_index = build_key_index(target, key, target_order).withColumn(
        "_known", F.lit(True)
    )
    return source_values.join(key_index, key, "left").select(
        F.expr("IF(_known, 'update', 'create') AS action"),
        "row_id",
        *source_values.columns,
    )


def select_writable(
    df: DataFrame, key: str = KEY, protected: Sequence[str] = PROTECTED_COLUMNS
) -> DataFrame:
    """Drop rows without a key and protected columns so downstream steps cannot write them."""
    if isinstance(protected, str) or {key, "row_id"} & set(protected):
        raise ValueError(
            f"Give the protected columns as a list without {key!r} and 'row_id'"
        )
    return drop_null_keys(df, key).drop(*protected)


def plan_changes(
    source: DataFrame,
    target: DataFrame,
    key: str = KEY,
    protected: Sequence[str] = PROTECTED_COLUMNS,
) -> DataFrame:
    """Return the changes needed to upsert a source with one row per key into the target."""
    return with_actions(select_writable(source, key, protected), target, key)


def plan_effective_changes(
    source: DataFrame,
    target: DataFrame,
    key: str = KEY,
    protected: Sequence[str] = PROTECTED_COLUMNS,
) -> DataFrame:
    """Plan changes like :func:`plan_changes`, but skip no-op updates.

    Each update lists its ``changed_columns`` in source column order. Comparisons are exact,
    null-safe, and element-wise for arrays. Columns missing from the target are treated as null.
    """
    require_columns(target, [key, "row_id"], "The target")
    source_values = select_writable(source, key, protected).drop("row_id")
    compare_columns = source_values.drop(key).columns
    aligned_target = drop_null_keys(target, key).unionByName(
        source_values.limit(0), allowMissingColumns=True
    )
    target_values = aligned_target.select(
        key, "row_id", F.struct(*compare_columns).alias("_old")
    )
    changed_names = [
        F.when(~F.col(name).eqNullSafe(F.col("_old")[name]), name)
        for name in compare_columns
    ]
    return (
        source_values.join(
            keep_first_per_key(target_values, [key], [F.desc("row_id")]), key, "left"
        )
        .select(
            F.expr("IF(_old IS NULL, 'create', 'update') AS action"),
            "row_id",
            F.when(F.isnotnull("_old"), F.array_compact(F.array(*changed_names))).alias(
                "changed_columns"
            ),
            *source_values.columns,
        )
        .filter("action = 'create' OR size(changed_columns) > 0")
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """Return the target with updates and inserts applied. No rows are deleted.

    Shared columns are overwritten, even with nulls. Updates are joined on both key and row ID,
    so a heavily skewed key in the target is still distributed across tasks.
    """
    update_columns = [
        c for c in target.columns if c in changes.columns and c not in (key, "row_id")
    ]
    updates = changes.filter("action = 'update'").select(
        F.struct(key, "row_id", *update_columns).alias("_new")
    )
    join_condition = F.expr(f"`{key}` = _new.`{key}` AND row_id <=> _new.row_id")
    update_exprs = {
        c: F.expr(f"IF(_new IS NULL, `{c}`, _new.`{c}`)") for c in update_columns
    }
    existing = (
        target.join(updates, join_condition, "left")
        .withColumns(update_exprs)
        .drop("_new")
    )
    inserts = changes.filter("action = 'create'").select(key, *update_columns)
    return existing.unionByName(inserts, allowMissingColumns=True)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str = KEY,
    protected: Sequence[str] = PROTECTED_COLUMNS,
) -> DataFrame:
    """Upsert a source with one row per key into the target. The operation is idempotent."""
    return apply_changes(target, plan_changes(source, target, key, protected), key)


def assign_batches(
    changes: DataFrame, order: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_no`` and ``position``, filling each action's batches sequentially by ``order``.

    The changes are globally sorted and materialized, so the result is cheap to reuse.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    return (
        with_row_index(changes, order, "_number", per="action")
        .withColumns(
            {
                "batch_no": F.expr(f"_number DIV {batch_size}"),
                "position": F.expr(f"CAST(_number % {batch_size} AS INT)"),
            }
        )
        .drop("_number")
    )


def field_changes(
    target: DataFrame, changes: DataFrame, columns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Return one row per value in ``columns`` that would change, with old and new as strings."""
    updates = changes.filter("action = 'update'").select(
        key, "row_id", F.struct(*columns).alias("_new")
    )
    diff_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"CAST(`{name}` AS STRING) AS old_value"),
            F.expr(f"CAST(_new.`{name}` AS STRING) AS new_value"),
        )
        for name in columns
    ]
    change_type = F.expr("""CASE WHEN old_value IS NULL THEN 'filled'
                WHEN new_value IS NULL THEN 'erased'
                ELSE 'replaced' END AS change""")
    return (
        target.join(updates, [key, "row_id"])
        .select("row_id", key, F.inline(F.array(*diff_structs)))
        .filter("NOT old_value <=> new_value")
        .select("row_id", "column_name", key, "old_value", "new_value", change_type)
    )

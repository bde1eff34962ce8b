"""Order-dependent operations that avoid processing a skewed group or whole table in one task.

A window function sorts each group in a single task. :func:`with_window_measures` returns the same
results, but first range-partitions oversized groups into slices of consecutive rows. The window is
evaluated per slice and then merged with a one-row aggregate of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadloom.functions.columns import (
    ColumnOrName,
    as_column,
    first_present,
    last_present,
    null_to_zero,
)
from leadloom.operators.skew import HotKeys, find_hot_keys
from leadloom.workspace import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over preceding rows, or over following rows if ``backward``."""

    kind: Literal["total", "nearest", "neighbour"]
    value: Column
    backward: bool = False

    def _window(
        self, partition_cols: Sequence[str], order: Sequence[str]
    ) -> WindowSpec:
        direction = F.desc if self.backward else F.asc
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, order))

    def _fold(self, value: ColumnOrName) -> Column:
        return F.sum(value) if self.kind == "total" else F.last(value, ignorenulls=True)

    def within(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Return the measure as a standard window expression."""
        window = self._window(partition_cols, order)
        if self.kind == "neighbour":
            return F.lag(self.value).over(window)
        return self._fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order: Sequence[str]) -> Column:
        """Return a slice's partial aggregate, which is carried over to subsequent slices."""
        if self.kind == "total":
            return F.sum(self.value)
        return (first_present if self.backward else last_present)(
            self.value, F.struct(*order)
        )

    def carried(self, summary_col: str, keys: Sequence[str]) -> Column:
        """Combine the partial aggregates of all preceding slices into a carry-over value."""
        preceding_window = self._window(keys, ["_slice"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._fold(summary_col).over(preceding_window)

    def corrected(self, local_col: str, carry_col: str) -> Column:
        """Merge the slice-local and carry-over values into the measure for the whole group."""
        if self.kind == "total":
            return F.col(local_col) + null_to_zero(carry_col)
        return F.coalesce(local_col, carry_col)


def running_total(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return WindowMeasure("total", null_to_zero(value))


def row_number(backward: bool = False) -> WindowMeasure:
    """Compute the 1-based row number within the group, in reverse order if ``backward``."""
    return WindowMeasure("total", F.lit(1), backward)


def previous_row(*columns: ColumnOrName) -> WindowMeasure:
    """Get ``columns`` from the previous row (lag) as a struct; null for the first row."""
    return WindowMeasure("neighbour", F.struct(*columns))


def next_row(*columns: ColumnOrName) -> WindowMeasure:
    """Get ``columns`` from the next row (lead) as a struct; null for the last row."""
    return WindowMeasure("neighbour", F.struct(*columns), backward=True)


def latest(value: ColumnOrName) -> WindowMeasure:
    """Forward-fill with the last non-null value at or before the current row."""
    return WindowMeasure("nearest", as_column(value))


def next_non_null(value: ColumnOrName) -> WindowMeasure:
    """Backward-fill with the first non-null value at or after the current row."""
    return WindowMeasure("nearest", as_column(value), backward=True)


def _range_partition_hot_groups(
    rows: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Range-partition hot groups, adding a ``_slice`` ID that increases with ``order`` per group.

    Each slice is one partition of the range shuffle. Partition boundaries can change between
    executions, so the result must be materialized before it is reused.
    """
    ranged = rows.repartitionByRange(
        sum(hot_keys.pieces_by_hash.values()), *hot_keys.keys, *order
    )
    return ranged.withColumn("_slice", F.spark_partition_id())


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order``.

    ``order`` must be unique within each group; nulls sort first. The input is scanned repeatedly,
    so it should be cheap to compute. Pass ``hot_keys`` if a cheaper table has the same groups.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.withColumns(
            {name: m.within(keys, order) for name, m in measures.items()}
        )

    slice_keys = [*keys, "_slice"]
    hot_rows = materialize(
        _range_partition_hot_groups(rows.filter(hot_keys.pieces() > 1), hot_keys, order)
    )
    all_rows = (
        rows.filter(hot_keys.pieces() <= 1)
        .withColumn("_slice", F.lit(-1))
        .union(hot_rows)
    )
    # One row per slice of a hot group: a small multiple of the number of shuffle partitions.
    carry_values = (
        hot_rows.groupBy(*slice_keys)
        .agg(*[m.summary(order).alias(name) for name, m in measures.items()])
        .select(
            F.struct(*slice_keys).alias("_group"),
            F.struct(
                *[m.carried(name, keys).alias(name) for name, m in measures.items()]
            ).alias("_carry"),
        )
    )
    return (
        all_rows.withColumns(
            {name: m.within(slice_keys, order) for name, m in measures.items()}
        )
        .join(
            F.broadcast(carry_values), F.struct(*slice_keys) == F.col("_group"), "left"
        )
        .withColumns(
            {name: m.corrected(name, f"_carry.{name}") for name, m in measures.items()}
        )
        .drop("_slice", "_group", "_carry")
    )


def aggregate_with_list(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    output_col: str,
    item: Column,
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Aggregate by ``keys``, collecting each non-null ``item`` into sorted array ``output_col``.

    Item order must match the row ``order``. Items for ``hot_keys`` are collected and sorted per
    slice in parallel, so the task that builds the final array only concatenates the slices.
    """

    def collect_sorted(value: Column) -> Column:
        return F.sort_array(F.collect_list(value))

    if not hot_keys:
        return rows.groupBy(*keys).agg(
            *aggregates, collect_sorted(item).alias(output_col)
        )
    is_hot = (hot_keys.pieces() > 1) & F.expr(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    )
    hot_key_lists = (
        _range_partition_hot_groups(rows.filter(is_hot), hot_keys, order)
        .groupBy(*keys, "_slice")
        .agg(collect_sorted(item).alias("_items"))
        .groupBy(*keys)
        .agg(
            F.flatten(collect_sorted(F.struct("_slice", "_items"))["_items"]).alias(
                "_long"
            )
        )
    )
    return (
        rows.groupBy(*keys)
        .agg(*aggregates, collect_sorted(F.when(~is_hot, item)).alias(output_col))
        .join(hot_key_lists.hint("merge"), list(keys), "left")
        .withColumn(output_col, F.coalesce("_long", output_col))
        .drop("_long")
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    output_col: str,
    *,
    forward: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """Join each row to the latest prior event with the same key, or the next one if ``forward``.

    Each order is a timestamp column and a unique tiebreaker ID. An event with the same timestamp
    matches only if ``inclusive``. The match is added as the struct ``output_col``, which is null if
    there is no match or the row has no timestamp. The inputs are unioned into one timeline instead
    of joined pairwise, so the work is linear in the number of rows and events per key.
    """

    def to_timeline(
        df: DataFrame, order: tuple[str, str], priority: int, payload_col: str
    ) -> DataFrame:
        payload = F.struct(*[column for column in df.columns if column not in keys])
        projected = df.select(*keys, *order, F.lit(priority), payload)
        return projected.toDF(*keys, "_time", "_tie", "_turn", payload_col)

    # On equal timestamps, events sort before (-1) or after (1) the rows, which have priority 0.
    event_priority = -1 if inclusive != forward else 1
    valid_events = events.dropna(subset=[*keys, event_order[0]])
    timeline = to_timeline(rows, row_order, 0, "_row").unionByName(
        to_timeline(valid_events, event_order, event_priority, "_event"),
        allowMissingColumns=True,
    )
    nearest_event = next_non_null("_event") if forward else latest("_event")
    return (
        with_window_measures(
            timeline, keys, ["_time", "_turn", "_tie"], _nearest=nearest_event
        )
        .filter("_turn = 0")
        .select(
            *keys,
            "_row.*",
            F.when(F.isnotnull("_time"), F.col("_nearest")).alias(output_col),
        )
    )


def with_row_index(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    per: str | None = None,
) -> DataFrame:
    """Add a consecutive 0-based row index in ``order`` as the first column.

    If ``per`` names a low-cardinality column, the index restarts for each of its values. The input
    is range-partitioned, sorted and materialized once. Only per-partition stats are collected.
    """
    order, group_col = ([per, *order], F.col(per)) if per else (order, F.lit(True))
    ranged = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats = (
        ranged.groupBy("_range", group_col)
        .agg(F.count("*"), F.min("_serial"))
        .collect()
    )
    offsets, group_starts, total_rows = {}, {}, 0
    for partition_id, group_value, row_count, min_id in sorted(
        stats, key=lambda row: row[-1]
    ):
        offsets.setdefault(partition_id, total_rows - min_id)
        group_starts.setdefault(group_value, total_rows)
        total_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_index = F.expr(f"_serial + array({offsets_sql})[_range]")
    for group_value, start in list(group_starts.items())[1:]:
        row_index -= F.when(group_col.eqNullSafe(group_value), start).otherwise(0)
    return ranged.select(row_index.alias(output_col), "*").drop("_range", "_serial")


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key in ``order``, with a 1-based row number ``place``.

    Spark applies the limit in every task before the shuffle, which limits skew from hot keys.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_num).filter(f"place <= {int(count)}")


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    As in :func:`top_rows`, Spark applies the limit before the shuffle.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_turn", row_num).filter("_turn = 1").drop("_turn")

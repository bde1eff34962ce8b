"""Joins that keep partitions balanced when join keys are skewed.

An automated profile, a pinned post or a placeholder name can account for a third of all rows.
Aggregations handle this through partial aggregation before the shuffle. Joins need skew handling:

* :func:`salted_join` salts the keys detected by :func:`find_hot_keys`, which costs an extra scan.
  Use it when the join fans out, or when the hot keys can be reused across many joins.
* :func:`lookup_join` relies on adaptive query execution (AQE), which splits partitions by their
  actual size and costs nothing up front. Use it everywhere else.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups below this many rows are never split, however small the rest of the table is.
HOT_GROUP_SETTING = "spark.leadloom.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 15_000

_SAMPLES_PER_SPLIT = 32
_SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, as a mapping from key hash to salt bucket count, largest group first.

    The counts are estimates. They affect only how work is distributed, never the result.
    """

    keys: Sequence[str]
    pieces_by_hash: Mapping[int, int]
    rows_per_piece: float

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        if not self:
            return F.lit(1)
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        hashes = ", ".join(f"{value}L" for value in self.pieces_by_hash)
        entries = ", ".join(
            f"{value}L, {count}" for value, count in self.pieces_by_hash.items()
        )
        return F.expr(f"IF({key_hash} IN ({hashes}), map({entries})[{key_hash}], 1)")

    def deal(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row of the skewed table to a salt bucket, stored in ``salt_column``.

        The salt is a hash of the row's values, so it is deterministic across task retries.
        """
        return df.withColumn(salt_column, F.pmod(F.hash(*df.columns), self.pieces()))

    def repeat(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate the other join side's rows once per salt bucket. Key types must match."""
        return df.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), self.pieces() - 1))
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the table to find keys with more rows than an average shuffle partition.

    There are fewer such keys than partitions, which bounds the rows collected to the driver.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    sample_rate = min(1.0, _SAMPLES_PER_SPLIT / min_rows)
    top_counts = (
        df.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(sample_rate, seed=0)
        .rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    sizes = {key_hash: count / sample_rate for key_hash, count in top_counts}
    total_rows = sizes.pop(None, 0)
    threshold = max(min_rows, total_rows / num_partitions)
    bucket_size = threshold / _SPLITS_PER_PARTITION
    bucket_counts = {
        value: math.ceil(size / bucket_size)
        for value, size in sizes.items()
        if size > threshold
    }
    return HotKeys(keys, bucket_counts, bucket_size)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_left: HotKeys,
    how: str = "inner",
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join on ``hot_left.keys``, salting hot keys to spread them across tasks.

    Pass ``hot_right`` as well when keys repeat on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    join_keys = list(hot_left.keys)
    if (hot_left or hot_right) and left.select(*join_keys).dtypes != right.select(
        *join_keys
    ).dtypes:
        raise TypeError(f"The keys {join_keys} must have the same types on both sides")
    if hot_left:
        left = hot_left.deal(left, "_left_salt")
        right = hot_left.repeat(right, "_left_salt")
        join_keys.append("_left_salt")
    if not hot_right:
        return left.join(right, join_keys, how).drop("_left_salt")
    right = hot_right.deal(right, "_right_salt")
    left = hot_right.repeat(left, "_right_salt")
    joined = left.join(
        right.withColumn("_matched", F.lit(True)), [*join_keys, "_right_salt"], how
    )
    # A key that is hot on the right always has matches, so drop unmatched replicas caused by empty
    # salt buckets. Null keys are the exception: they never match, so keep one replica of each row.
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in hot_right.keys))
    keep_unmatched = (hot_right.pieces() == 1) | (
        has_null_key & F.expr("_right_salt = 0")
    )
    keep_row = F.isnotnull("_matched") | keep_unmatched
    return joined.filter(keep_row).drop("_left_salt", "_right_salt", "_matched")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table by key, in a form that lets AQE split skewed partitions.

    Spark only splits a skewed partition when both sides of the join come directly from a shuffle
    and no downstream step relies on their partitioning. Grouping by the join key just before the
    join breaks the first condition, and grouping by it afterwards breaks the second. Null-safe
    equality partitions by expressions other than the plain key, which restores both. Null keys
    still never match, because they are filtered out of the lookup table.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    has_key = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    right = lookup_df.filter(has_key).withColumnsRenamed(aliases)
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    return df.join(right, F.expr(join_condition), how).drop(*aliases.values())

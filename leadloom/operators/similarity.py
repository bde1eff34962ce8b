"""Exact similarity joins that avoid an all-pairs comparison.

Both joins derive signatures that any qualifying pair is guaranteed to share, join on those, and
verify only the resulting candidates. Nothing is capped or sampled, so no pair is missed.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.ordered import row_number, with_window_measures
from leadloom.operators.skew import find_hot_keys, lookup_join, salted_join
from leadloom.workspace import materialize

_UNEDITED_SEGMENTS = 3
# Blocks with more targets than this are split, which is then cheaper than generating their pairs.
BLOCK_TARGETS = 100

# Requiring a second prefix match prunes most candidates, which justifies a join up to this many
# times as large.
_MAX_PREFIX_COST_RATIO = 4


@dataclass(frozen=True)
class _OverlapBounds:
    """Builds SQL for the minimum overlap of two sets, in integers so threshold ties are kept."""

    threshold: Fraction
    min_shared: int
    min_size: int

    def between(self, size_a: str, size_b: str) -> str:
        num, denom = (self.threshold / (1 + self.threshold)).as_integer_ratio()
        jaccard_bound = f"(({size_a} + {size_b}) * {num} + {denom - 1}) DIV {denom}"
        return f"greatest({jaccard_bound}, {self.min_shared})"

    def with_larger_set(self) -> str:
        return self.between("size", "size")

    def with_smaller_set(self) -> str:
        num, denom = self.threshold.as_integer_ratio()
        min_other_size = (
            f"greatest((size * {num} + {denom - 1}) DIV {denom}, {self.min_size})"
        )
        return self.between("size", min_other_size)


def _rank_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Rank members rarest first, adding set ``size`` and inclusive suffix length ``remaining``."""
    frequencies = members.groupBy("element").agg(F.expr("count(*) AS frequency"))
    return (
        with_window_measures(
            lookup_join(members, frequencies, ["element"]),
            ["set_id"],
            ["frequency", "element"],
            find_hot_keys(members, ["set_id"]),
            place=row_number(),
            remaining=row_number(backward=True),
        )
        .withColumn("size", F.expr("place + remaining - 1"))
        .filter(f"size >= {min_size} AND frequency > 1")
        .select("element", "set_id", "size", "remaining")
    )


def _choose_min_prefix_matches(ranked: DataFrame, bounds: _OverlapBounds) -> int:
    """Return 2, or 1 if one shared element can suffice or longer prefixes would cost too much."""
    if bounds.min_shared < 2:
        return 1
    pair_counts = [
        F.expr(
            f"""double(count_if(remaining + {slack} >= {bounds.with_larger_set()}))
                * count_if(remaining + {slack} >= {bounds.with_smaller_set()}) AS pairs_{slack}"""
        )
        for slack in (0, 1)
    ]
    base_cost, extended_cost = (
        ranked.groupBy("element")
        .agg(*pair_counts)
        .groupBy()
        .sum("pairs_0", "pairs_1")
        .first()
    )
    return 2 if base_cost and extended_cost <= _MAX_PREFIX_COST_RATIO * base_cost else 1


def _candidate_sets(ranked: DataFrame, bounds: _OverlapBounds) -> DataFrame:
    """Return the (``small``, ``large``) set pairs whose prefixes have enough ``matches``."""
    min_matches = _choose_min_prefix_matches(ranked, bounds)
    slack = min_matches - 1
    small = ranked.filter(f"remaining + {slack} >= {bounds.with_larger_set()}").toDF(
        "element", "small", "small_size", "small_remaining"
    )
    large = ranked.filter(f"remaining + {slack} >= {bounds.with_smaller_set()}").toDF(
        "element", "large", "large_size", "large_remaining"
    )
    return (
        salted_join(large, small, find_hot_keys(large, ["element"]))
        .withColumn("needed", F.expr(bounds.between("small_size", "large_size")))
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            f"needed <= least(small_size, small_remaining + {slack}, large_remaining + {slack})"
        )
        .groupBy("small", "large", "small_size", "large_size")
        .agg(
            F.expr("count(*) AS matches"), F.expr("min(small_remaining) AS last_match")
        )
        .filter(f"matches >= {min_matches}")
    )


def similar_sets(
    members: DataFrame, threshold: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` is a materialized table of distinct ``set_id`` and ``element`` pairs. The result has
    ``set_a`` < ``set_b``, their ``size_a`` and ``size_b``, ``shared`` and ``similarity``.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). Each set is sorted by ascending element frequency. If two sets share n elements, the
    first shared element is followed by at least n - 1 more in both. A set's most frequent elements,
    which would cause a join explosion, can therefore be excluded from candidate generation.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not {threshold}"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    min_size = max(min_size, min_shared)
    implied_overlap = math.ceil(2 * min_size * ratio / (1 + ratio))
    bounds = _OverlapBounds(ratio, max(min_shared, implied_overlap), min_size)

    ranked = materialize(_rank_by_frequency(members, min_size))
    small_members = ranked.selectExpr("set_id AS small", "element", "remaining")
    large_members = ranked.selectExpr("set_id AS large", "element")
    # Overlap before the last prefix match is already counted, so verification resumes there.
    return (
        lookup_join(small_members, _candidate_sets(ranked, bounds), ["small"], "inner")
        .filter("remaining <= last_match")
        .join(large_members, ["large", "element"], "left_semi")
        .groupBy("small", "large", "small_size", "large_size", "matches")
        .agg(F.expr("matches + count(*) - 1 AS shared"))
        .filter(f"shared >= {bounds.between('small_size', 'large_size')}")
        .selectExpr(
            "least(small, large) AS set_a",
            "greatest(small, large) AS set_b",
            "IF(small < large, small_size, large_size) AS size_a",
            "IF(small < large, large_size, small_size) AS size_b",
            "shared",
            "shared / (small_size + large_size - shared) AS similarity",
        )
    )


def _alignments(max_distance: int) -> set[tuple[int, ...]]:
    """Enumerate the ways in which edits can shift three unedited segments of a text.

    An alignment is the length delta, followed by each segment's index and shift.
    """
    segments = range(max_distance + _UNEDITED_SEGMENTS)
    alignments = set()
    for edits in combinations_with_replacement(
        product(segments, (-1, 0, 1)), max_distance
    ):
        unedited = [s for s in segments if all(s != edited for edited, _ in edits)]
        alignment = [sum(delta for _, delta in edits)]
        for segment in unedited[:_UNEDITED_SEGMENTS]:
            alignment += [
                segment,
                sum(delta for edited, delta in edits if edited < segment),
            ]
        alignments.add(tuple(alignment))
    return alignments


def _with_signatures(
    texts: DataFrame, alignments: set[tuple[int, ...]], num_segments: int
) -> DataFrame:
    """For each alignment, remove three segments from ``rest`` and hash them into ``signature``."""
    column_pairs = [(f"_segment{i}", f"_shift{i}") for i in range(_UNEDITED_SEGMENTS)]
    names = ", ".join(name for pair in column_pairs for name in pair)
    values = ", ".join(f"struct{alignment}" for alignment in sorted(alignments))
    length = "(_length - _growth)"
    hash_inputs = ["signature", length]
    gaps = []
    prev_end = "0"
    for segment, shift in column_pairs:
        start, end = (
            f"(int(({segment} + {n}) * {length} DIV {num_segments}) + {shift})"
            for n in (0, 1)
        )
        hash_inputs += [segment, f"substr(rest, {start} + 1, {end} - {start})"]
        gaps.append(f"substr(rest, {prev_end} + 1, {start} - {prev_end})")
        prev_end = end
    # Each text expands to many signatures, so small input partitions must not be coalesced.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.repartition(num_partitions, F.xxhash64("text"))
        .withColumn("_length", F.length("rest"))
        .selectExpr("*", f"inline(array({values})) AS (_growth, {names})")
        .selectExpr(
            "text",
            f"xxhash64({', '.join(hash_inputs)}) AS signature",
            f"concat({', '.join(gaps)}, substr(rest, {prev_end} + 1)) AS rest",
        )
    )


def _join_on_signature(probe_sigs: DataFrame, target_sigs: DataFrame) -> DataFrame:
    # Force a sort-merge join: the optimizer estimates the signatures to be as small as the input
    # texts and would broadcast them.
    targets = target_sigs.selectExpr("signature", "text AS target").hint("merge")
    return probe_sigs.selectExpr("signature", "text AS probe").join(
        targets, "signature"
    )


def candidate_texts(
    probes: DataFrame, targets: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return candidate (``probe``, ``target``) pairs covering all matches, with duplicates.

    A target is split into ``max_distance`` + 3 segments, so three of them occur unchanged in any
    matching text, at predictable offsets. This extends the partition scheme of Li et al.,
    "Pass-Join" (2011). One long first name can still span all three. Removing those segments
    preserves the edit distance of a matching pair, so an oversized block is split again on the
    remaining text, until it is small enough or at most ``max_distance`` characters remain.
    """
    num_segments = max_distance + _UNEDITED_SEGMENTS
    unshifted_alignments = {
        (0, *(value for segment in unedited for value in (segment, 0)))
        for unedited in combinations(range(num_segments), _UNEDITED_SEGMENTS)
    }
    sides = [
        texts.toDF("text")
        .distinct()
        .selectExpr("text", "0L AS signature", "text AS rest")
        for texts in (probes, targets)
    ]
    candidates = []
    while True:
        probe_sigs = _with_signatures(sides[0], _alignments(max_distance), num_segments)
        target_sigs = _with_signatures(sides[1], unshifted_alignments, num_segments)
        splittable_blocks = (
            target_sigs.filter(f"length(rest) > {max_distance}")
            .groupBy("signature")
            .count()
        )
        oversized_blocks = materialize(
            splittable_blocks.filter(f"count > {BLOCK_TARGETS}")
        )
        if oversized_blocks.isEmpty():
            return reduce(
                DataFrame.union, candidates, _join_on_signature(probe_sigs, target_sigs)
            ).drop("signature")
        to_join, to_split = (
            [
                side.join(oversized_blocks, "signature", how)
                for side in (probe_sigs, target_sigs)
            ]
            for how in ("left_anti", "left_semi")
        )
        candidates.append(_join_on_signature(*to_join))
        sides = [materialize(side.distinct()) for side in to_split]


def similar_texts(
    probes: DataFrame, targets: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all (``probe``, ``target``) pairs within ``max_distance`` edits, with ``distance``.

    The inputs have a single column, ``probe`` and ``target`` respectively, and are deduplicated
    first. Probes generate more signatures than targets, so pass the smaller table as ``probes``.
    """
    return (
        candidate_texts(probes, targets, max_distance)
        .withColumn("distance", F.levenshtein("probe", "target", max_distance))
        .filter("distance >= 0")
        .distinct()
    )

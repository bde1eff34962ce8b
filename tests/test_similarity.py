"""Check that similarity joins return the same pairs as a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations, product
from random import Random
from string import ascii_lowercase

import pytest

from leadloom.operators import similarity
from leadloom.operators.similarity import candidate_texts, similar_sets, similar_texts
from tests.brute_force import edit_distance


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    ("threshold", "min_shared", "min_size"),
    [("0.2", 5, 1), ("0.5", 1, 5), ("0.1", 2, 1), ("0.3", 1, 1), ("1", 1, 1)],
)
def test_similar_sets_matches_brute_force(spark, threshold, min_shared, min_size):
    rng = Random(0)
    weights = [1 / rank for rank in range(1, 61)]
    sets = {
        n: set(rng.choices(range(60), weights, k=rng.randint(1, 30)))
        for n in range(120)
    }
    sets[120] = set(range(70))
    members_df = spark.createDataFrame(
        [(n, element) for n in sets for element in sets[n]], "set_id int, element int"
    )
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if Fraction(len(x & y), len(x | y)) >= Fraction(threshold)
        and len(x & y) >= min_shared
        and min(len(x), len(y)) >= min_size
    ]

    result_df = similar_sets(members_df, float(threshold), min_shared, min_size)

    assert expected
    assert sorted(result_df.collect()) == expected


def test_elements_shared_by_all_sets_do_not_cause_join_explosion(spark):
    # Four profiles like every post. A self-join on even one would take twenty billion comparisons.
    posts_df = spark.range(200_000).selectExpr(
        "id AS set_id", "IF(id = 7, 3, id) AS own_fan"
    )
    members_df = posts_df.selectExpr(
        "set_id", "explode(array(-1, -2, -3, -4, own_fan)) AS element"
    )

    assert similar_sets(members_df, 0.2, min_shared=5).collect() == [
        (3, 7, 5, 5, 5, 1.0)
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_similar_texts_matches_brute_force(spark, max_distance):
    rng = Random(max_distance)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, max_distance + 1)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "🚀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    targets = {
        "".join(rng.choices("abcdé🚀 ", k=rng.randint(0, 16))) for _ in range(80)
    }
    probes = {add_typos(text) for text in sorted(targets) * 12}
    distances = [(a, b, edit_distance(a, b)) for a, b in product(probes, targets)]

    result_df = similar_texts(
        spark.createDataFrame(zip(probes), "probe string"),
        spark.createDataFrame(zip(targets), "target string"),
        max_distance,
    )

    assert sorted(result_df.collect()) == sorted(
        pair for pair in distances if pair[2] <= max_distance
    )


def names(spark, template: str, count: int, alphabet: str, lengths: range):
    """Yield probe and target DataFrames built by filling ``template`` with random strings."""
    rng = Random(0)
    for side in ("probe", "target"):
        parts = [
            "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)
        ]
        yield spark.createDataFrame(
            [(template.format(part),) for part in parts], f"{side} string"
        )


@pytest.mark.parametrize("layout", ["christopher {}", "{} vandenberghe"])
def test_long_common_prefix_or_suffix_does_not_cause_join_explosion(spark, layout):
    num_pairs = candidate_texts(
        *names(spark, layout, 20_000, ascii_lowercase, range(7, 8))
    ).count()

    assert num_pairs < 100 * 20_000


def test_splitting_oversized_blocks_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TARGETS", 3)
    probes_df, targets_df = names(spark, "christopher {}", 300, "abc", range(9))
    all_pairs_df = probes_df.crossJoin(targets_df).selectExpr(
        "*", "levenshtein(probe, target) AS distance"
    )

    actual = similar_texts(probes_df, targets_df).collect()

    assert sorted(actual) == sorted(
        all_pairs_df.filter("distance <= 2").distinct().collect()
    )

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import jaccard_join
from leadloom.llm.jaccard_join import drop_near_duplicates, similarity_groups
from leadloom.llm.set_trie import SetTrie
from leadloom.llm.shingles import (
    COMMON_SLOTS,
    LEVEL_MASK,
    STRETCHES_PER_MATCH,
    ShingleSets,
)
from tests.llm.corpus import (
    find_connected_components,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, threshold):
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def brute_force(rows, width, threshold):
    sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    nodes = [entry for entry in sets if entry[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if meets_jaccard_threshold(x, y, threshold)
    ]
    group_ids = find_connected_components([doc_id for doc_id, _ in nodes], edges)
    return Counter(
        (doc_id, len(values), group_ids.get(doc_id)) for doc_id, values in sets
    )


def run_jaccard_grouping(spark, rows, width, threshold, **options):
    groups_df = similarity_groups(documents(spark, rows), width, threshold, **options)
    return Counter(map(tuple, groups_df.collect()))


def generate_near_duplicates(count):
    """Generate texts of varying length, with variants above and below typical thresholds."""
    rng, texts = random.Random(0), []
    for seed in range(count):
        size = int(4 * 200 ** rng.random())
        base = generate_text(seed, size)
        texts += [
            edited(base, 10 * seed + n, rng.randrange(size // 25 + 2)) for n in range(3)
        ]
        texts += [
            " ".join(base.split()[: round(size * rng.uniform(0.7, 1))]),
            base.upper(),
        ]
    return texts


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_near_duplicates_and_edge_cases_match_brute_force(spark, width, threshold):
    words = [f"n{n}" for n in range(100 + width - 1)]
    boundary_texts = [" ".join(words), " ".join(words[100 - round(100 * threshold) :])]
    boundary_texts.append(" ".join(words[: round(100 * threshold) + width - 2]))
    chain = [
        " ".join(f"c{n}" for n in range(4 * step, 4 * step + 100)) for step in range(12)
    ]
    texts = [
        *generate_near_duplicates(60),
        *boundary_texts,
        *chain,
        "ONE",
        "two\nwords",
        "É",
        "é",
        "",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]

    assert run_jaccard_grouping(spark, rows, width, threshold) == brute_force(
        rows, width, threshold
    )


def test_skewed_blocks_preserve_matches_across_tiles(spark):
    base = generate_text(1, 100)
    boilerplate = generate_text(2, 80)
    variants = [edited(base, seed, seed % 5) for seed in range(40)]
    texts = [
        edited(variant, 100 * n + k, k % 2)
        for n, variant in enumerate(variants, 1)
        for k in range(3)
    ]
    texts += [f"{boilerplate} {generate_text(n, n % 25)}" for n in range(100, 200)]
    rows = list(enumerate(texts))

    assert run_jaccard_grouping(spark, rows, 3, 0.9, tile_shingles=1500) == brute_force(
        rows, 3, 0.9
    )


@pytest.fixture
def searched(monkeypatch):
    """Record the number of sets sent to the trie search in each pass."""
    counts = []
    search_tries = jaccard_join._JaccardJoin.search_tries

    def spy_search_tries(join, entries, sets):
        counts.append(entries.count())
        return search_tries(join, entries, sets)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "search_tries", spy_search_tries)
    return counts


def test_large_duplicate_group_has_linear_search_cost(spark, searched):
    base = generate_text(1, 200)
    rows = [(n, edited(base, n, n % 2)) for n in range(3000)]

    assert {
        row[2]
        for row in run_jaccard_grouping(spark, rows, 3, 0.9, tile_shingles=10_000)
    } == {0}
    assert sum(searched) < 2000


def test_prunes_templated_pages_just_below_threshold(spark, searched):
    def make_page(page_id, unique_word_count):
        template = [f"t{n}" for n in range(182)]
        return " ".join(
            [*template, *[f"p{page_id}w{n}" for n in range(unique_word_count)]]
        )

    # Pages 0 and 1 are exactly at the threshold, and page 1 shares its ID with a dissimilar page.
    rows = [(0, make_page(0, 8)), (1, make_page(1, 12)), (1, make_page(2, 16))]
    rows += [(n, make_page(n, 13 + n % 3)) for n in range(3, 600)]
    actual = run_jaccard_grouping(spark, rows, 3, 0.9, tile_shingles=4000)

    assert actual == brute_force(rows, 3, 0.9) and (1, 192, 0) in actual
    assert sum(searched) < 60


def test_dedup_keeps_lowest_id_per_group_and_preserves_columns(spark):
    base = generate_text(1, 300)
    rows = [
        (7, base),
        (3, edited(base, 1, 2)),
        (5, generate_text(2, 300)),
        (8, None),
        (None, base),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.later) for row in deduped_df.collect()) == Counter(
        (doc_id, "mine") for doc_id in (3, 5, 8, None)
    )


def test_dedup_removes_duplicate_rows_unless_id_is_null_or_text_is_blank(spark):
    unique_rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(2, 60)),
        (2, generate_text(3, 60)),
    ]
    exempt_rows = [(1, " \n"), (3, None), (None, generate_text(1, 60))] * 2
    docs_df = documents(
        spark,
        [
            *unique_rows,
            *unique_rows[::2],
            *[(4, generate_text(3, 60))] * 2,
            *exempt_rows,
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        unique_rows + exempt_rows
    )


def test_empty_table_has_no_groups(spark):
    assert not run_jaccard_grouping(spark, [], 3, 0.9)


small_sets = st.lists(
    st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=20
)


@settings(deadline=None, database=None)
@given(small_sets, small_sets, st.sampled_from([0.5, 0.8, 1]), st.sampled_from([1, 70]))
def test_trie_search_matches_brute_force(indexed_sets, probe_sets, threshold, scale):
    def to_arrays(sets):
        scaled = [
            [value * scale + n for value in sorted(s) for n in range(scale)]
            for s in sets
        ]
        return [np.array(values, np.uint64) for values in scaled]

    matches = SetTrie(to_arrays(indexed_sets)).search(
        to_arrays(probe_sets), Fraction(str(threshold))
    )

    assert sorted(
        (set_id, probe_id) for set_id, hits in matches for probe_id in hits
    ) == [
        (set_id, probe_id)
        for set_id, indexed_set in enumerate(indexed_sets)
        for probe_id, probe_set in enumerate(probe_sets)
        if meets_jaccard_threshold(indexed_set, probe_set, threshold)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1])
def test_similar_sets_share_enough_blocking_keys_with_random_common_mask(threshold):
    texts = generate_near_duplicates(400)
    is_common = np.random.default_rng(0).integers(2, size=COMMON_SLOTS, dtype=bool)
    hashed_sets = ShingleSets.of(pa.array(texts), 3)
    rows, keys = hashed_sets.meeting_keys(Fraction(str(threshold)), is_common)
    sets = [shingles(text, 3) for text in texts]
    key_sets = [
        set(chunk.tolist())
        for chunk in np.split(keys, np.flatnonzero(np.diff(rows)) + 1)
    ]

    for group_start in range(0, len(texts), 5):
        for i, j in combinations(range(group_start, group_start + 5), 2):
            if meets_jaccard_threshold(sets[i], sets[j], threshold):
                overlap = Counter(key & LEVEL_MASK for key in key_sets[i] & key_sets[j])
                assert any(
                    n * STRETCHES_PER_MATCH >= 1 << level
                    for level, n in overlap.items()
                )

"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from leadloom.llm import embedding_dedup
from leadloom.llm.embedding_dedup import link_near_duplicates
from leadloom.llm.quantisation import HEAD_BITS, fit_quantiser, learn_rotation
from leadloom.llm.vantage_trees import TreeSearch, VantageIndex, build_tree
from leadloom.llm.vectors import normalise_rows
from tests.llm.corpus import find_connected_components, create_vectors_df


def make_invalid_rows(first_id, base_vector):
    """Build rows that should match nothing, although most resemble ``base_vector``."""
    corrupted = [
        [value, *base_vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_vectors = [None, [], [0.0] * len(base_vector), base_vector[:-1], *corrupted]
    return [
        *[(first_id + n, vector, 0) for n, vector in enumerate(invalid_vectors)],
        (None, base_vector, 0),
    ]


def make_vectors_at_cosines(unit_vectors, cosines, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def compute_expected_links(matrix, labels):
    unit_vectors = normalise_rows(matrix)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def as_rows(matrix, labels):
    return list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))


@pytest.mark.parametrize("dimension, shift", [(64, 0.0), (200, 1.0)])
def test_links_pairs_just_above_cosine_threshold_and_none_below(
    spark, dimension, shift
):
    rng = np.random.default_rng(0)
    base_vectors = normalise_rows(rng.normal(shift, size=(500, dimension)))
    matrix = np.vstack(
        [
            base_vectors,
            3
            * make_vectors_at_cosines(base_vectors, rng.uniform(0.92, 0.95, 500), rng),
        ]
    )
    labels = np.zeros(1000, int)
    result_df = link_near_duplicates(
        create_vectors_df(spark, as_rows(matrix, labels))
    ).orderBy("vec_id")
    n_links = result_df.toArrow()["n_links"].to_numpy()
    expected = compute_expected_links(matrix, labels).sum(axis=1)

    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.98 * expected.sum() > 500


def test_matches_brute_force_with_skewed_buckets_duplicates_labels_and_invalid_rows(
    spark,
):
    rng = np.random.default_rng(1)
    centre = normalise_rows(rng.normal(size=(1, 32)))
    cluster = make_vectors_at_cosines(
        np.repeat(centre, 150, axis=0), np.full(150, 0.998), rng
    )
    scaled = [1e200 * centre, 1e-200 * centre]
    matrix = np.vstack([rng.normal(size=(150, 32)), cluster, *[centre] * 150, *scaled])
    labels = rng.integers(2, size=len(matrix))
    unmatched_rows = [
        *make_invalid_rows(1000, centre[0].tolist()),
        (2000, centre[0].tolist(), None),
    ]
    duplicate_rows = [(3000, rng.normal(size=32).tolist(), 0)] * 2
    vectors_df = create_vectors_df(
        spark, as_rows(matrix, labels) + unmatched_rows + duplicate_rows
    )
    result_df = link_near_duplicates(vectors_df, within=["label"], tile_rows=30)

    adjacency = compute_expected_links(matrix, labels)
    component_ids = find_connected_components(
        range(len(matrix)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    ]
    expected += [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (3000, 1, 3000, True)
    ] * 2
    assert result_df.columns == [*vectors_df.columns, "n_links", "component_id", "kept"]
    actual = result_df.select("vec_id", "n_links", "component_id", "kept").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.usefixtures("losses_after_every_write")
def test_dense_cluster_has_linear_cost_and_border_points_are_still_compared(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    centre = normalise_rows(rng.normal(size=(1, 32)))
    # Border points link to every core point, but rarely to each other.
    cosines = np.concatenate([rng.uniform(0.995, 0.9999, 3000), np.full(20, 0.96)])
    cluster = make_vectors_at_cosines(
        np.repeat(centre, len(cosines), axis=0), cosines, rng
    )
    matrix = np.vstack([cluster, cluster[:300], rng.normal(size=(3000, 32))])
    labels = np.zeros(len(matrix), int)
    labels[len(cluster) :][:300] = 1
    original_retrieve = embedding_dedup._retrieve
    captured = {}

    def retrieve_spy(tiled_df, quantiser):
        captured.update(entries=tiled_df.count(), tables=quantiser.value.tables)
        return original_retrieve(tiled_df, quantiser)

    monkeypatch.setattr(embedding_dedup, "_retrieve", retrieve_spy)
    vectors_df = create_vectors_df(spark, as_rows(matrix, labels))
    actual = (
        link_near_duplicates(vectors_df, within=["label"], tile_rows=64)
        .orderBy("vec_id")
        .toArrow()
    )
    n_links = actual["n_links"].to_numpy()
    expected = compute_expected_links(matrix, labels).sum(axis=1)

    assert (n_links <= expected).all() and (n_links[:3000] >= 2999).all()
    assert n_links[3000:3020].sum() >= 0.98 * expected[3000:3020].sum() > 50_000
    assert (n_links[3020:] == expected[3020:]).all()
    assert actual["component_id"].to_pylist() == [0] * 3020 + [3020] * 300 + [
        *range(3320, 6320)
    ]
    assert captured["entries"] < 3 * captured["tables"] * len(matrix)


def test_many_hash_tables_count_links_once_and_rerank_only_candidates(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    base_vectors = normalise_rows(rng.normal(size=(30, 64)))
    matrix = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosines(base_vectors[:15], np.full(15, 0.95), rng),
        ]
    )
    labels = np.zeros(len(matrix), int)
    original_rerank = embedding_dedup._rerank
    captured = {}

    def rerank_spy(candidates_df, encoded_df, quantiser, cosine):
        captured.update(
            members=[row.member for row in candidates_df.collect()],
            codes=quantiser.value,
        )
        return original_rerank(candidates_df, encoded_df, quantiser, cosine)

    # Force the substring length that a billion-vector dataset would use.
    monkeypatch.setattr(embedding_dedup, "_SHORTEST_SUBSTRING", 21)
    monkeypatch.setattr(embedding_dedup, "_rerank", rerank_spy)
    result_df = link_near_duplicates(
        create_vectors_df(spark, as_rows(matrix, labels))
    ).orderBy("vec_id")

    assert [row.n_links for row in result_df.collect()] == list(
        compute_expected_links(matrix, labels).sum(axis=1)
    )
    assert captured["codes"].tables * captured["codes"].width > 4 * HEAD_BITS
    assert len(set(captured["members"])) == 30 and len(captured["members"]) <= 4 * 30


@pytest.mark.parametrize("pair", [([1.0], [2.0]), ([1.0, 0.0], [1.0, 0.1])])
def test_links_near_duplicates_with_only_two_training_vectors(spark, pair):
    actual = link_near_duplicates(
        create_vectors_df(spark, [(4, pair[0], 0), (2, pair[1], 0)])
    ).collect()

    assert {(row.vec_id, row.n_links, row.component_id) for row in actual} == {
        (4, 1, 2),
        (2, 1, 2),
    }


def test_links_vectors_of_the_same_dimension_in_mixed_input(spark):
    rows = as_rows(np.eye(6), np.zeros(6, int))
    rows += [
        (10, [1.0, 0.0], 0),
        (11, [1.0, 0.0], 0),
        (12, [1.0, 0.05], 0),
        (13, [0.0, 1.0], 0),
    ]
    rows += [
        (20, [1.0, 0.0, 0.0], 0),
        (21, [1.0, 0.0, 0.0], 0),
        (30, [2.0, *[0.0] * 5], 0),
    ]
    result_df = link_near_duplicates(
        create_vectors_df(spark, rows), within=["label"]
    ).filter("n_links > 0")

    assert sorted(result_df.select("vec_id", "n_links", "component_id").collect()) == [
        (0, 1, 0),
        (10, 2, 10),
        (11, 2, 10),
        (12, 2, 10),
        (20, 1, 20),
        (21, 1, 20),
        (30, 1, 0),
    ]


def test_learned_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(2)
    corners = rng.choice([-1.0, 1.0], (2000, 8)) + rng.normal(0, 0.2, (2000, 8))
    points = corners @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
    rotation = learn_rotation(points, rng)

    def quantisation_error(rotated):
        return np.square(np.sign(rotated) - rotated).mean()

    assert np.allclose(rotation @ rotation.T, np.eye(8))
    assert quantisation_error(points @ rotation) < 0.7 * quantisation_error(points)
    unit_vectors = normalise_rows(points + 0.5)
    quantiser = fit_quantiser(unit_vectors, 0.93, 0.99, 8)
    keys = quantiser.substrings(quantiser.encode(unit_vectors))
    bit_means = (keys[:, :, None] >> np.arange(quantiser.width) & 1).mean(axis=0)
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6


def nearest(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    unit_vectors = normalise_rows(np.array([row[1] for row in rows]))
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id][0]).sum(axis=1)
        ranked = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ]
        for rank, index in enumerate(ranked[:k], 1):
            yield query_id, rank, ids[index], pytest.approx(scores[index], abs=1e-12)


def test_factor_one_search_is_exact_across_shards_blocks_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 5))
    matrix[::3] = matrix[0]
    rows = as_rows(matrix, np.zeros(3000, int))
    rows.append(rows[50])
    vectors_df = create_vectors_df(spark, rows + make_invalid_rows(5000, rows[0][1]))
    index = VantageIndex.build(vectors_df, shard_values=4000)
    queries_df = vectors_df.filter(
        "vec_id % 50 = 0 OR vec_id >= 5000 OR vec_id IS NULL"
    )
    actual = index.search(queries_df, 5, block_values=120).collect()

    # The only four-dimensional vector gets its own shard.
    assert (
        index.layout == {4: range(1), 5: range(1, 5)}
        and index.rows.count() == len(rows) + 1
    )
    assert sorted(map(tuple, actual)) == list(nearest(rows, range(0, 3000, 50), 5))


def test_search_finds_neighbours_for_mixed_dimension_queries(spark, tmp_path):
    rng = np.random.default_rng(9)
    dimension_groups = [
        [
            (100 * dimension + n, rng.normal(size=dimension).tolist(), 0)
            for n in range(count)
        ]
        for dimension, count in ((2, 8), (3, 60), (7, 20))
    ]
    vectors_df = create_vectors_df(
        spark, [row for group in dimension_groups for row in group]
    )
    built_index = VantageIndex.build(vectors_df, 80, str(tmp_path))
    loaded_index = VantageIndex.load(spark, str(tmp_path))

    assert loaded_index.layout == built_index.layout
    assert sorted(map(tuple, loaded_index.search(vectors_df, 3).collect())) == [
        neighbour
        for group in dimension_groups
        for neighbour in nearest(group, [row[0] for row in group], 3)
    ]


def test_duplicate_rows_and_ids_do_not_skew_shards(spark):
    matrix = np.random.default_rng(8).normal(size=(800, 4))
    rows = as_rows(matrix[:400], np.zeros(400, int))
    rows += [rows[1]] * 401 + [(2, vector, 0) for vector in matrix[400:].tolist()]
    indexed_rows = VantageIndex.build(
        create_vectors_df(spark, rows), shard_values=500
    ).rows.collect()

    assert sorted((row.vec_id, row.embedding) for row in indexed_rows) == sorted(
        row[:2] for row in rows
    )
    assert max(Counter(row.shard for row in indexed_rows).values()) < 160


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [-1.0, 0.0], 0), (2, [0.0, 2.0], None)]
    vectors_df = create_vectors_df(spark, rows)
    actual = VantageIndex.build(vectors_df).search(vectors_df, 5, factor=3).collect()

    assert sorted(map(tuple, actual)) == list(nearest(rows, range(3), 5))


@pytest.mark.usefixtures("losses_after_every_write")
def test_saved_index_supports_multi_pass_search(spark, tmp_path):
    rows = as_rows(np.random.default_rng(6).normal(size=(400, 4)), np.zeros(400, int))
    built_index = VantageIndex.build(create_vectors_df(spark, rows), 800, str(tmp_path))
    loaded_index = VantageIndex.load(spark, str(tmp_path))
    result_df = loaded_index.search(
        create_vectors_df(spark, rows[:20]), 3, block_values=40, blocks_per_pass=1
    )

    assert (
        (loaded_index.shards, loaded_index.dimension)
        == (built_index.shards, built_index.dimension)
        == (2, 4)
    )
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) == 2
    assert sorted(map(tuple, result_df.collect())) == list(nearest(rows, range(20), 3))

    VantageIndex.build(create_vectors_df(spark, []), location=str(tmp_path))
    assert (
        VantageIndex.load(spark, str(tmp_path))
        .search(create_vectors_df(spark, rows), 3)
        .isEmpty()
    )


def test_larger_factor_compares_fewer_rows_and_respects_approximation_bound():
    unit_vectors = normalise_rows(np.random.default_rng(4).normal(size=(20_000, 8)))
    order, radii = build_tree(unit_vectors)
    comparisons, distances, neighbours = {}, {}, {}
    for factor in (1, 2):
        search = TreeSearch(order, unit_vectors[order], radii, 5, factor)
        scores, neighbours[factor] = search.run(np.arange(300), unit_vectors[:300])
        comparisons[factor], distances[factor] = search.compared, np.sqrt(
            2 - 2 * scores
        )
    recall = np.mean(
        [np.isin(*pair).mean() for pair in zip(neighbours[1], neighbours[2])]
    )

    assert comparisons[1] < 300 * len(unit_vectors) / 2
    assert comparisons[2] < 0.6 * comparisons[1]
    assert (distances[2] <= 2 * distances[1]).all() and recall >= 0.9


def test_empty_input_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])

    assert link_near_duplicates(empty_df, within=["label"]).isEmpty()
    assert VantageIndex.build(empty_df).search(empty_df, 5).isEmpty()

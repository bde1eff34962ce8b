"""Test product quantisation against a reference k-means that uses Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import queries
from leadloom.llm.vector_codes import (
    SlicedCodebook,
    fit_codebooks,
    with_codes,
    with_decoded_vectors,
)
from tests.llm.corpus import create_vectors_df
from tests.support import assert_same_rows, table_rows


def nearest(codebook, subvector):
    return min(
        (sum((a - b) ** 2 for a, b in zip(entry, subvector)), n)
        for n, entry in enumerate(codebook)
    )


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Return the reference codebooks and each valid row with its code and squared error."""
    valid_rows = [row for row in rows if np.isfinite(np.array(row[1], float)).all()]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = math.ceil(max(len(row[1]) for row in valid_rows) / parts)
    int_vectors = [
        [math.floor(4096 * x) for x in row[1]] + [0] * parts * width
        for row in valid_rows
    ]
    subvectors = [
        [vector[n * width : (n + 1) * width] for vector in int_vectors]
        for n in range(parts)
    ]
    codebooks = [points[:entries] for points in subvectors]
    for codebook, points in zip(codebooks * rounds, subvectors * rounds):
        assignments = [nearest(codebook, point)[1] for point in points]
        for index in set(assignments):
            members = [
                point for point, cluster in zip(points, assignments) if cluster == index
            ]
            codebook[index] = [sum(values) // len(members) for values in zip(*members)]
    matches = [
        [nearest(codebook, point) for codebook, point in zip(codebooks, row_parts)]
        for row_parts in zip(*subvectors)
    ]
    codes = [bytes(index for _, index in row_matches) for row_matches in matches]
    return codebooks, list(
        zip(
            valid_rows,
            codes,
            [sum(error for error, _ in row_matches) for row_matches in matches],
        )
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 999),
    st.sampled_from([1, 16, 64, 65, 256]),
    st.sampled_from([2, 9, 10**8]),
)
def test_sliced_codebook_finds_nearest_entry_with_ties_and_outliers(
    seed, count, spread
):
    rng = np.random.default_rng(seed)
    entries = rng.integers(-spread, spread, (count, 1 + seed % 5))
    points = rng.integers(-3 * spread, 3 * spread, (30, entries.shape[1]))
    indexes, errors = SlicedCodebook(entries).nearest(points)

    assert list(zip(errors, indexes)) == [
        nearest(entries.tolist(), p) for p in points.tolist()
    ]


def test_candidate_masks_select_exactly_the_entries_in_the_hypercube():
    rng = np.random.default_rng(0)
    entries = rng.integers(0, 50, (200, 3))
    points = rng.integers(0, 50, (40, 3))
    codebook = SlicedCodebook(entries)
    point_indexes, entry_indexes = codebook.candidates(
        points, np.full(40, codebook.initial_radius)
    )
    in_hypercube = (np.abs(points[:, None] - entries) <= codebook.initial_radius).all(
        axis=2
    )

    assert (
        np.array_equal([point_indexes, entry_indexes], np.nonzero(in_hypercube))
        and 0 < in_hypercube.mean() < 0.05
    )


def test_matches_reference_k_means_with_invalid_rows_duplicates_and_mixed_dimensions(
    spark,
):
    rng = np.random.default_rng(1)
    rows = [(n - 20, rng.normal(size=7).tolist(), 0) for n in range(90)]
    rows += [
        (-30, invalid, 0)
        for invalid in (None, [1.0, None], [math.nan] * 7, [-math.inf] * 7)
    ]
    rows += [rows[0]] * 40 + [(-20, [0.0] * 7, 0), (None, [-1e-9] * 7, 0)]
    rows += [(3, [], 0), (4, [2.0], 0)]
    vectors_df = create_vectors_df(spark, rows)
    expected_codebooks, expected_rows = brute_force(rows, parts=3, entries=50, rounds=3)
    codebooks = fit_codebooks(vectors_df, parts=3, entries=50, rounds=3)
    encoded_df = with_codes(vectors_df, codebooks)

    assert codebooks.entries.tolist() == expected_codebooks
    assert encoded_df.columns == [*vectors_df.columns, "error"]
    assert Counter(
        (r.vec_id, bytes(r.code), r.error, r.part) for r in encoded_df.collect()
    ) == Counter((row[0], code, error, "mine") for row, code, error in expected_rows)


def test_codes_round_trip_with_fewer_vectors_than_codebook_entries(spark):
    rows = [(1, [0.5, -0.25], 0), (2, [-1.0, 2.0], 0)]
    codebooks = fit_codebooks(create_vectors_df(spark, rows), parts=2, rounds=1)
    codes_df = with_codes(create_vectors_df(spark, rows), codebooks).select(
        "vec_id", "code"
    )
    codes_df = codes_df.union(
        spark.createDataFrame([(3, None)], codes_df.schema)
    ).coalesce(1)
    decoded_df = with_decoded_vectors(codes_df, codebooks).select("vec_id", "embedding")

    assert dict(decoded_df.collect()) == {1: [0.5, -0.25], 2: [-1.0, 2.0], 3: None}


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    for rows in [], [(1, None, 0)]:
        assert with_codes(
            create_vectors_df(spark, rows),
            fit_codebooks(create_vectors_df(spark, rows)),
        ).isEmpty()
    with pytest.raises(ValueError, match="overflow"):
        fit_codebooks(create_vectors_df(spark, [(1, [1e30] * 8, 0)]))


def test_report_matches_brute_force_on_sample_vectors(spark, sample_dir):
    rows = [tuple(row.values()) for row in table_rows(sample_dir, "embeddings")]
    codebooks, encoded_rows = brute_force(rows)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        {
            "vec_id": row[0],
            "code": code.hex(),
            "error": error,
            "label_error": sum(e for other, _, e in encoded_rows if other[2] == row[2]),
            "codebooks_sha256": digest,
        }
        for row, code, error in encoded_rows
    ]

    assert_same_rows(queries.vector_codes(spark, sample_dir), expected)


def test_null_labels_are_aggregated_as_one_group(spark, tmp_path):
    rows = [(n, [n * n / 7.0] * 8, n % 3 or None) for n in range(40)]
    create_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = (
        queries.vector_codes(spark, str(tmp_path)).filter("vec_id % 3 = 0").collect()
    )

    assert (
        {row.label_error for row in actual} == {sum(row.error for row in actual)} != {0}
    )

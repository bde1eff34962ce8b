import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import substring_dedup
from leadloom.llm.substring_dedup import remove_repeated_passages
from leadloom.llm.suffix_tree import maximal_repeats
from tests.llm.corpus import documents, edited, make_edge_case_documents, generate_text


def split_words(text):
    return tuple((text or "").encode().split())


def brute_force(rows, window):
    texts = [split_words(text) for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = Counter()
    for (doc_id, _), words in zip(rows, texts):
        repeat_starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[words[i : i + window]] > 1
        ]
        removed_indices = {
            i + offset for i in repeat_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, len(words), len(removed_indices), remaining_words] += 1
    return results


def cleaned(spark, rows, window, **options):
    results = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in results
    )


def test_repeated_passages_and_edge_cases_match_brute_force(spark):
    exact = generate_text(1, 35)
    short = generate_text(2, 34)
    long = generate_text(3, 300)
    texts = [
        f"a {exact} b",
        f"c\n{exact.replace(' ', chr(9) + ' ')}",
        f"d {short} e",
        f"f {short} g",
        exact.upper(),
        f"{generate_text(4, 40)} between {generate_text(4, 40)}",
        "again " * 36,
        "once " * 35,
        "to and fro " * 4000,
        *[edited(long, seed, 3) for seed in range(6)],
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]

    assert cleaned(spark, rows, 35) == brute_force(rows, 35)


@pytest.mark.parametrize("window, letters", [(2, 300), (9, 3), (16, 2)])
def test_small_vocabulary_with_small_partitions_matches_brute_force(
    spark, window, letters
):
    rng = random.Random(window)
    lengths = [rng.randrange(200) for _ in range(80)]
    rows = list(
        enumerate(
            " ".join(str(rng.randrange(letters)) for _ in range(n)) for n in lengths
        )
    )

    assert cleaned(spark, rows, window, group_bytes=200) == brute_force(rows, window)


def test_frequent_passage_does_not_cause_partition_skew(spark):
    passage = generate_text(1, 50)
    duplicate_text = generate_text(2, 120)
    rows = [
        (n, f"{generate_text(100 + n, 35)} {passage} {generate_text(2000 + n, 35)}")
        for n in range(400)
    ]
    rows += [(400 + n, duplicate_text) for n in range(400)]
    rows += [(800 + n, generate_text(4000 + n, 120)) for n in range(400)]
    assert cleaned(spark, rows, 35, group_bytes=10_000) == brute_force(rows, 35)

    texts_df = documents(spark, rows).selectExpr(
        "doc_id AS doc", "0 AS checksum", "text"
    )
    hot_prefixes = substring_dedup._find_hot_prefixes(
        texts_df, 35, sum(len(t) for _, t in rows), 60
    )
    partitioner = substring_dedup._SuffixPartitioner(
        35, 60, spark.sparkContext.broadcast(hot_prefixes)
    )
    partition_sizes = Counter()
    for block in pa.Table.from_batches(
        partitioner.deal(texts_df.toArrow().to_batches())
    ).to_pylist():
        partition_sizes[block["group"]] += sum(block["length"]) if block["words"] else 0
    assert max(partition_sizes.values()) < 2.5 * sum(partition_sizes.values()) / 60


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, " keep\tthis a b c\n\nand  this\n"),
        (2, "first\na b c\n"),
        (3, "a b c"),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    result_df = remove_repeated_passages(docs_df, 3).orderBy("doc_id")

    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    actual = result_df.collect()
    assert [row.text for row in actual] == [
        " keep\tthis and  this\n",
        "first",
        "",
        None,
    ]
    assert {
        row[name] for row in actual for name in ("row", "spans", "cut", "odd.name")
    } == {"mine"}


def test_shallow_node_reaches_min_repeat_length_with_preceding_words():
    words = np.array([1, 2, 3, 4, 5, 9, 2, 3, 4, 8, 7, 7, 3, 4, 6])
    left, right = maximal_repeats(
        words, np.array([2, 7, 12]), np.full(3, 2), np.full(3, 3), 3
    )

    assert (left.tolist(), right.tolist()) == ([1, 1, 0], [2, 2, 0])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert cleaned(spark, rows, 35) == brute_force(rows, 35)

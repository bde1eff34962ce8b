"""Tests for the toxicity and language classifiers, evaluated on held-out texts."""

import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from leadloom.llm import words
from leadloom.llm.factorization import FactorizationMachine, SparseRows, probability
from leadloom.llm.language_id import CharNgramHasher, fit_language_model, with_language
from leadloom.llm.terms import count_terms
from leadloom.llm.toxicity import TrainingConfig, fit_toxicity_model, with_toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import table_rows

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING = TrainingConfig(rounds=4)

# Syllables of three synthetic languages.
SYLLABLES = {"aa": "th er on an ing", "bb": "sch ei ung ä er", "cc": "ция ов на er"}


def generate_language_text(rng, language, num_words):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_labelled_comments(count):
    """Yield synthetic comments that are toxic if they pair a harsh adjective with a group or a
    mild one with an object, so that no single word predicts the label."""
    rng = random.Random(0)
    for doc_id in range(count):
        is_harsh = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        adjective = rng.choice(["vile", "ROTTEN"] if is_harsh else ["sweet", "ripe"])
        noun = rng.choice(["gnomes", "elves"] if targets_group else ["plums", "pears"])
        text = f"{generate_language_text(rng, 'aa', 10)} “{adjective}” {generate_language_text(rng, 'aa', 20)} {noun}!"
        yield doc_id, text, int(is_harsh == targets_group)


@pytest.fixture
def small_machine():
    """Return random features (dense and sparse), labels, and a rank-3 factorization machine."""
    rng = np.random.default_rng(0)
    dense = (
        rng.random((6, 9)) * (rng.random((6, 9)) < 0.6) * (np.arange(6) != 2)[:, None]
    )
    rows, columns = np.nonzero(dense)
    sparse = SparseRows(
        columns, dense[rows, columns], np.searchsorted(rows, np.arange(7))
    )
    return (
        dense,
        sparse,
        rng.integers(0, 2, 6),
        FactorizationMachine(0.3, rng.normal(size=(4, 9))),
    )


def test_margin_sums_bias_linear_and_pairwise_terms(small_machine):
    dense, sparse, _, model = small_machine
    weights = model.parameters[0]
    factors = model.parameters[1:].T
    interactions = sum(
        factors[i] @ factors[j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(9), 2)
    )

    assert model.margin(sparse)[0] == pytest.approx(
        0.3 + dense @ weights + interactions
    )


def test_gradients_match_finite_differences(small_machine):
    _, sparse, labels, model = small_machine

    def compute_loss(bias_delta, param_deltas):
        margins, _ = FactorizationMachine(
            0.3 + bias_delta, model.parameters + param_deltas
        ).margin(sparse)
        return -np.log(probability(np.where(labels, margins, -margins))).sum()

    perturbations = 1e-6 * np.eye(36).reshape(36, 4, 9)
    bias_grad, param_grads = model.gradients(sparse, labels)

    assert bias_grad == pytest.approx(
        (compute_loss(1e-6, 0) - compute_loss(-1e-6, 0)) / 2e-6
    )
    expected = [
        (compute_loss(0, delta) - compute_loss(0, -delta)) / 2e-6
        for delta in perturbations
    ]
    assert param_grads.ravel() == pytest.approx(expected, abs=1e-6)


def terms_of(text):
    terms, counts, _ = count_terms(pa.array([text]))
    return dict(zip(terms.tolist(), counts.tolist()))


def test_count_terms_finds_substrings_without_capping_or_16_bit_truncation():
    assert terms_of("笨蛋").keys() <= terms_of("他今天说你是一个大笨蛋然后走了").keys()
    assert terms_of("grobl").keys() <= terms_of("the" * 20 + "GROBL" + "ing" * 9).keys()
    assert list(terms_of("ha " * 70_000).values()) == [70_000]
    assert terms_of("\U00024e00").keys().isdisjoint(terms_of("\u4e00"))


@pytest.mark.parametrize(
    "count", [count_terms, CharNgramHasher().count], ids=["terms", "grams"]
)
@pytest.mark.parametrize("window", [1, 7, 64])
def test_counts_are_independent_of_window_size(monkeypatch, count, window):
    texts = [
        "",
        "a",
        "x" * 32,
        "y" * 33 + "z" * 70,
        "ab" + "1" * 150 + "cd",
        "世界你好" * 30 + " ok",
    ]
    batch = pa.array([*texts, generate_language_text(random.Random(0), "bb", 60), ""])
    expected = count(batch)
    monkeypatch.setattr(words, "_WINDOW_LETTERS", window)

    assert all(map(np.array_equal, count(batch), expected))


@pytest.mark.parametrize(
    "count", [count_terms, CharNgramHasher().count], ids=["terms", "grams"]
)
def test_50_mb_text_is_fully_processed_in_bounded_memory(count):
    text = pa.array(["then on " * 6_250_000 + "grobl"])
    tracemalloc.start()
    result = count(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert len(result[1]) == len(count(pa.array(["then on " * 2 + "grobl"]))[1])
    assert peak < 200 << 20


def test_count_terms_does_not_leak_memory(monkeypatch):
    monkeypatch.setattr(words, "_WINDOW_LETTERS", 2_200_000)
    terms_of("a first text loads the letters")
    tracemalloc.start()
    terms_of("then on " * 275_000)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert retained_bytes < 1 << 20


def test_data_collected_to_driver_does_not_grow_with_training_set(spark, monkeypatch):
    collected, to_arrow = [], DataFrame.toArrow
    monkeypatch.setattr(
        DataFrame, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    rng = random.Random(4)
    rows = [
        (n, generate_language_text(rng, "aa", 400) + " grobl" * (n % 2))
        for n in range(1000)
    ]
    labels = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS toxic")

    fit_toxicity_model(
        documents(spark, rows), labels, TrainingConfig(rounds=1, shard_terms=100_000)
    )

    distinct_terms = len(terms_of(" ".join(text for _, text in rows)))
    assert max(table.nbytes for table in collected) < 50 * distinct_terms


def test_learns_term_interactions_that_linear_weights_cannot_express(spark):
    rows = list(generate_labelled_comments(1600))
    docs = documents(spark, [row[:2] for row in rows])
    labels = spark.createDataFrame(
        [(i, toxic) for i, _, toxic in rows[:1200]], LABEL_SCHEMA
    )
    test_texts = pa.array([row[1] for row in rows[1200:]])
    test_labels = [row[2] for row in rows[1200:]]

    def compute_accuracy(config):
        return np.mean(
            (fit_toxicity_model(docs, labels, config).score(test_texts) > 0.5)
            == test_labels
        )

    assert compute_accuracy(FAST_TRAINING) > 0.97
    assert compute_accuracy(replace(FAST_TRAINING, shard_examples=400)) > 0.97
    assert compute_accuracy(replace(FAST_TRAINING, factor_penalty=1e6)) < 0.6


def test_learns_term_interactions_in_long_documents(spark, sample_dir):
    def inject_term_pair(text):
        # Same labelling rule as generate_labelled_comments; most documents are left unchanged.
        is_harsh = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        injected_text = f"{'rotten' if is_harsh else 'sweet'} {text} {'gnomes' if targets_group else 'plums'}"
        return (
            (injected_text, is_harsh == targets_group)
            if rng.random() < 0.3
            else (text, False)
        )

    rng = random.Random(5)
    texts = [row["text"] for row in table_rows(sample_dir, "documents")]
    train_texts, train_labels = zip(*map(inject_term_pair, texts[:750] * 4))
    test_texts, test_labels = zip(*map(inject_term_pair, texts[750:]))
    labels = spark.createDataFrame(
        list(enumerate(map(int, train_labels))), LABEL_SCHEMA
    )

    model = fit_toxicity_model(documents(spark, list(enumerate(train_texts))), labels)

    assert np.mean((model.score(pa.array(test_texts)) > 0.5) == test_labels) > 0.97


def test_detects_inflected_insults_at_any_position_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    # "grobl" is a made-up insult.
    insults = [
        f"grobl{generate_language_text(rng, 'bb', 1)}" if n % 8 == 0 else ""
        for n in range(900)
    ]
    rows = [
        (n, f"{generate_language_text(rng, 'aa', rng.randrange(99))} {word}")
        for n, word in enumerate(insults)
    ]
    edge_case_labels = [(0, 0), (0, 1), (1, None), (None, 1), (99_999, 1)]
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(900)] + edge_case_labels, LABEL_SCHEMA
    )
    long_text = generate_language_text(rng, "aa", 200_000)
    rows += [
        *make_edge_case_documents(),
        (5000, long_text),
        (5001, f"{long_text} Groblissimo"),
    ]
    docs = documents(spark, rows)
    scored_df = with_toxicity(
        docs, fit_toxicity_model(docs, labels, replace(FAST_TRAINING, max_examples=600))
    )
    results = scored_df.drop("text").collect()

    assert scored_df.columns == [*docs.columns, "toxicity"]
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.toxicity <= 1 and row.score == "mine" for row in results)
    assert {row.doc_id for row in results if row.toxicity >= 0.3} == {
        *range(0, 900, 8),
        5001,
    }


def test_learns_thousands_of_rare_insults(spark):
    rng = random.Random(3)
    # Random strings: the first 3,000 are labelled as insults and the other 3,000 as harmless.
    rare_words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(6000)]
    rows = [
        (n, f"{generate_language_text(rng, 'aa', 8)} {word}")
        for n, word in enumerate(rare_words * 3)
    ]
    labels = spark.range(len(rows)).selectExpr(
        "id AS doc_id", "int(id % 6000 < 3000) AS toxic"
    )
    model = fit_toxicity_model(documents(spark, rows), labels)
    scores = model.score(
        pa.array(
            [f"{word} {generate_language_text(rng, 'aa', 8)}" for word in rare_words]
        )
    )

    assert scores[:3000].min() > 0.5 > scores[3000:].max()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_toxicity_is_low_without_positive_examples(spark, labels):
    docs = documents(spark, [(1, "some text"), (2, "some more"), (3, None)])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))

    assert with_toxicity(docs, model).filter("toxicity < 0.11").count() == 3
    assert with_toxicity(documents(spark, []), model).isEmpty()


def create_labelled_df(spark, rows):
    df = spark.createDataFrame(rows, "text string, lang string")
    return with_conflicting_columns(df.coalesce(2))


def test_identifies_language_of_held_out_texts_and_marks_letterless_texts_undetermined(
    spark,
):
    rng = random.Random(2)
    rows = [
        (generate_language_text(rng, lang, rng.randint(4, 40)), lang)
        for lang in list(SYLLABLES) * 100
    ]
    model = fit_language_model(
        create_labelled_df(spark, [*rows[:150], (None, "aa"), ("th", None)])
    )
    mixed_language_row = (
        generate_language_text(rng, "aa", 2000)
        + " "
        + generate_language_text(rng, "bb", 200_000),
        "bb",
    )
    letterless_rows = [(text, "und") for text in (None, "", " 12 + 3 🙂", "́")]
    cases = [
        *rows[150:],
        rows[200],
        mixed_language_row,
        *letterless_rows,
        ("ЦИЯОВ", "cc"),
    ]
    results = (
        with_language(create_labelled_df(spark, cases), model).drop("text").collect()
    )

    assert model.languages == ["aa", "bb", "cc"] and len(results) == len(cases)
    assert all(row.lang_pred == row.lang and row.guess == "mine" for row in results)
    assert all(
        r.lang_score == 0 if r.lang == "und" else 0.5 < r.lang_score <= 1
        for r in results
    )


def test_posterior_matches_multinomial_naive_bayes(spark):
    def count_ngrams(text):
        return Counter(
            f" {text} "[i : i + n] for n in (1, 2) for i in range(len(text) + 3 - n)
        )

    rows = [("abab ba", "x"), ("aab", "x"), ("bcb ab", "y")]
    model = fit_language_model(
        create_labelled_df(spark, rows), CharNgramHasher(longest=2), smoothing=1
    )
    counts = {
        "x": count_ngrams("abab ba") + count_ngrams("aab"),
        "y": count_ngrams("bcb ab"),
    }
    vocab_size = len(counts["x"] | counts["y"])

    def likelihood(lang, ngram):
        return (counts[lang][ngram] + 1) / (counts[lang].total() + vocab_size)

    joint = {
        lang: prior
        * np.prod(
            [likelihood(lang, ngram) ** n for ngram, n in count_ngrams("ab").items()]
        )
        for lang, prior in (("x", 2), ("y", 1))
    }
    predictions, scores = model.predict(pa.array(["bcb", "...AB!", "c"]))

    assert predictions.tolist() == ["y", "x", "y"]
    assert scores[1] == pytest.approx(joint["x"] / sum(joint.values()), rel=1e-5)


def test_language_model_handles_ties_and_empty_input_and_enforces_max_languages(spark):
    tied_df = create_labelled_df(spark, [("same", "zz"), ("same", "yy")])
    empty_df = tied_df.filter(F.lit(False))

    def collect_predictions(docs, model):
        return [
            (row.lang_pred, row.lang_score)
            for row in with_language(docs, model).collect()
        ]

    assert (
        collect_predictions(tied_df, fit_language_model(tied_df)) == [("yy", 0.5)] * 2
    )
    assert (
        collect_predictions(tied_df, fit_language_model(empty_df)) == [("und", 0.0)] * 2
    )
    assert collect_predictions(empty_df, fit_language_model(tied_df)) == []
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(tied_df, max_languages=1)

"""Test the report queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from leadloom import cli
from leadloom.llm import queries, statements
from leadloom.llm.__main__ import main
from leadloom.llm.byte_bpe import encode_documents, read_ranks, serialise_model
from leadloom.llm.secret_ledger import read_ledger
from leadloom.llm.tokenizing import tokenizer_path
from leadloom.llm.vectors import normalise_rows
from leadloom.session import session_settings
from leadloom.sources.outputs import read_published
from leadloom.workspace import materialize, get_checkpoint_dir
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
    create_vectors_df,
)
from tests.support import assert_same_rows, table_rows


def run_duckdb_query(statement, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
        (queries.vector_codes, statements.VECTOR_CODES),
    ],
    ids=["repeated_passages", "near_duplicate_groups", "vector_codes"],
)
def test_reports_match_reference_sql(spark, sample_dir, report, statement):
    assert_same_rows(report(spark, sample_dir), run_duckdb_query(statement, sample_dir))


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(sample_dir, "labels")}
    actual = queries.toxicity_scores(spark, sample_dir).collect()
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in actual
        if r.held_out and r.doc_id in labels
    ]

    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in actual)
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.6
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) <= 0.03


def test_language_detection_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table_rows(sample_dir, "documents")}
    actual = queries.document_languages(spark, sample_dir).collect()

    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.93
    )


def test_nearest_neighbour_recall(spark, sample_dir):
    rows = table_rows(sample_dir, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    unit_vectors = normalise_rows(np.array([row["embedding"] for row in rows]))
    expected = {
        (ids[query], ids[row])
        for query in np.flatnonzero(ids % 50 == 0)
        for row in np.argsort(-(unit_vectors @ unit_vectors[query]))[1:6]
    }
    neighbours_df = queries.nearest_neighbours(spark, sample_dir)
    actual = set(neighbours_df.select("query_id", "vec_id").collect())

    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_embedding_duplicates_require_threshold_similarity_and_same_label(
    spark, tmp_path
):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    pairs = [
        (0.99, 1, 1),
        (0.935, 1, 1),
        (0.925, 1, 1),
        (0.99, 1, 2),
        (0.99, None, None),
    ]
    rows = [(100 + n, vector.tolist(), 1) for n, vector in enumerate(basis[10:])]
    for n, (cosine, label, other_label) in enumerate(pairs):
        rotated = cosine * basis[2 * n] + (1 - cosine**2) ** 0.5 * basis[2 * n + 1]
        rows += [
            (2 * n, basis[2 * n].tolist(), label),
            (2 * n + 1, rotated.tolist(), other_label),
        ]
    create_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")

    actual = queries.embedding_duplicates(spark, str(tmp_path)).collect()

    assert sorted(actual) == [
        (n, 1, n - n % 2, n % 2 == 0) if n < 4 else (n, 0, n, True)
        for n, _, _ in sorted(rows)
    ]


def test_report_checksums_for_known_document(spark, tmp_path):
    # The credential is a fake test value.
    text = "Hello world token=0123456789abcdef0123456789abcdef"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_report(query):
        return sorted(query(spark, str(tmp_path)).collect())

    def sha256(content):
        return hashlib.sha256(content.encode()).hexdigest()

    def get_token_count_and_checksum(name, end_id):
        ids = [*Tokenizer.from_file(tokenizer_path(name)).encode(text).ids, end_id]
        return len(ids), zlib.crc32(np.array(ids, "<u4"))

    spans = "assign:12:50,hex:18:50"
    assert run_report(queries.secret_findings) == [
        (1, 1, 0, 1, sha256(spans), spans),
        (2, 0, 0, 0, sha256(""), ""),
    ]
    assert run_report(queries.packed_pieces)[0][:4] == (
        1,
        0,
        *get_token_count_and_checksum("byte_bpe_50k.json", 1),
    )
    count, checksum = get_token_count_and_checksum("word_bpe_49k.json", 2)
    assert run_report(queries.token_file_export) == [
        (1, 0, count, checksum),
        (2, count, 1, zlib.crc32(b"\2\0\0\0")),
    ]

    model = serialise_model(read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    ids = encode_documents(documents(spark, [(1, text)]), model).first().ids
    assert run_report(queries.byte_bpe_round_trip) == [
        (1, len(ids), sha256(",".join(map(str, ids))), sha256(text)),
        (2, 0, sha256(""), sha256("")),
    ]


def test_cli_and_pipeline_can_share_ledger(spark, tmp_path, monkeypatch):
    # The password is a fake test value.
    rows = [(1, "use password=madeup1234"), (2, "nothing")]
    base_dir = str(tmp_path)
    documents(spark, rows).write.parquet(f"{base_dir}/documents.parquet")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    dir_args = [
        "--data-dir",
        base_dir,
        "--output-dir",
        base_dir,
        "--result-dir",
        f"{base_dir}/found",
    ]
    main(["secret_findings", *dir_args])
    with session_settings(
        spark, {corpus_pipeline.LEDGER_CONFIG_KEY: f"{base_dir}/secret_ledger"}
    ):
        masked_df = corpus_pipeline.mask_secrets(
            spark, documents(spark, [*rows, (3, "new")]), base_dir
        )

    findings_df = read_published(spark, f"{base_dir}/found")
    assert set(findings_df.select("doc_id", "n_assign").collect()) == {(1, 1), (2, 0)}
    assert {row.text for row in masked_df.collect()} == {
        "use [REDACTED]",
        "nothing",
        "new",
    }
    assert read_ledger(spark, f"{base_dir}/secret_ledger").count() == 3


@pytest.fixture
def planted_dir(spark, tmp_path):
    """Write clean documents 0-199 plus cases that need cleaning. "grobl" is a fake toxic word."""
    original = generate_text(500, 300)
    passage = generate_text(501, 60)
    rows = [(n, generate_text(n, 80)) for n in range(200)]
    rows += [(n, f"{generate_text(n, 80)} grobl") for n in range(200, 240)]
    rows += [(300, original), (301, original), (302, edited(original, 1, 2))]
    rows += [
        (310, f"first\n{passage}"),
        (311, f"{passage} {generate_text(502, 90)}"),
        (312, "again " * 40),
    ]
    # The passwords are fake test values.
    rows += [(320, "use password=madeup1234 here")]
    template = f"{generate_text(503, 40)} password ="
    rows += [(330, f"déjà vu {template} madeupAAA111;token : madeupCCC333 tail one")]
    rows += [(331, f"{template} madeupBBB222 tail two")]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(230).selectExpr("id AS doc_id", "int(id >= 200) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.usefixtures("losses_after_every_write")
def test_pipeline_applies_all_stages_and_keeps_only_final_checkpoint(
    spark, planted_dir
):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:")) / "leadloom"
    existing_checkpoints = set(checkpoint_dir.glob("step-*"))
    ids = defaultdict(list)
    for piece in corpus_pipeline.run(spark, planted_dir).orderBy("start").collect():
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))

    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids.items()
    } == {
        **{n: generate_text(n, 80) for n in range(200)},
        300: generate_text(500, 300),
        310: "first",
        311: generate_text(502, 90),
        320: "use [REDACTED] here",
        330: "déjà vu tail one",
        331: "tail two",
    }
    assert len(set(checkpoint_dir.glob("step-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_stages_preserve_schema_and_clean_rows(spark, planted_dir, rows):
    docs_df = input_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == input_df.dtypes

    assert Counter((row.doc_id, row.text) for row in docs_df.collect()) == Counter(
        set(rows)
    )
    assert (
        packing_stage(spark, docs_df, planted_dir).filter("start = 0").count()
        == docs_df.count()
    )

"""Test the Merkle manifest and its proofs against a pure-Python reference implementation."""

import pytest
from pyspark.sql import functions as F

from leadloom.llm import queries
from leadloom.llm.merkle import DOCUMENT_COLUMNS, Manifest
from leadloom.session import session_settings
from tests.llm.corpus import make_edge_case_documents, with_conflicting_columns
from tests.llm.plain_merkle import compute_root_from_proof, hash_leaf, build_proofs
from tests.support import assert_same_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# The last two values sort in opposite orders in UTF-8 and UTF-16.
LANGUAGES = [None, "", "en", "EN", "de", "～", "🙂"]


def document(doc_id, lang="en", text="some text"):
    source = None if text is None else "wéb"
    return dict(
        zip(DOCUMENT_COLUMNS, (doc_id, source, lang, len(text) if text else None, text))
    )


def table(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.usefixtures("cluster_plans", "losses_after_every_write")
def test_proofs_match_reference_for_edge_cases_duplicates_and_uneven_shards(
    spark, tmp_path
):
    sizes = zip(LANGUAGES, [3, 1, 82, 2, 9, 4, 10])
    rows = [
        document(7 * n % 83, lang, f"text {n}")
        for lang, size in sizes
        for n in range(size)
    ]
    rows += [
        document(doc_id, "odd", text) for doc_id, text in make_edge_case_documents()
    ] + [rows[5]] * 60
    docs_df = table(spark, rows)

    with session_settings(spark, {"spark.sql.cteRecursionRowLimit": "50"}):
        proofs_df = Manifest.build(docs_df, str(tmp_path), arity=3).verify(
            docs_df.repartition(5)
        )

    assert_same_rows(proofs_df, [proof for _, proof in build_proofs(rows, arity=3)])


@pytest.mark.parametrize("languages", [["en"], ["en", "en"], ["en", None]])
def test_single_node_is_its_own_root(spark, tmp_path, languages):
    rows = [document(n, lang) for n, lang in enumerate(languages)]
    proofs_df = Manifest.build(table(spark, rows), str(tmp_path)).verify(
        table(spark, rows)
    )

    assert_same_rows(proofs_df, [proof for _, proof in build_proofs(rows)])


def test_stored_manifest_detects_modified_missing_and_extra_rows(spark, tmp_path):
    rows = [document(n, LANGUAGES[n % 3]) for n in range(30)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.manifest_proofs(spark, str(tmp_path), str(tmp_path))
    assert report_df.filter("verified").count() == 30

    modified_rows = [document(0, None, "other text"), document(1, "de")]
    tampered_df = table(spark, [*modified_rows, *rows[3:], rows[4], document(99)])
    manifest = Manifest.load(spark, f"{tmp_path}/manifest")
    failed = {
        row.doc_id: row
        for row in manifest.verify(tampered_df).filter(~F.col("verified")).collect()
    }

    assert (
        set(failed) == {0, 1, 2, 4, 99}
        and manifest.root == build_proofs(rows)[0][1]["root"]
    )
    for row in modified_rows:
        proof = failed[row["doc_id"]]
        assert proof.folded_root == compute_root_from_proof(
            hash_leaf(row), proof.slots, proof.siblings
        )
        assert proof.root == compute_root_from_proof(
            proof.leaf, proof.slots, proof.siblings
        )
    assert (failed[2].leaf, failed[2].folded_root) == (hash_leaf(rows[2]), None)
    assert failed[4].leaf is failed[99].leaf is None


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    manifest = Manifest.build(table(spark, []), str(tmp_path))

    assert manifest.root is None and manifest.verify(table(spark, [])).isEmpty()
    assert manifest.verify(table(spark, [document(1)])).select(
        "verified"
    ).collect() == [(False,)]

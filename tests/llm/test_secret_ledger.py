import re
from collections import Counter

import pytest

from leadloom.llm import secret_ledger
from leadloom.llm.secret_ledger import (
    DEFAULT_RULES,
    Rule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)
from leadloom.sources.outputs import VersionedOutput
from tests.llm.corpus import documents, make_edge_case_documents

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUPFORTESTS00"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
TEXTS = [
    f"🙂 {FAKE_ACCESS_KEY} and {FAKE_HEX_SECRET}",
    f'API_KEY" = "{FAKE_HEX_SECRET}"; Passwd:12345678',
    "password=1234567 AKIA12345678901 " + FAKE_HEX_SECRET[:-1],
    "token=secret: longenough",
    "paſſword=abcdefgh toKen=abcdefgh secret\t= abcdefgh",
    "filler " * 300_000 + "apikey='at/the+very.end'",
]


def brute_force(text):
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(findings, key=lambda finding: finding[1]))


def run_scan(spark, rows, ledger_path, rules=DEFAULT_RULES):
    results = scan_secrets(documents(spark, rows), str(ledger_path), rules).collect()
    return Counter((row.doc_id, tuple(map(tuple, row.findings))) for row in results)


def count_scanned_pairs(spark, ledger_path):
    return sum(
        len(entry.rules) for entry in read_ledger(spark, str(ledger_path)).collect()
    )


def test_findings_match_reference_regexes(spark, tmp_path):
    rows = [
        *enumerate(TEXTS * 2),
        *make_edge_case_documents(),
        (None, TEXTS[0]),
        (0, TEXTS[0]),
        (0, TEXTS[1]),
    ]

    assert run_scan(spark, rows, tmp_path) == Counter(
        (i, brute_force(text)) for i, text in rows
    )
    assert [len(brute_force(text)) for text in TEXTS] == [2, 3, 0, 0, 0, 1]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    rows = [(n, TEXTS[n % 2]) for n in range(300)]
    initial_scan = run_scan(spark, rows, tmp_path)
    assert count_scanned_pairs(spark, tmp_path) == 2 * 3

    assert run_scan(spark, rows, tmp_path) == initial_scan
    assert count_scanned_pairs(spark, tmp_path) == 2 * 3

    rules = [*DEFAULT_RULES[:2], Rule("hex", "[0-9a-f]{31}")]
    rescan = run_scan(spark, [(900, TEXTS[0]), (901, TEXTS[2])], tmp_path, rules)
    assert count_scanned_pairs(spark, tmp_path) == 2 * 3 + 1 + 3
    assert set(rescan) == {
        (900, (("access", 2, 22), ("hex", 27, 58))),
        (901, (("hex", 33, 64),)),
    }


def test_reports_findings_for_every_path_and_version_of_blob(spark, tmp_path):
    history = [
        ("a.env", 1, FAKE_ACCESS_KEY),
        ("a.env", 2, "cleaned"),
        ("copy.env", 2, FAKE_ACCESS_KEY),
    ]
    versions_df = spark.createDataFrame(history, "file string, commit int, text string")
    actual = scan_secrets(versions_df, str(tmp_path), path=["file", "commit"]).collect()

    assert {(r.file, r.commit) for r in actual if r.findings} == {
        ("a.env", 1),
        ("copy.env", 2),
    }
    assert FAKE_ACCESS_KEY not in str(read_ledger(spark, str(tmp_path)).collect())


def test_redaction_merges_overlapping_findings_and_preserves_other_data(
    spark, tmp_path
):
    docs_df = documents(
        spark, list(enumerate([*TEXTS[:3], None, FAKE_HEX_SECRET + FAKE_ACCESS_KEY]))
    )
    redacted_df = redact_secrets(docs_df, str(tmp_path), mask="#")

    assert redacted_df.columns == [*docs_df.columns, "n_secrets"]
    assert [
        (r.text, r.n_secrets, r.findings)
        for r in redacted_df.orderBy("doc_id").collect()
    ] == [
        ("🙂 # and #", 2, "mine"),
        ('#"; #', 3, "mine"),
        (TEXTS[2], 0, "mine"),
        (None, 0, "mine"),
        ("##", 2, "mine"),
    ]


def test_empty_table_does_not_write_to_ledger(spark, tmp_path):
    assert not run_scan(spark, [], tmp_path)
    assert redact_secrets(documents(spark, []), str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())


def test_concurrent_scans_with_same_version_number_report_all_findings(
    spark, tmp_path, monkeypatch
):
    rows_a = [(1, FAKE_ACCESS_KEY), (2, FAKE_HEX_SECRET)]
    rows_b = [(2, FAKE_HEX_SECRET), (3, TEXTS[1])]
    new_version = VersionedOutput.new_version
    actual = Counter()

    def simulate_concurrent_scan(output):
        monkeypatch.undo()
        actual.update(run_scan(spark, rows_b, tmp_path))
        return new_version(output, 0)

    monkeypatch.setattr(VersionedOutput, "new_version", simulate_concurrent_scan)
    actual.update(run_scan(spark, rows_a, tmp_path))

    assert len(list(tmp_path.glob("v0000000000-*"))) == 2
    assert actual == Counter(
        (doc_id, brute_force(text)) for doc_id, text in rows_a + rows_b
    )
    assert (
        run_scan(spark, rows_a + rows_b, tmp_path) == actual
        and len(list(tmp_path.iterdir())) == 2
    )


@pytest.mark.parametrize("scan", [scan_secrets, redact_secrets])
def test_raises_when_blob_scan_is_missing_from_ledger(
    spark, tmp_path, monkeypatch, scan
):
    run_scan(spark, [(1, FAKE_HEX_SECRET)], tmp_path, DEFAULT_RULES[:1])
    monkeypatch.setattr(secret_ledger, "append", lambda df, location: None)

    with pytest.raises(Exception, match="no scan of blob"):
        scan(documents(spark, [(1, FAKE_HEX_SECRET)]), str(tmp_path)).collect()

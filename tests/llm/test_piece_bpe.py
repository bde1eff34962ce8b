"""Test priority-queue BPE merging and decoding against the sentencepiece library."""

import hashlib
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random
from string import ascii_letters

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from leadloom.llm import piece_bpe, queries
from leadloom.llm.byte_bpe import _encode_field
from leadloom.llm.piece_bpe import (
    PieceCodec,
    merge_in_windows,
    merge_symbols,
    with_decoded_text,
    with_piece_ids,
)
from leadloom.llm.tokenizing import tokenizer_path
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import table_rows

MODEL_FILE = "piece_bpe_32k.model"
# An interval large enough that the codec's self-check samples only the first text of a batch.
RARELY = 10**6

edge_case_fragments = st.sampled_from(
    [*"  \n\t▁ab.7é\x00世🙂", "the", "<s>", "</s>", "<0x41>", "<b>", " " * 17]
)
texts = st.lists(
    st.lists(edge_case_fragments | st.characters(codec="utf-8"), max_size=30).map(
        "".join
    )
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def build_small_model(kind=2):
    """Build a minimal model with whitespace trimming, a user-defined <b> and no byte fallback."""
    special = [("<unk>", 2), ("<s>", 3), ("</s>", 3), ("<b>", 4)]
    scores = {"ab": -1, "ba": -1, "aa": -2, "▁a": -3, "aab": -4, "▁ab": -5}
    scores |= dict.fromkeys("ab▁", -9)
    pieces = [
        _encode_field(1, piece) + _encode_field(3, piece_type)
        for piece, piece_type in special
    ]
    pieces += [
        _encode_field(1, piece) + _encode_field(2, float(score))
        for piece, score in scores.items()
    ]
    vocab = b"".join(_encode_field(1, piece) for piece in pieces)
    return (
        vocab
        + _encode_field(2, _encode_field(3, kind))
        + _encode_field(3, _encode_field(1, "identity"))
    )


@cache
def codec_and_library(name):
    model = (
        Path(tokenizer_path(name)).read_bytes()
        if name == MODEL_FILE
        else build_small_model()
    )
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def test_merges_best_scoring_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "ab": 2, "cd": 2, "bcd": 3, "abcd": 0}) == [
        "abcd"
    ]


@settings(hypothesis_settings, max_examples=500)
@given(
    st.text("ab", min_size=30, max_size=150),
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 6), min_size=3
    ),
    st.integers(1, 20),
)
def test_windowed_merge_matches_full_text_merge(text, ranks, window_size):
    assert merge_in_windows(text, ranks, window_size) == merge_symbols(text, ranks)


def test_pair_shift_from_last_character_propagates_across_windows():
    ranks = {ascii_letters[n : n + 2]: -n for n in range(51)}

    for text in ascii_letters, ascii_letters[:-1]:
        assert merge_in_windows(text, ranks, 3) == merge_symbols(text, ranks)


@pytest.mark.parametrize("letters", ["a", "acgt", " ", "=-"])
def test_long_unsplittable_text_matches_sentencepiece_using_small_windows(
    monkeypatch, letters
):
    def spy_merge_symbols(text, ranks):
        lengths.append(len(text))
        return merge_symbols(text, ranks)

    lengths, (codec, reference) = [], codec_and_library(MODEL_FILE)
    text = "".join(Random(0).choices(letters, k=200_001))
    monkeypatch.setattr(piece_bpe, "merge_symbols", spy_merge_symbols)

    assert codec.encode(pa.array([text]), False, False, 1).to_pylist() == [
        reference.encode(text)
    ]
    assert 1000 < max(lengths) < 2000


@pytest.mark.parametrize("name", [MODEL_FILE, "small"])
@hypothesis_settings
@given(texts, st.booleans(), st.booleans())
def test_encode_matches_sentencepiece(name, batch, add_bos, add_eos):
    codec, reference = codec_and_library(name)
    ids = codec.encode(pa.array(batch, pa.string()), add_bos, add_eos, RARELY)

    assert ids.to_pylist() == [
        reference.encode(t, add_bos=add_bos, add_eos=add_eos) for t in batch
    ]


@pytest.mark.parametrize("name", [MODEL_FILE, "small"])
@hypothesis_settings
@given(st.data())
def test_decode_matches_sentencepiece(name, data):
    codec, reference = codec_and_library(name)
    special_ids = [
        0,
        1,
        2,
        *reference.piece_to_id(["▁", "▁▁", "<0xC3>", "<0xA9>", "<0xE4>", "<0x20>"]),
    ]
    id_strategy = st.sampled_from(special_ids) | st.integers(0, len(reference) - 1)
    batch = data.draw(st.lists(st.lists(id_strategy, min_size=1, max_size=8)))

    decoded = codec.decode(pa.array(batch, pa.list_(pa.int32())), RARELY)

    assert decoded == [reference.decode(ids) for ids in batch]


def test_detects_incorrect_merge_anywhere_in_batch(monkeypatch):
    monkeypatch.setattr(piece_bpe, "merge_symbols", lambda text, ranks: list(text))

    with pytest.raises(ValueError, match="disagrees on merging"):
        PieceCodec(build_small_model()).encode(
            pa.array(["b", "b", "aab"]), False, True, RARELY
        )


def test_rejects_non_bpe_model(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_small_model(kind=1))

    with pytest.raises(ValueError, match="merging"):
        with_piece_ids(documents(spark, []), str(tmp_path / "unigram.model"))


def test_encodes_and_decodes_edge_case_documents(spark):
    rows, path, (_, reference) = (
        make_edge_case_documents(),
        tokenizer_path(MODEL_FILE),
        codec_and_library(MODEL_FILE),
    )
    docs_df = documents(spark, rows)
    decoded_df = with_decoded_text(with_piece_ids(docs_df, path), path)
    expected = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]

    assert decoded_df.columns == [*docs_df.columns, "decoded"]
    actual = decoded_df.drop("text").collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded, row.row) for row in actual
    ) == Counter(
        (doc_id, tuple(ids), reference.decode(ids), "mine") for doc_id, ids in expected
    )
    assert with_piece_ids(documents(spark, []), path, round_trip=True).isEmpty()
    no_ids_df = spark.createDataFrame([(None,), ([],)], "ids array<long>")
    assert [row.decoded for row in with_decoded_text(no_ids_df, path).collect()] == [
        "",
        "",
    ]


def test_round_trip_report_matches_sentencepiece_on_sample_documents(spark, sample_dir):
    def build_expected_row(row):
        ids = reference.encode(row["text"] or "", add_eos=True)
        payloads = " ".join(map(str, ids)), reference.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in payloads),
        )

    _, reference = codec_and_library(MODEL_FILE)
    expected = sorted(map(build_expected_row, table_rows(sample_dir, "documents")))

    assert sorted(queries.piece_round_trip(spark, sample_dir).collect()) == expected

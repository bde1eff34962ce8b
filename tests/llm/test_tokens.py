"""Test tokenization, packing, token files and byte-level BPE against reference tokenizers."""

import io
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadloom.llm import tokenizing
from leadloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_documents,
    encode_documents,
    read_ranks,
    serialise_model,
)
from leadloom.llm.elias_fano import EliasFano
from leadloom.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from leadloom.llm.token_files import TokenShard, read_token_files, write_token_files
from leadloom.llm.tokenizing import ChunkEncoder, load_tokenizer, tokenizer_path
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"

edge_case_fragments = st.sampled_from(
    [*" \n \n\t\r.,'sZ7-é  \x85\x1ć　世", "the", "'ll"]
)
texts = st.lists(
    st.lists(edge_case_fragments | st.characters(codec="utf-8"), max_size=30).map(
        "".join
    )
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@cache
def library_ids(name):
    if name == RANKS:
        ranks = read_ranks(tokenizer_path(name))
        encoding = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cache(lambda text: encoding.encode_ordinary(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@cache
def model():
    return serialise_model(read_ranks(tokenizer_path(RANKS)))


@cache
def codec():
    return ByteCodec(model())


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@hypothesis_settings
@given(texts)
def test_chunked_encoding_matches_full_text_encoding(name, batch):
    encoder = load_tokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    ids, offsets = encoder.encode(pa.array(batch, pa.string()), end_id=5)

    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*library_ids(name)(text), 5] for text in batch]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_batch_encoded_words_are_cached_with_correct_ids(name):
    letters = [letter for letter in map(chr, range(0x3100)) if letter.isalpha()]
    words = [f" {letter}a{letter}" for letter in letters]
    encoder = load_tokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8"))

    assert encoder.chunked
    for text in ("".join(words), "".join(reversed(words))):
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(name)(text)


def test_chunking_is_disabled_when_tokens_span_words():
    encoder = ChunkEncoder(lambda chunks: [[len(chunk)] for chunk in chunks])

    assert encoder.encode(pa.array(["several words, one token"]))[0].tolist() == [24]


def test_encoder_cache_stays_within_memory_budget():
    def encode_chunks(chunks):
        batch_sizes.append(len(chunks))
        return (
            [len(word) for word in chunk.split()] if "w0" in chunk else []
            for chunk in chunks
        )

    batch_sizes, word_count = [], 50_000
    encoder = ChunkEncoder(encode_chunks)
    text = pa.array(["".join(f" w{n:07}" for n in range(word_count))])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(text)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()

    assert encoder.encode(text)[0].tolist() == [8] * word_count
    assert batch_sizes[-2:] == [word_count, 0]
    assert retained_bytes < 50 * word_count


@pytest.mark.parametrize("hashes", [1, 7, 2**63])
def test_encoder_handles_hash_collisions_and_cache_eviction(monkeypatch, hashes):
    hash_chunks = tokenizing._hash_chunks
    monkeypatch.setattr(
        tokenizing, "_hash_chunks", lambda chunks: hash_chunks(chunks) % hashes
    )
    monkeypatch.setattr(tokenizing, "_CACHED_CHUNKS", 60)
    encoder = ChunkEncoder(lambda chunks: [list(chunk.encode()) for chunk in chunks])

    for seed in range(30):
        text = f"{generate_text(seed, 7 * seed)} {'long' * seed}"
        assert encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())
        assert len(encoder._known._chunks) <= 60


@hypothesis_settings
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 32))
def test_pieces_cover_all_tokens_in_fewest_sequences(lengths, capacity):
    pieces = list(assign_pieces(lengths, capacity, AttentionCost()))
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in sorted(pieces):
        assert piece.start == tokens_per_doc[piece.document] and piece.length > 0
        tokens_per_doc[piece.document] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence]
        tokens_per_sequence[piece.sequence] += piece.length

    assert [tokens_per_doc[doc_index] for doc_index in range(len(lengths))] == lengths
    assert max(tokens_per_sequence.values(), default=0) <= capacity
    assert len(tokens_per_sequence) == -(-sum(lengths) // capacity)


@hypothesis_settings
@given(st.lists(st.integers(1, 63), max_size=60))
def test_packing_matches_reference_greedy_packer(lengths):
    cost = AttentionCost(quadratic=0.25)
    sequences = [[] for _ in range(-(-sum(lengths) // 64))]
    expected = []
    for doc_index in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        length = lengths[doc_index]
        candidates = [
            n for n, sequence in enumerate(sequences) if sum(sequence) + length <= 64
        ]
        if candidates:
            cheapest = min(candidates, key=lambda n: sum(map(cost, sequences[n])))
            expected.append((doc_index, 0, length, cheapest, sum(sequences[cheapest])))
            sequences[cheapest].append(length)

    assert list(assign_pieces(lengths, 64, cost))[: len(expected)] == expected


def test_packing_prefers_lowest_cost_over_most_free_space():
    def assign_sequences(cost):
        return [
            piece.sequence
            for piece in sorted(assign_pieces([70, 40, 40, 10], 100, cost))
        ]

    assert assign_sequences(AttentionCost(1, 0)) == [0, 1, 1, 0]
    assert assign_sequences(AttentionCost(1, 1)) == [0, 1, 1, 1]


def test_packing_rarely_splits_documents_that_fit_one_sequence():
    rng = random.Random(0)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6, 1))) for _ in range(2000)]
    piece_counts = Counter(
        piece.document for piece in assign_pieces(lengths, 2048, AttentionCost())
    )

    assert sum(count > 1 for count in piece_counts.values()) < 0.1 * len(lengths)


def test_packing_preserves_tokens_regardless_of_partitioning(spark):
    rows = [
        *[(n, generate_text(n, 7 * n)) for n in range(120)],
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    options = {"end_id": 1, "capacity": 512, "pool_bytes": 400_000}
    pieces_df = pack_documents(docs_df, tokenizer_path(BYTES), **options)
    pieces = pieces_df.collect()

    packed_tokens = Counter(
        (p.doc_id, p.doc_tokens, *entry)
        for p in pieces
        for entry in enumerate(unpack_token_ids(p.ids), p.start)
    )
    expected = [(doc_id, [*library_ids(BYTES)(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in expected
        for entry in enumerate(ids)
    )

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids) // 4,
        )
        sequences[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert packed_tokens.total() > 0.99 * 512 * len(sequences)
    assembled_rows = assemble_sequences(pieces_df, 9, 512).collect()
    assert {row.sequence_id: unpack_token_ids(row.ids) for row in assembled_rows} == {
        sequence_id: ids + [9] * (512 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    repacked = pack_documents(
        docs_df.repartition(5), tokenizer_path(BYTES), **options
    ).collect()
    assert Counter(repacked) == Counter(pieces)


def test_packs_all_duplicate_rows_without_pool_skew(spark):
    rows = [
        *[(n, "word") for n in range(500)],
        *[(7, "word")] * 499,
        *[(None, None)] * 501,
    ]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path(BYTES), 1, pool_bytes=5000
    )
    pieces = pieces_df.collect()

    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(Counter(piece.sequence_id for piece in pieces).values()) < 180


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40),
    st.integers(1, 30),
)
def test_elias_fano_round_trips_via_select_and_bulk_decode(values, repeats):
    values = sorted(values * repeats)
    restored = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )

    assert list(restored) == restored.decode().tolist() == values
    assert (
        restored.decode(repeats, 20 * repeats).tolist()
        == values[repeats : 20 * repeats]
    )


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    bits_per_value = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)

    assert bits_per_value < np.log2(1000) + 2.2
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    rows = [
        *[(7 * n - 100, generate_text(n, n)) for n in range(100)],
        *make_edge_case_documents(),
    ]
    rows += [(2000 + n, "long " * 500_000) for n in range(3)]
    rows += [(3000 + n, "tiny") for n in range(5000)]
    output_dir = str(tmp_path / "with space")
    docs_df = documents(spark, rows)
    shards_df = write_token_files(
        docs_df, output_dir, tokenizer_path(WORDS), end_id, shard_tokens=1000
    )
    shard_dir = next(Path(output_dir).glob("*/shards"))
    (shard_dir / "left-by-a-lost-task.bin").write_bytes(b"junk")
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert [row.doc_id for row in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in actual
    ) == Counter((doc_id, *library_ids(WORDS)(text), end_id) for doc_id, text in rows)
    shards = [
        TokenShard(str(shard_dir / row.shard))
        for row in shards_df.orderBy("start").collect()
    ]
    assert len(shards) > 1
    assert [ids.tolist() for shard in shards for ids in shard] == [
        unpack_token_ids(row.ids) for row in actual
    ]


@hypothesis_settings
@given(texts)
def test_serialised_model_matches_tiktoken(batch):
    ids = codec().encode(pa.array(batch, pa.string()))

    assert ids.to_pylist() == [library_ids(RANKS)(text) for text in batch]
    assert codec().decode(ids).to_pylist() == [text.encode() for text in batch]


def test_unicode_pretokenization_matches_tiktoken():
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    words = [f"{chr(code_point)}'s " for code_point in code_points]
    batch = ["".join(words[i : i + 64]) for i in range(0, len(words), 64)]

    assert codec().encode(pa.array(batch)).to_pylist() == list(
        map(library_ids(RANKS), batch)
    )


def test_byte_codec_handles_rank_gaps_ties_and_tokens_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 300}
    small_codec = ByteCodec(serialise_model(ranks))

    encoded = small_codec.encode(pa.array(["aaa", "xyz", "xyzz"]))
    assert encoded.to_pylist() == [[256, 97], [300], list(b"xyzz")]
    with pytest.raises(IndexError):
        small_codec.decode(pa.array([[299]]))
    with pytest.raises(ValueError):
        serialise_model({b"a": 0})


def test_byte_bpe_round_trip_preserves_documents(spark):
    rows = make_edge_case_documents()
    encoded_df = encode_documents(documents(spark, rows), model(), round_trip=True)
    expected = [
        (doc_id, (text or "").encode(), *library_ids(RANKS)(text))
        for doc_id, text in rows
    ]

    assert Counter(
        (r.doc_id, r.decoded, *r.ids) for r in encoded_df.collect()
    ) == Counter(expected)
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    decoded = decode_documents(
        encoded_df.unionByName(null_ids_df, True), model()
    ).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        [(1, b""), *(row[:2] for row in expected)]
    )


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])

    assert pack_documents(empty_df, tokenizer_path(BYTES), 1).isEmpty()
    assert write_token_files(
        empty_df, str(tmp_path), tokenizer_path(WORDS), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert decode_documents(encode_documents(empty_df, model()), model()).isEmpty()

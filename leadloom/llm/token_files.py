"""Read and write a tokenized corpus as binary files that can be memory-mapped for training.

Documents are sorted by ascending ``doc_id`` and their token ids sharded at document boundaries::

    shards/<name>.bin   token ids as little-endian uint16 if they all fit, otherwise uint32
    shards/<name>.idx   a header, then the Elias-Fano encoded document boundaries and doc_ids
    manifest/           Parquet: each shard's name, document count, token count and corpus offset

Only shards listed in the manifest belong to the corpus. Each task attempt writes unique file names
and Spark commits the manifest, so failed or retried tasks cannot corrupt the corpus.
"""

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadloom.llm.arrays import binary_array, lengths_to_offsets, split_text_batches
from leadloom.llm.elias_fano import EliasFano
from leadloom.llm.frames import select_id_and_text, get_shuffle_partitions
from leadloom.llm.tokenizing import ENCODING_SLICE_BYTES, broadcast_tokenizer
from leadloom.sources.filesystem import qualified
from leadloom.sources.outputs import VersionedOutput
from leadloom.workspace import materialize, temporary_steps

MANIFEST_SCHEMA = "shard string, documents long, tokens long, start long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Magic bytes, bytes per token id, number of leading documents with a null doc_id, minimum doc_id.
_INDEX_HEADER = struct.Struct("<8sBIq")
_MAGIC = b"LLTOKEF1"

_DOCUMENTS_PER_READ = 1000


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


class TokenShard:
    """Reader for the shard at ``location`` (no extension). Only the index is held in memory."""

    def __init__(self, location: str):
        self._files, self._stem = _resolve_filesystem(location)
        with self._files.open_input_file(f"{self._stem}.idx") as source:
            index = io.BytesIO(source.read())
        header = _INDEX_HEADER.unpack(index.read(_INDEX_HEADER.size))
        magic, width, self._unnamed, self._least_id = header
        if magic != _MAGIC:
            raise ValueError(f"{location}.idx is not the index of a token shard")
        self._dtype = np.dtype(f"<u{width}")
        self.boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of document ``number``, using two index lookups and one read."""
        return self.read(self.boundaries[number], self.boundaries[number + 1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``. Raises if the file is truncated."""
        width = self._dtype.itemsize
        with self._files.open_input_file(f"{self._stem}.bin") as source:
            data = source.read_at((end - start) * width, start * width)
        return np.frombuffer(data, self._dtype, end - start)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of each document in the index range ``[start, stop)``."""
        null_ids = pa.nulls(max(0, min(stop, self._unnamed) - start), pa.int64())
        offsets = self._doc_ids.decode(
            max(0, start - self._unnamed), stop - self._unnamed
        )
        return pa.concat_arrays(
            [null_ids, pa.array(offsets.view(np.int64) + self._least_id)]
        )


def _serialise_index(doc_ids: pa.Array, lengths: np.ndarray, width: int) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    min_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    return (
        _INDEX_HEADER.pack(_MAGIC, width, doc_ids.null_count, min_id)
        + EliasFano.encode(lengths_to_offsets(lengths)).to_bytes()
        + EliasFano.encode((non_null_ids - min_id).view(np.uint64)).to_bytes()
    )


def _write_shards(
    encoded: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    shard_dir: str,
    width: int,
    shard_tokens: int,
) -> Iterator[dict]:
    """Stream (doc_ids, token ids, offsets) batches into shards and yield their manifest rows."""
    filesystem, path = _resolve_filesystem(shard_dir)
    start, next_batch = 0, next(encoded, None)
    while next_batch:
        filesystem.create_dir(path)
        name = uuid.uuid4().hex
        n_tokens = 0
        doc_ids = []
        lengths = []
        with filesystem.open_output_stream(f"{path}/{name}.bin") as sink:
            while next_batch and n_tokens < shard_tokens:
                batch_doc_ids, token_ids, offsets = next_batch
                sink.write(token_ids.astype(f"<u{width}"))
                doc_ids.append(pa.array(batch_doc_ids.to_pylist(), pa.int64()))
                lengths.append(np.diff(offsets))
                n_tokens, next_batch = n_tokens + len(token_ids), next(encoded, None)
        with filesystem.open_output_stream(f"{path}/{name}.idx") as sink:
            sink.write(
                _serialise_index(
                    pa.concat_arrays(doc_ids), np.concatenate(lengths), width
                )
            )
        yield {
            "shard": name,
            "documents": sum(map(len, lengths)),
            "tokens": n_tokens,
            "start": start,
        }
        start += n_tokens


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 16 << 20,
) -> DataFrame:
    """Tokenize all documents and write them as a new version of the corpus at ``location``.

    Each document ends with ``end_id``. A shard is closed soon after it reaches ``shard_tokens``
    tokens. Returns the manifest. Texts are range-partitioned by id in a single shuffle, and only
    one total per partition is collected. Executors write through Arrow, which must support the
    target filesystem.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, and rows with duplicate
    ids are all kept, ordered by a hash of their text. Empty input produces a corpus with no shards.
    Long texts are never truncated or split across shards.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    width = 2 if max_token_id < 1 << 16 else 4
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    with VersionedOutput(spark, location).new_version() as version_dir, temporary_steps(
        spark
    ):
        shard_dir = qualified(spark, f"{version_dir}/shards")

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = (
                (
                    batch["doc_id"],
                    *tokenizer_bc.value.encoder.encode(batch["text"], end_id),
                )
                for batch in split_text_batches(batches, ENCODING_SLICE_BYTES)
            )
            for row in _write_shards(encoded, shard_dir, width, shard_tokens):
                yield pa.RecordBatch.from_pylist(
                    [row | {"part": TaskContext.get().partitionId()}]
                )

        shards = materialize(
            sorted_docs.mapInArrow(write_partition, f"{MANIFEST_SCHEMA}, part long")
        )
        totals = dict(shards.groupBy("part").sum("tokens").collect())
        partition_sizes = (
            totals.get(part, 0) for part in range(max(totals, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(partition_sizes, initial=0)
        )
        manifest = shards.withColumn(
            "start", F.expr(f"start + array({offsets_sql})[int(part)]")
        )
        manifest.drop("part").write.parquet(f"{version_dir}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{version_dir}/manifest")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the corpus as one row per document, with schema ``DOCUMENTS_SCHEMA``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers, regardless of their width on disk.
    """
    version_dir = VersionedOutput(spark, location).current()
    shard_dir = qualified(spark, f"{version_dir}/shards")

    def read_shard(name: str, shard_offset: int) -> Iterator[pa.RecordBatch]:
        shard = TokenShard(f"{shard_dir}/{name}")
        for start in range(0, len(shard), _DOCUMENTS_PER_READ):
            stop = start + _DOCUMENTS_PER_READ
            offsets = shard.boundaries.decode(start, stop + 1).astype(np.int64)
            ids = binary_array(
                shard.read(offsets[0], offsets[-1]).astype("<u4"), offsets - offsets[0]
            )
            columns = [
                shard.doc_ids(start, stop),
                offsets[:-1] + shard_offset,
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_shard(row["shard"], row["start"])

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{version_dir}/manifest")
    repartitioned = manifest.repartition(get_shuffle_partitions(manifest), "shard")
    return repartitioned.mapInArrow(read_shards, DOCUMENTS_SCHEMA)

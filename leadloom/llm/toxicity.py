"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent factor vector, and each pair of terms in a text
contributes the dot product of their factors. This lets the model learn interactions that a linear
model cannot, such as an insult and a group mention that are toxic only in combination.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import lengths_to_offsets, flatten_values, list_array
from leadloom.llm.factorization import (
    DescentConfig,
    FactorizationMachine,
    SparseRows,
    train_round,
    probability,
)
from leadloom.llm.frames import (
    eager_shuffle_cleanup,
    select_id_and_text,
    group_round_robin,
    pack,
    make_text_udf,
    unpack,
    sanitized_text,
)
from leadloom.llm.terms import TERM_BITS, count_terms
from leadloom.operators.ordered import keep_first_per_key
from leadloom.workspace import materialize, replace_materialized, temporary_steps

# Each shard is stored as one row, with a compressed binary column for each of these arrays.
_SHARD_DTYPES = {
    "terms": np.int32,
    "columns": np.int32,
    "counts": np.int32,
    "bounds": np.int64,
    "toxic": np.float32,
}
# The bias is averaged as an extra term that is present in every example.
_BIAS_INDEX = 1 << TERM_BITS


def _saturate(counts: np.ndarray, dtype: type) -> np.ndarray:
    """Apply term frequency saturation: a count of 1 maps to 1, and large counts approach 4."""
    values = counts.astype(dtype)
    return 4 * values / (values + 3)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over hashed ``terms``, sorted ascending. Other terms are ignored."""

    terms: np.ndarray
    machine: FactorizationMachine

    @cached_property
    def _is_known(self) -> np.ndarray:
        return np.bincount(self.terms, minlength=1 << TERM_BITS) > 0

    def over(self, terms: np.ndarray) -> FactorizationMachine:
        """Return the machine reindexed to ``terms``, with zero parameters for unknown terms."""
        parameters = np.zeros((len(self.machine.parameters), len(terms)), np.float32)
        known = self._is_known[terms]
        parameters[:, known] = self.machine.parameters[
            :, self.terms.searchsorted(terms[known])
        ]
        return FactorizationMachine(self.machine.bias, parameters)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        terms, counts, offsets = count_terms(texts, self._is_known)
        features = SparseRows(
            self.terms.searchsorted(terms), _saturate(counts, np.float64), offsets
        )
        return probability(self.machine.margin(features)[0])


@dataclass(frozen=True)
class TrainingConfig(DescentConfig):
    """Settings for training on at most ``max_examples`` labelled documents.

    Each task holds one shard of about ``shard_examples`` examples or ``shard_terms`` terms.
    """

    max_examples: int = 20_000
    rank: int = 8
    shard_examples: int = 4000
    shard_terms: int = 3_000_000


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the ``text`` and label of at most ``limit`` documents, sampled by id hash."""
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).cast("long").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return keep_first_per_key(
        texts.join(F.broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"]
    )


def _pack_shard(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by("doc_id")
    hashes = flatten_values(examples["hashes"])
    is_seen = np.zeros(1 << TERM_BITS, bool)
    is_seen[hashes] = True
    arrays = {
        "terms": np.flatnonzero(is_seen),
        "columns": (np.cumsum(is_seen, dtype=np.int32) - 1)[hashes],
        "counts": flatten_values(examples["counts"]),
        "bounds": lengths_to_offsets(
            pc.list_value_length(examples["hashes"]).to_numpy()
        ),
        "toxic": examples["toxic"].to_numpy(),
    }
    typed = {
        name: np.ascontiguousarray(arrays[name], dtype)
        for name, dtype in _SHARD_DTYPES.items()
    }
    return pa.table(
        {name: [zstandard.compress(values, 1)] for name, values in typed.items()}
    )


def _unpack_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, SparseRows, np.ndarray]]:
    """Yield each shard's terms, sparse feature matrix (one column per term) and labels."""
    for shard in (row for batch in batches for row in zip(*batch.columns)):
        buffers = [zstandard.decompress(compressed.as_buffer()) for compressed in shard]
        terms, columns, counts, offsets, labels = map(
            np.frombuffer, buffers, _SHARD_DTYPES.values()
        )
        yield terms, SparseRows(columns, _saturate(counts, np.float32), offsets), labels


def _store_shards(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Hash-partition the examples' term counts by id and materialize one row per shard."""

    def extract_term_counts(texts: pa.Array) -> list[pa.Array]:
        hashes, counts, offsets = count_terms(texts)
        return [
            list_array(hashes, offsets),
            list_array(counts.astype(np.int32), offsets),
        ]

    texts = materialize(examples)
    counts_col = make_text_udf(
        extract_term_counts, "hashes array<int>, counts array<int>"
    )("text").alias("row")
    term_counts = texts.select("doc_id", "toxic", counts_col).select(
        "doc_id", "toxic", "row.*"
    )
    term_counts = replace_materialized(
        texts, term_counts.withColumn("size", F.size("hashes"))
    )
    num_rows, num_terms = term_counts.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_shards = math.ceil(
        max(1, num_rows / config.shard_examples, num_terms / config.shard_terms)
    )
    # Sampling selected the lowest xxhash64 values, so use a different hash to shard evenly.
    grouped = group_round_robin(
        term_counts.withColumn("shard", F.pmod(F.hash("doc_id"), num_shards)), "shard"
    )
    schema = ", ".join(f"{name} binary" for name in _SHARD_DTYPES)
    return replace_materialized(term_counts, grouped.applyInArrow(_pack_shard, schema))


def _document_frequencies(shards: DataFrame) -> tuple[np.ndarray, int]:
    """Return each hashed term's document frequency and the number of toxic examples."""

    def count_per_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, features, labels in _unpack_shards(batches):
            counts = np.append(
                np.bincount(features.columns), [len(labels), np.count_nonzero(labels)]
            )
            yield pa.record_batch(
                {
                    "term": np.append(terms, [_BIAS_INDEX, _BIAS_INDEX + 1]),
                    "count": counts,
                }
            )

    by_term = shards.mapInArrow(count_per_shard, "term long, count long").groupBy(
        "term"
    )
    table = by_term.agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        table["term"].to_numpy(), table["count"].to_numpy(), _BIAS_INDEX + 2
    )
    return counts[:-1], int(counts[-1])


def _train_and_average(
    model: ToxicityModel,
    shards: DataFrame,
    doc_freqs: np.ndarray,
    config: TrainingConfig,
    round_index: int,
) -> ToxicityModel:
    """Train each shard starting from ``model`` and average the parameters (McDonald et al., 2010).

    A shard's parameters for a term are weighted by the term's document frequency in that shard, so
    rare terms are not diluted by shards that lack them. At most one row per hash is collected.
    """
    broadcast_model = shards.sparkSession.sparkContext.broadcast(model)
    param_cols = [f"parameter{i}" for i in range(1 + config.rank)]

    def train_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, features, labels in _unpack_shards(batches):
            fitted = train_round(
                broadcast_model.value.over(terms),
                terms,
                features,
                labels,
                config,
                round_index,
            )
            nonzero_cols = np.flatnonzero(fitted.parameters.any(axis=0))
            weighted = (
                fitted.parameters[:, nonzero_cols]
                * np.bincount(features.columns)[nonzero_cols]
            )
            weighted = np.column_stack(
                [weighted, np.eye(len(param_cols), 1) * fitted.bias * len(labels)]
            )
            yield pa.record_batch(
                [np.append(terms[nonzero_cols], _BIAS_INDEX), *weighted],
                ["term", *param_cols],
            )

    shard_params = shards.mapInArrow(
        train_shards, ", ".join(["term long", *(f"{n} double" for n in param_cols)])
    )
    sums = [F.sum(name).cast("float").alias(name) for name in param_cols]
    table = shard_params.groupBy("term").agg(*sums).toArrow().sort_by("term")
    broadcast_model.destroy()
    terms = table["term"].to_numpy()
    averaged = np.array(
        [table[name].to_numpy() / doc_freqs[terms] for name in param_cols], np.float32
    )
    return ToxicityModel(
        terms[:-1], FactorizationMachine(float(averaged[0, -1]), averaged[:, :-1])
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the full text of at most ``config.max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels, null ids and labels without a
    matching document are ignored. Documents are deduplicated by id and count as toxic if any of
    their labels is. Unless both classes are present, the model gives every text the same score,
    which is 0.1 if either input is empty.

    There is no minimum term frequency. The examples stay on the executors, and the data collected
    to the driver is bounded regardless of their number or length.
    """
    with temporary_steps(docs.sparkSession), eager_shuffle_cleanup(docs.sparkSession):
        shards = _store_shards(
            _sample_examples(docs, labels, config.max_examples), config
        )
        doc_freqs, num_toxic = _document_frequencies(shards)
        prior = (num_toxic + 0.1) / (doc_freqs[_BIAS_INDEX] + 1)
        bias_only = FactorizationMachine(
            math.log(prior / (1 - prior)), np.zeros((1 + config.rank, 0), np.float32)
        )
        model = ToxicityModel(np.zeros(0, np.int64), bias_only)
        for round_index in range(
            config.rounds if 0 < num_toxic < doc_freqs[_BIAS_INDEX] else 0
        ):
            model = _train_and_average(model, shards, doc_freqs, config, round_index)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each document, without a shuffle.

    The score depends only on the text. Null or empty texts have no terms and get the model's base
    score. Long texts are processed in full, in windows of bounded size. Every row is scored
    regardless of its id, including duplicates, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: [broadcast_model.value.score(texts)], "value double"
    )
    return unpack(
        pack(docs, score=score_udf(sanitized_text())), toxicity=F.col("score.value")
    )

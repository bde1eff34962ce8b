"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import run_offsets, split_text_batches
from leadloom.llm.frames import pack, make_text_udf, unpack, sanitized_text
from leadloom.llm.words import count_values, letter_windows

UNDETERMINED = "und"

# Sentinel bucket that holds each language's document count.
_DOC_COUNT_BUCKET = -1
_LANGUAGES_PER_TASK = 32
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Text is case-folded, and the separators between two words collapse to a single space.
    """

    longest: int = 3
    bits: int = 17

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each window's n-grams, encoded as ``(text_index << bits) | bucket`` keys."""
        dtype = np.uint32 if len(texts) << self.bits <= 1 << 32 else np.int64
        letters = np.zeros(0, np.uint32)
        rows = np.zeros(0, dtype)
        for window in letter_windows(texts, context=1):
            mask = np.ones(len(window.letters), bool)
            mask[1:] = (
                window.letters[1:] | window.letters[:-1] | np.diff(window.rows)
            ) != 0
            mask[: window.own.start] = mask[window.own.stop :] = False
            # An n-gram is counted in the window where it ends, so prepend the previous one's tail.
            overlap = min(len(letters), self.longest - 1)
            letters = np.append(
                letters[len(letters) - overlap :], window.letters[mask] + 1
            )
            new_rows = window.rows[mask].astype(dtype, copy=False) << self.bits
            rows = np.append(rows[len(rows) - overlap :], new_rows)
            hashes = np.zeros(len(letters), np.uint32)
            keys = [rows[:0]]
            for offset in range(min(self.longest, len(letters))):
                count = len(letters) - offset
                hashes = (hashes[:count] + letters[offset:]) * _HASH_MULTIPLIER
                hashes ^= hashes >> 15
                buckets = (hashes * _HASH_MULTIPLIER) >> (32 - self.bits)
                is_new = rows[:count] == rows[offset:]
                is_new[: max(0, overlap - offset)] = False
                keys.append((rows[:count] | buckets)[is_new])
            yield np.concatenate(keys)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse count matrix as per-text start offsets, buckets and counts.

        Every text has at least one entry, since even an empty text contributes a space.
        """
        keys, counts = count_values(self.of(texts))
        return run_offsets(keys >> self.bits)[:-1], keys % (1 << self.bits), counts


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: log priors and a log-probability matrix with one row per language."""

    features: CharNgramHasher
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        starts, buckets, counts = self.features.count(texts)
        sums = [
            np.add.reduceat(row[buckets] * counts, starts)
            for row in self.log_probabilities
        ]
        log_joint = np.stack(sums, axis=1) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        labels = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        return np.where(has_letter, labels, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def _count_ngrams(labelled_df: DataFrame, features: CharNgramHasher) -> DataFrame:
    """Count n-grams by ``lang`` and ``bucket``, pre-aggregating in each task before the shuffle."""
    num_buckets = 1 << features.bits

    def flush_counts(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            language, counts = counts_by_lang.popitem()
            used = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(used)),
                used + _DOC_COUNT_BUCKET,
                counts[used],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                if (
                    language not in counts_by_lang
                    and len(counts_by_lang) == _LANGUAGES_PER_TASK
                ):
                    yield from flush_counts(counts_by_lang)
                counts = counts_by_lang.setdefault(
                    language, np.zeros(1 + num_buckets, np.int64)
                )
                for chunk in split_text_batches(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    counts[0] += chunk.num_rows
                    for keys in features.of(chunk["text"]):
                        counts[1:] += np.bincount(
                            keys & (num_buckets - 1), minlength=num_buckets
                        )
        yield from flush_counts(counts_by_lang)

    partial_df = labelled_df.mapInArrow(
        count_partition, "lang string, bucket long, count long"
    )
    return partial_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))


def fit_language_model(
    docs: DataFrame,
    features: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.5,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, without sampling.

    The model has ``2 ** features.bits`` weights per language, regardless of corpus size. More than
    ``max_languages`` distinct labels raise ``ValueError``, which bounds the data collected and
    broadcast. Null text is treated as empty, duplicate rows are all counted, and empty input
    produces a model with no languages.
    """
    labelled_df = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
    )
    language_rows = (
        labelled_df.select("lang").distinct().orderBy("lang").take(max_languages + 1)
    )
    languages = [row.lang for row in language_rows]
    if len(languages) > max_languages:
        raise ValueError(
            f"The column lang holds more than {max_languages} different values"
        )

    totals = _count_ngrams(labelled_df, features).toArrow()
    matrix = np.zeros((len(languages), 1 + (1 << features.bits)))
    rows = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    matrix[rows, totals["bucket"].to_numpy() - _DOC_COUNT_BUCKET] = totals[
        "count"
    ].to_numpy()
    doc_counts = matrix[:, 0]
    ngram_counts = matrix[:, 1:]
    # Buckets never seen in training carry no signal, so smoothing gives them no probability mass.
    is_seen = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(ngram_counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(features, languages, log_priors, log_probabilities)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's predicted language ``lang_pred`` and its probability ``lang_score``.

    Uses only the text column and requires no shuffle. Texts that are null or have no letters get
    ``und`` and 0, as do all texts if the model has no languages. Ties go to the language that sorts
    first. Long texts are processed in full, in windows of bounded size. All rows are preserved,
    including duplicates and regardless of id. Empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    predict = make_text_udf(
        lambda texts: model_bc.value.predict(texts), "name string, score double"
    )
    predicted_df = pack(docs, guess=predict(sanitized_text()))
    return unpack(
        predicted_df, lang_pred=F.col("guess.name"), lang_score=F.col("guess.score")
    )

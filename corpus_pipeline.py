"""Corpus pipeline that converts raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. ``DATA_DIR`` contains the
``documents`` and ``labels`` tables, and TOKENIZER_DIR points to the vocabulary files.

Every stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns, regardless of column names.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.frames import pack, unpack
from leadloom.llm.jaccard_join import drop_near_duplicates
from leadloom.llm.packing import pack_documents
from leadloom.llm.queries import TOXICITY_THRESHOLD, read_corpus_table
from leadloom.llm.secret_ledger import redact_secrets, secret_spans
from leadloom.llm.substring_dedup import remove_repeated_passages
from leadloom.llm.tokenizing import tokenizer_path
from leadloom.llm.toxicity import fit_toxicity_model, with_toxicity
from leadloom.session import build_session
from leadloom.sources.outputs import publish
from leadloom.workspace import new_temp_path, temporary_steps

LEDGER_CONFIG_KEY = "spark.leadloom.secretLedger"


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all input columns in a struct to avoid collisions."""
    return pack(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def _unpack_with_edited_text(packed_df: DataFrame) -> DataFrame:
    """Restore the input columns with the edited text, updating ``n_chars`` for changed rows."""
    field_types = {
        field.name: field.dataType for field in packed_df.schema["row"].dataType
    }
    updates = {"text": F.col("text")}
    if "n_chars" in field_types:
        length = F.length("text").cast(field_types["n_chars"])
        is_edited = F.expr("text <> row.text")
        updates["n_chars"] = F.when(is_edited, length).otherwise(F.col("row.n_chars"))
    return unpack(packed_df, **updates)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null or empty text gets the model's base score. If there are no labels, all documents are kept.
    Long texts are not truncated, and duplicate rows get the same result. Empty input gives no rows.
    """
    train_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored_df = with_toxicity(
        _pack_input_columns(docs), fit_toxicity_model(train_df, labels_df)
    )
    return unpack(scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster.

    Near duplicates share 80% of their five-word shingles. Rows with a null id or no words are kept.
    Long texts are not truncated, and duplicate rows are kept once. Empty input gives no rows.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and drop documents that lose all their words.

    A secret that overlaps a removed passage is removed entirely, as the next stage could not detect
    the remainder. Documents without duplicate passages, including null and empty ones, are
    unchanged. Long texts are not truncated, and duplicate rows count as duplicate passages. Empty
    input gives no rows.
    """
    deduped_df = remove_repeated_passages(
        _pack_input_columns(docs), window=35, inseparable=secret_spans
    )
    return _unpack_with_edited_text(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords and keys. All rows are kept, and texts without secrets are unchanged.

    Runs that share a ledger directory (``LEDGER_CONFIG_KEY``) scan only previously unseen texts.
    Long texts are not truncated, and duplicate texts are scanned once. Empty input gives no rows.
    """
    ledger_path = spark.conf.get(LEDGER_CONFIG_KEY, None) or new_temp_path(
        spark, "secret-ledger"
    )
    return _unpack_with_edited_text(
        redact_secrets(_pack_input_columns(docs), ledger_path)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per piece.

    Null or empty text yields only the EOS token, and long texts span multiple sequences.
    Duplicate rows are packed separately. Empty input gives no rows.
    """
    pieces_df = pack_documents(
        docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, capacity=2048
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_steps(spark) as materialize_result:
        for _, stage in cleaning_stages:
            with temporary_steps(spark) as materialize_docs:
                docs = materialize_docs(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    publish(run(build_session(), sys.argv[1]), f"{sys.argv[2]}/pieces")

"""Queries that run each corpus operator on a data directory and return a small, comparable report.

The directory holds ``documents``, ``embeddings`` and ``labels``, each as ``<name>.parquet``. Where
an operator returns text or token ids, the report contains their digests.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.byte_bpe import encode_documents, read_ranks, serialise_model
from leadloom.llm.embedding_dedup import link_near_duplicates
from leadloom.llm.frames import add_library_to_workers
from leadloom.llm.jaccard_join import similarity_groups
from leadloom.llm.language_id import fit_language_model, with_language
from leadloom.llm.merkle import Manifest
from leadloom.llm.packing import pack_documents
from leadloom.llm.piece_bpe import with_piece_ids
from leadloom.llm.secret_ledger import DEFAULT_RULES, scan_secrets
from leadloom.llm.substring_dedup import remove_repeated_passages
from leadloom.llm.token_files import read_token_files, write_token_files
from leadloom.llm.tokenizing import tokenizer_path
from leadloom.llm.toxicity import fit_toxicity_model, with_toxicity
from leadloom.llm.vantage_trees import VantageIndex
from leadloom.llm.vector_codes import fit_codebooks, with_codes
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize, resolve_output_dir

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``, with all the columns in its files."""
    add_library_to_workers(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in ``fold``, using an id hash that other tools can reproduce."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, cosine: float = 0.93
) -> DataFrame:
    """Report each vector's same-label near-duplicate count, component and whether it is kept."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    linked = link_near_duplicates(vectors, cosine, within=["label"])
    return linked.select("vec_id", "n_links", "component_id", "kept")


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report secret findings per document. Reruns with the same ``output_dir`` are incremental."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, f"{resolve_output_dir(spark, output_dir)}/secret_ledger"
    )

    def count_findings(kind: str) -> Column:
        matching = F.filter("findings", lambda finding: finding.kind == kind)
        return F.size(matching).cast("long").alias(f"n_{kind}")

    spans = F.transform(
        "findings", lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return scanned.withColumn("spans", F.array_join(spans, ",")).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in DEFAULT_RULES],
        F.sha2("spans", 256).alias("base_sha256"),
        "spans",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in packed 2,048-token training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Deduplicate passages and report each document's word counts and remaining-text digest."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    irregular_whitespace = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalised = F.regexp_replace(
        F.coalesce("text", F.lit("")), irregular_whitespace, " "
    )
    digest = F.sha2(F.trim(normalised), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, 4)
    return with_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    return with_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    factor: float = 2.0,
    query_step: int = 50,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    return VantageIndex.build(vectors).search(queries, k, factor)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word-trigram Jaccard similarity of at least 0.9."""
    return similarity_groups(read_corpus_table(spark, data_dir, "documents"), 3, 0.9)


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write binary token files to ``tokens``, then read them back and summarise each document."""
    location = f"{resolve_output_dir(spark, output_dir)}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, location, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    stored = read_token_files(spark, location)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    ranks = read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, serialise_model(ranks), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's 8-byte code and error, its label's total error and a codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join key null-safe.
    columns = "vec_id", "lower(hex(code)) AS code", "error", "struct(label) AS label"
    encoded = materialize(with_codes(vectors, codebooks).selectExpr(*columns))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    report = lookup_join(encoded, label_errors, ["label"]).drop("label")
    return report.withColumn("codebooks_sha256", F.lit(digest))


def proof_digests(proofs: DataFrame) -> DataFrame:
    """Replace each Merkle proof in the result of :meth:`Manifest.verify` with its digest."""
    digest = F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def manifest_proofs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    manifest_dir: str | None = None,
) -> DataFrame:
    """Verify each document against a manifest and report the result with its proof digest.

    ``manifest_dir`` points to an earlier run's manifest. If omitted, a new ``manifest`` is written.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    if manifest_dir:
        manifest = Manifest.load(spark, manifest_dir)
    else:
        manifest = Manifest.build(
            docs, f"{resolve_output_dir(spark, output_dir)}/manifest"
        )
    return proof_digests(manifest.verify(docs))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model_file = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    ids_text = F.replace(F.btrim(F.to_json("ids"), F.lit("[]")), F.lit(","), F.lit(" "))
    return with_piece_ids(docs, model_file, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Incremental secret scanning that skips content already scanned with the same rule.

Every version of a file or document is content-addressed by the SHA-256 of its text, its *blob*. A
ledger records which rule versions have scanned which blobs, and what they found. A scan only
covers the pairs missing from the ledger, so new history scans only new content and a changed rule
reruns only that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.frames import pack_and_join, make_text_udf, unpack, sanitized_text
from leadloom.operators.skew import lookup_join
from leadloom.sources.outputs import VersionedOutput, append
from leadloom.workspace import materialize, temporary_steps

LEDGER_SCHEMA = "blob binary, rules array<string>, hits array<struct<rule:string,start:long,end:long>>"
_HITS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost non-overlapping matches of ``pattern``.

    A match whose ``group`` is shorter than ``min_length`` is dropped. The pattern must be valid
    in both RE2, which prefilters the texts, and Python, which extracts the spans.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes whenever the rule does."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end, in code points, of each secret in the text."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span() for m in matches if len(m[self.group] or "") >= self.min_length
        ]


# Password and token assignments, cloud access keys, and long hexadecimal keys.
DEFAULT_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)


def secret_spans(
    texts: pa.Array, rules: Sequence[Rule] = DEFAULT_RULES
) -> list[list[tuple[int, int]]]:
    """Find the secret spans in each text, locally within a task and without a ledger."""
    spans = [[] for _ in range(len(texts))]
    for rule in rules:
        for idx in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            spans[idx] += rule.spans(texts[idx].as_py())
    return spans


def _blob_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Read all ledger entries. Each has a ``blob``, the ``rules`` run on it, and their ``hits``."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        *VersionedOutput(spark, location).folders()
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the ``text`` of each ``blob`` with its pending ``rules`` and return ledger entries."""

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [[] for _ in range(batch.num_rows)]
            parent_rows = pc.list_parent_indices(batch["rules"])
            for rule in rules:
                version = rule.version
                rows = parent_rows.filter(
                    pc.equal(batch["rules"].flatten(), version)
                ).to_numpy()
                texts = (
                    batch["text"]
                    if len(rows) == len(hits)
                    else batch["text"].take(rows)
                )
                for row, spans in zip(rows, secret_spans(texts, [rule])):
                    hits[row] += [(version, start, end) for start, end in spans]
            columns = [batch["blob"], batch["rules"], pa.array(hits, _HITS_TYPE)]
            yield pa.record_batch(columns, ["blob", "rules", "hits"])

    return blobs.select("blob", "rules", "text").mapInArrow(scan_batches, LEDGER_SCHEMA)


def _update_ledger(
    versions: DataFrame, location: str, rules: Sequence[Rule], path: Sequence[str]
) -> DataFrame:
    """Append missing scans to the ledger; return each row's ``path`` (as ``row``) and ``blob``."""
    spark = versions.sparkSession
    hashed = versions.select(
        F.struct(*path).alias("row"),
        _blob_digest().alias("blob"),
        sanitized_text().alias("text"),
    )
    blob_refs = materialize(hashed.drop("text"))
    rule_versions = F.array(*[F.lit(rule.version) for rule in rules]).cast(
        "array<string>"
    )
    applied_rules = F.flatten(F.collect_set("rules")).alias("seen")
    with temporary_steps(spark):
        # Read each blob from only one of its paths, so duplicates are never shuffled to one task.
        pending = materialize(
            blob_refs.groupBy("blob")
            .agg(F.min(F.xxhash64("row")).alias("holder"))
            .join(
                read_ledger(spark, location).groupBy("blob").agg(applied_rules),
                "blob",
                "left",
            )
            .withColumn(
                "rules", F.array_except(rule_versions, F.coalesce("seen", F.array()))
            )
            .filter("size(rules) > 0")
            .drop("seen")
        )
        if not pending.isEmpty():
            blob_texts = hashed.select(
                "blob", F.xxhash64("row").alias("holder"), "text"
            )
            unscanned = lookup_join(blob_texts, pending, ["blob", "holder"], "inner")
            append(_scan_blobs(unscanned, rules).distinct(), location)
    return blob_refs


def _findings_by_blob(
    spark: SparkSession, location: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs scanned by all of ``rules``, with their sorted ``findings``."""
    versions = F.array(*[F.lit(rule.version) for rule in rules]).cast("array<string>")
    kinds = F.array(*[F.lit(rule.kind) for rule in rules]).cast("array<string>")

    def to_sort_key(hit: Column) -> Column:
        rule_position = F.array_position(versions, hit.rule).cast("int").alias("turn")
        return F.struct(hit.start.alias("start"), rule_position, hit.end.alias("end"))

    def to_finding(hit: Column) -> Column:
        kind = F.element_at(kinds, hit.turn).alias("kind")
        return F.struct(kind, hit.start.alias("start"), hit.end.alias("end"))

    requested_hits = F.filter(
        F.transform("hits", to_sort_key), lambda hit: hit.turn > 0
    )
    # Deduplicate, since concurrent scans may have recorded the same hit.
    distinct_hits = F.expr("filter(hits, (hit, n) -> NOT hit <=> get(hits, n - 1))")
    return (
        read_ledger(spark, location)
        .groupBy("blob")
        .agg(
            *[F.flatten(F.collect_list(name)).alias(name) for name in ("rules", "hits")]
        )
        .filter(F.size(F.array_except(versions, "rules")) == 0)
        .withColumn("hits", F.sort_array(requested_hits))
        .select("blob", F.transform(distinct_hits, to_finding).alias("findings"))
    )


def _require_findings(rules: Sequence[Rule]) -> Column:
    """Return the joined ``findings``. An unscanned blob raises instead of passing as clean."""
    error_message = F.concat(
        F.lit("The ledger has no scan of blob "), F.lower(F.hex("blob"))
    )
    return F.coalesce("findings", F.raise_error(error_message) if rules else F.array())


def scan_secrets(
    versions: DataFrame,
    ledger: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ``ledger`` with the input rows and return the findings for every row.

    ``path`` names the columns that identify the source of a ``text``, such as repository, file and
    commit. Returns those columns, the ``blob`` and its ``findings``: structs of ``kind``,
    ``start`` and ``end`` in code points, sorted by start and then by rule order.

    Null text is treated as the empty blob, with no findings. Rows with null or duplicate paths are
    all returned, and long texts are scanned in full. Empty input returns no rows and leaves the
    ledger unchanged. Entries are committed only when a scan completes, so an interrupted scan is
    safe to retry and concurrent scans can share a ledger.
    """
    rules = list(dict.fromkeys(rules))
    blob_refs = _update_ledger(versions, ledger, rules, path)
    joined = lookup_join(
        blob_refs, _findings_by_blob(versions.sparkSession, ledger, rules), ["blob"]
    )
    return unpack(joined, blob=F.col("blob"), findings=_require_findings(rules))


def redact_secrets(
    docs: DataFrame,
    ledger: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, and count the findings in ``n_secrets``.

    Secrets are detected as in :func:`scan_secrets`; overlapping findings share a single mask.
    All rows are kept, and text without findings, including null, is unchanged.
    """

    def redact_text(text: str, findings: list[dict]) -> str:
        parts, cursor = [], 0
        for finding in findings:
            if finding["start"] >= cursor:
                parts += [text[cursor : finding["start"]], mask]
            cursor = max(cursor, finding["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, findings: pa.Array) -> list[list]:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return [[redact_text(text, spans) if spans else None for text, spans in pairs]]

    spark = docs.sparkSession
    rules = list(dict.fromkeys(rules))
    with temporary_steps(spark):
        _update_ledger(docs, ledger, rules, ["doc_id"])
    joined = pack_and_join(
        docs, _findings_by_blob(spark, ledger, rules), blob=_blob_digest()
    )
    joined = joined.withColumn("findings", _require_findings(rules))
    flagged = F.when(F.size("findings") > 0, sanitized_text("row.text")).otherwise("")
    joined = joined.withColumn(
        "new", make_text_udf(redact_batch, "text string")(flagged, "findings")
    )
    return unpack(
        joined, text=F.coalesce("new.text", "row.text"), n_secrets=F.size("findings")
    )

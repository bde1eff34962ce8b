"""A Merkle manifest of a dataset, with an inclusion proof for each document.

Each document is a leaf. The leaves of a shard, such as a language, form a tree with a *subroot*,
and the subroots form a tree with the *root*. Every internal node is the SHA-256 of its children's
digests, concatenated as lowercase hex. Given a document, its proof and the root, verification
needs only a hash function:

    for slot, others in zip(slots, siblings):
        digest = sha256(others[: 64 * slot] + digest + others[64 * slot :])
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.frames import eager_shuffle_cleanup
from leadloom.operators.ordered import row_number, with_window_measures, with_row_index
from leadloom.operators.skew import lookup_join
from leadloom.session import session_settings
from leadloom.sources.outputs import VersionedOutput
from leadloom.workspace import materialize, temporary_steps

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_BYTES = 32
# Node ids are encoded as index_within_level * _LEVELS + level.
_LEVELS = 64
# Every proof path reaches the root. To avoid join skew, ancestor nodes are replicated for each
# block of this many leaves.
_BLOCK_LEAVES = 64

_LEAF_COLUMNS = ("place", "doc_id", "shard", "digest", "parent", "slot", "is_subroot")
_NODE_COLUMNS = (
    "node",
    "digest",
    "children",
    "parent",
    "slot",
    "is_subroot",
    "first_place",
    "last_place",
)

# Each recursive step emits one level's siblings as a separate row of the leaf's proof. Accumulating
# the proof in a single row would reshuffle the lower siblings at every level above them.
_PROOF_PATH_SQL = f"""
WITH RECURSIVE climb(place, doc_id, leaf, subroot, step, node, slot, folded, passed, siblings) AS (
    SELECT place, doc_id, digest, IF(is_subroot, digest, NULL), 0, parent, slot, claimed,
           CAST(NULL AS INT), CAST(NULL AS BINARY)
    FROM {{claims}}
    UNION ALL
    SELECT /*+ SHUFFLE_HASH(above) */
           place, CAST(NULL AS BIGINT), CAST(NULL AS BINARY), IF(is_subroot, digest, NULL),
           step + 1, above.parent, above.slot,
           unhex(sha2(lower(hex(
               overlay(children, folded, {_DIGEST_BYTES} * climb.slot + 1, {_DIGEST_BYTES})
           )), 256)),
           climb.slot, overlay(children, X'', {_DIGEST_BYTES} * climb.slot + 1, {_DIGEST_BYTES})
    FROM climb JOIN {{nodes}} AS above
    ON climb.node = above.node AND place DIV {_BLOCK_LEAVES} = above.block
)
SELECT *, place DIV {_BLOCK_LEAVES} AS block FROM climb
"""


def leaf_digest(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """Return the SHA-256 of the columns, each as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [F.col(name).cast("string") for name in columns]
    prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.unhex(
        F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in prefixed]), 256)
    )


def _hash_rows(df: DataFrame, columns: Sequence[str], *extra_cols: Column) -> DataFrame:
    """Materialize each row's id and digest, with a ``serial`` tiebreaker for duplicate rows."""
    key_cols = F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(columns).alias(
        "digest"
    )
    serial = F.monotonically_increasing_id().alias("serial")
    return materialize(df.select(*key_cols, *extra_cols, serial))


def _with_parent_links(nodes: DataFrame, level: int, arity: int) -> DataFrame:
    """Add the ``node`` id, ``parent`` id and ``slot`` (child position) to one level's nodes.

    ``index`` is a node's position among the ``width`` nodes of its ``tree`` at this level. The
    ``tree`` struct holds the numbering offset, ``first``, and determines its root's parent and slot.
    """
    parent_expr = f"(tree.first + index DIV {arity}) * {_LEVELS} + {level + 1}"
    return nodes.selectExpr(
        "*",
        f"(tree.first + index) * {_LEVELS} + {level} AS node",
        f"IF(width > 1, {parent_expr}, tree.parent) AS parent",
        f"int(IF(width > 1, index, tree.number) % {arity}) AS slot",
        "width = 1 AND tree.number IS NOT NULL AS is_subroot",
    )


def _build_levels(nodes: DataFrame, max_width: int, arity: int) -> list[DataFrame]:
    """Build and materialize each level above ``nodes``, for all trees at once, up to their roots."""
    levels = []
    while max_width > 1:
        max_width = -(-max_width // arity)
        keys = (
            f"(width + {arity - 1}) DIV {arity} AS width",
            f"index DIV {arity} AS index",
        )
        parents = (
            nodes.filter("width > 1")
            .selectExpr(
                "tree",
                *keys,
                "first_place",
                "last_place",
                "lower(hex(digest)) AS child",
            )
            .groupBy("tree", "width", "index")
            .agg(
                F.expr("min(first_place) AS first_place"),
                F.expr("max(last_place) AS last_place"),
                F.expr(
                    "array_join(sort_array(collect_list((first_place, child))).child, '') run"
                ),
            )
            .selectExpr(
                "* EXCEPT (run)",
                "unhex(run) AS children",
                "unhex(sha2(run, 256)) digest",
            )
        )
        nodes = materialize(_with_parent_links(parents, len(levels) + 1, arity))
        levels.append(nodes)
    return levels


def _build_tree(hashed_df: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build the Merkle tree and return its leaves and internal nodes."""
    indexed_df = with_row_index(
        hashed_df, ["shard", "doc_id", "digest", "serial"], "place"
    )
    extents = indexed_df.groupBy("shard").agg(
        F.expr("min(place) first"), F.expr("count(*) width")
    )
    shards = with_row_index(extents, ["first"], "number")
    agg_exprs = "count(*)", "coalesce(sum(width), 0)", "coalesce(max(width), 0)"
    n_shards, n_leaves, max_width = shards.selectExpr(*agg_exprs).first()

    # Node numbering in the tree over the subroots starts after the last leaf.
    parent = (
        f"IF({n_shards} > 1, ({n_leaves}L + number DIV {arity}) * {_LEVELS} + 1, NULL)"
    )
    trees = shards.selectExpr(
        "struct(shard) key", "width", f"(first, number, {parent} parent) tree"
    )
    joined_df = lookup_join(
        indexed_df.selectExpr("*", "struct(shard) key"), trees, ["key"]
    ).selectExpr(
        "* EXCEPT (key, serial)",
        "place - tree.first AS index",
        "place AS first_place",
        "place AS last_place",
        "X'' AS children",
    )
    leaves = materialize(_with_parent_links(joined_df, 0, arity))
    shard_levels = _build_levels(leaves, max_width, arity)

    subroots = [
        level.filter("is_subroot").selectExpr(
            f"({n_leaves}L first, bigint(NULL) number, bigint(NULL) parent) AS tree",
            f"{n_shards}L AS width",
            "tree.number AS index",
            *("first_place", "last_place", "digest"),
        )
        for level in [leaves, *shard_levels]
    ]
    top_levels = _build_levels(reduce(DataFrame.union, subroots), n_shards, arity)
    nodes = [
        df.select(*_NODE_COLUMNS)
        for df in [leaves.limit(0), *shard_levels, *top_levels]
    ]
    return leaves.select(*_LEAF_COLUMNS), reduce(DataFrame.union, nodes)


def _with_join_key(df: DataFrame, tiebreaker: str) -> DataFrame:
    """Add the join ``key`` that matches rows to leaves: ``doc_id`` and the row number within it."""
    numbered_df = with_window_measures(
        df, ["doc_id"], ["digest", tiebreaker], turn=row_number()
    )
    return numbered_df.selectExpr("* EXCEPT (turn)", "(doc_id, turn) AS key")


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle tree of ``leaves`` and internal ``nodes``, linked by a ``parent`` column.

    ``root`` is the digest to publish, or ``None`` for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    columns: Sequence[str]
    root: str | None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        location: str,
        columns: Sequence[str] = DOCUMENT_COLUMNS,
        shard_by: str = "lang",
        arity: int = 8,
    ) -> "Manifest":
        """Hash the ``columns`` of every row and write the tree as a new version at ``location``.

        Shards are ordered by their UTF-8 bytes, and leaves within a shard by ``doc_id`` and then
        digest, with nulls first. Each group of ``arity`` nodes, including a final partial group,
        gets a parent until one node remains. A shard's only leaf is also its subroot.

        Every row becomes a leaf, including duplicates. Null and the empty string hash differently.
        Texts of any length are hashed in full on the map side, so only digests are shuffled. Empty
        input produces a manifest with no leaves.
        """
        if arity < 2:
            raise ValueError(
                f"A node needs room for at least two children, not {arity}"
            )
        spark = docs.sparkSession
        shard = F.col(shard_by).cast("string").alias("shard")
        version = VersionedOutput(spark, location).new_version()
        with temporary_steps(spark), eager_shuffle_cleanup(spark), version as path:
            leaves, nodes = _build_tree(_hash_rows(docs, columns, shard), arity)
            leaves.write.parquet(f"{path}/leaves")
            nodes.write.parquet(f"{path}/nodes")
            root_df = leaves.unionByName(nodes, allowMissingColumns=True).filter(
                "parent IS NULL"
            )
            metadata_df = root_df.select(
                F.lit(list(columns)), F.lower(F.hex(F.max("digest")))
            )
            metadata_df.toDF("columns", "root").write.parquet(f"{path}/head")
        return cls._read(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Manifest":
        """Load the latest manifest version from ``location``."""
        return cls._read(spark, VersionedOutput(spark, location).current())

    @classmethod
    def _read(cls, spark: SparkSession, path: str) -> "Manifest":
        leaves, nodes = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes")
        )
        return cls(leaves, nodes, *spark.read.parquet(f"{path}/head").first())

    def _climb(self, claims: DataFrame) -> DataFrame:
        """Build proofs and recompute the root from each ``claimed`` digest with a recursive CTE."""
        blocks = (
            f"sequence(first_place DIV {_BLOCK_LEAVES}, last_place DIV {_BLOCK_LEAVES})"
        )
        # Nodes near the root cover many blocks, so split their ranges across tasks before exploding.
        range_size = _BLOCK_LEAVES << 16
        starts = f"sequence(first_place - first_place % {range_size}, last_place, {range_size})"
        nodes = materialize(
            self.nodes.withColumn("start", F.expr(f"explode({starts})"))
            .repartition("node", "start")
            .withColumn("first_place", F.greatest("first_place", "start"))
            .withColumn(
                "last_place", F.least("last_place", F.col("start") + (range_size - 1))
            )
            .selectExpr(
                "* EXCEPT (first_place, last_place, start)",
                f"explode({blocks}) AS block",
            )
        )
        proof = "sort_array(collect_list(IF(step > 0, (step, passed, siblings), NULL))) AS proof"
        return (
            claims.sparkSession.sql(_PROOF_PATH_SQL, claims=claims, nodes=nodes)
            .repartition("block")
            .groupBy("block", "place")
            .agg(
                *[F.max(name).alias(name) for name in ("doc_id", "leaf", "subroot")],
                F.expr("max_by(folded, step) AS folded"),
                F.expr(proof),
            )
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs`` against the manifest, returning one row per leaf or unmatched input row.

        The output has ``doc_id``; the stored ``leaf``, ``subroot`` and ``root``; the proof, as each
        level's concatenated ``siblings`` and the node's position among them in ``slots``; the
        ``folded_root`` recomputed from the input row; and ``verified``, true if the roots match.

        Rows are joined to leaves by id. Rows with duplicate or null ids are matched in digest
        order, so a change to one may fail the others too. A leaf missing from ``docs`` has no
        ``folded_root``, an unmatched row has no leaf or proof, and both fail verification.
        """
        spark = docs.sparkSession
        cte_conf = {"spark.sql.cteRecursionRowLimit": "-1"}
        with temporary_steps(spark) as persist_result, eager_shuffle_cleanup(spark):
            hashed_df = _with_join_key(_hash_rows(docs, self.columns), "serial")
            claims = materialize(
                _with_join_key(self.leaves.drop("shard"), "place")
                .join(hashed_df.selectExpr("key", "digest AS claimed"), "key", "full")
                .selectExpr("key.doc_id", "* EXCEPT (key, doc_id)")
            )
            unmatched_df = claims.filter("place IS NULL").select("doc_id")
            with session_settings(spark, cte_conf):
                proofs = self._climb(claims.filter("place IS NOT NULL")).drop(
                    "block", "place"
                )
                proofs = persist_result(
                    proofs.unionByName(unmatched_df, allowMissingColumns=True)
                )
        return proofs.withColumn("root", F.lit(self.root).cast("string")).selectExpr(
            "doc_id",
            "lower(hex(leaf)) AS leaf",
            "lower(hex(subroot)) AS subroot",
            "root",
            "transform(proof.siblings, level -> lower(hex(level))) AS siblings",
            "proof.passed AS slots",
            "lower(hex(folded)) AS folded_root",
            "coalesce(folded = unhex(root), false) AS verified",
        )

"""Near-duplicate document clustering using an exact, trie-based Jaccard join on shingle sets.

A corpus does not fit in one trie, so sets are first assigned to blocks such that any two similar
sets share a block (see :mod:`leadloom.llm.shingles`); most documents end up in no block. Each
block is split into tiles of bounded size, and each tile's sets are indexed in a trie and probed.
A tile emits only its connected components, never the individual pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.columns import null_to_zero
from leadloom.llm.arrays import (
    binary_array,
    byte_view,
    slice_by_bytes,
    smallest_linked,
    split_text_batches,
)
from leadloom.llm.frames import (
    pack_and_join,
    eager_shuffle_cleanup,
    select_id_and_text,
    unpack,
    sanitized_text,
)
from leadloom.llm.set_trie import SetTrie
from leadloom.llm.shingles import (
    COMMON_SLOTS,
    CROWDED_FLAG,
    LEVEL_MASK,
    STRETCHES_PER_MATCH,
    ShingleSets,
)
from leadloom.operators.graph import connected_components
from leadloom.operators.ordered import keep_first_per_key, top_rows
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize, temporary_steps

# Sample size for detecting common shingles. It affects performance, not the result.
_SAMPLED_SHINGLES = 2_000_000
_PIVOTS = 8
_COUNTED_BYTES = 8 << 20


@dataclass(frozen=True)
class _JaccardJoin:
    """The stages of the Jaccard join over a DataFrame of ``doc_id`` and ``text``."""

    texts: DataFrame
    width: int
    threshold: Fraction
    tile_shingles: int

    def summaries(self) -> DataFrame:
        """Compute each row's ``n_shingles`` and a ``digest`` of its shingle set."""
        width = self.width

        def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                sets = ShingleSets.of(batch["text"], width)
                shingles_per_doc = np.split(sets.values, sets.bounds[1:-1])
                digests = [
                    xxhash.xxh3_128_digest(values) for values in shingles_per_doc
                ]
                columns = [
                    batch["doc_id"],
                    np.diff(sets.bounds),
                    pa.array(digests, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest"])

        return self.texts.mapInArrow(
            summarise, "doc_id long, n_shingles long, digest binary"
        )

    def common_slots(self, total_shingles: int) -> np.ndarray:
        """Return the hash table slots of shingles that occur in more than one sampled document."""
        width = self.width

        def explode_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                shingles = ShingleSets.of(batch["text"], width).values.view(np.int64)
                yield pa.record_batch({"shingle": shingles})

        sample = self.texts.sample(
            min(1.0, _SAMPLED_SHINGLES / max(total_shingles, 1)), seed=0
        )
        shingle_counts = (
            sample.mapInArrow(explode_shingles, "shingle long")
            .groupBy("shingle")
            .count()
        )
        slots = shingle_counts.filter("count > 1").select(
            F.pmod("shingle", COMMON_SLOTS).cast("int")
        )
        return slots.toArrow().column(0).to_numpy()

    def shared_keys(
        self, canonical_docs: DataFrame, common_slots: np.ndarray
    ) -> DataFrame:
        """Return ``(key, doc_id)`` rows where any two similar ``canonical_docs`` share a key."""
        width, threshold = self.width, self.threshold
        broadcast_slots = self.texts.sparkSession.sparkContext.broadcast(common_slots)

        def generate_blocking_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            is_common = np.zeros(COMMON_SLOTS, bool)
            is_common[broadcast_slots.value] = True
            for batch in split_text_batches(batches):
                rows, keys = ShingleSets.of(batch["text"], width).meeting_keys(
                    threshold, is_common
                )
                yield pa.record_batch(
                    {"key": keys, "doc_id": batch["doc_id"].take(rows)}
                )

        # Only keys without a rare shingle can be hot. Treat them as frequent without counting them.
        is_hot_key = F.col("key").bitwiseAND(CROWDED_FLAG) != 0
        doc_frequency = F.count("*").over(
            Window.partitionBy("key", F.when(is_hot_key, F.col("doc_id")))
        )
        # Similar sets share several keys, so each set can safely drop its few most frequent ones.
        level = F.col("key").bitwiseAND(LEVEL_MASK)
        frequency_window = Window.partitionBy("doc_id", level).orderBy(
            F.desc("holders"), "key"
        )
        return (
            self.texts.mapInArrow(generate_blocking_keys, "key long, doc_id long")
            .filter("doc_id IS NOT NULL")
            .withColumn("holders", F.when(is_hot_key, 1 << 62).otherwise(doc_frequency))
            .filter("holders > 1")
            .join(canonical_docs, "doc_id", "left_semi")
            .withColumn("turn", F.row_number().over(frequency_window))
            .filter(F.col("turn") >= F.pow(2, level) / STRETCHES_PER_MATCH)
            .select("key", "doc_id")
        )

    def sets(self, doc_ids: DataFrame) -> DataFrame:
        """Compute the ``shingles`` of the given documents and their ``weight`` for tile sizing."""
        width = self.width

        def encode_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                sets = ShingleSets.of(batch["text"], width)
                shingles = binary_array(sets.values, sets.bounds)
                yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

        selected_docs = lookup_join(
            self.texts, doc_ids.hint("shuffle_hash"), ["doc_id"], "left_semi"
        )
        # The minimum weight also caps the number of sets per tile.
        weight = F.greatest(F.length("shingles") / 8, F.lit(self.tile_shingles**0.5))
        return selected_docs.mapInArrow(
            encode_shingles, "doc_id long, shingles binary"
        ).withColumn("weight", weight)

    def tiled(self, members: DataFrame) -> DataFrame:
        """Hash-partition each block's members into enough ``tiles`` for their total weight."""
        num_tiles = F.ceil(F.sum("weight") / self.tile_shingles).alias("tiles")
        with_tile_counts = lookup_join(
            members, members.groupBy("block").agg(num_tiles), ["block"], "inner"
        )
        return with_tile_counts.withColumn(
            "tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
        )

    def thinned(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Prune members of multi-tile blocks that cannot match any other member, then re-tile.

        ``private`` shingles occur in only one set, so they add to a pair's union but never its
        intersection. The resulting upper bound on similarity prunes entire blocks of pages that
        share a template but have too much unique text.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        multi_tile = members.filter("tiles > 1").select("block", "doc_id", "weight")
        shingle_counts = _count_private_shingles(
            sets.join(multi_tile, "doc_id", "left_semi")
        )
        multi_tile = materialize(multi_tile.join(shingle_counts, "doc_id"))
        min_private = multi_tile.groupBy("block").agg(F.min("private").alias("fewest"))
        candidates = lookup_join(multi_tile, min_private, ["block"], "inner").filter(
            f"{denominator} * shared >= {numerator} * (shared + private + fewest)"
        )
        return members.filter("tiles = 1").union(
            self.tiled(candidates).select(members.columns)
        )

    def search_tries(self, entries: DataFrame, sets: DataFrame) -> DataFrame:
        """Match ``probing`` sets against ``stored`` sets per ``block``, ``tile`` and ``wave``.

        Returns each linked document with the ``root`` of its local connected component: the
        smallest ``pivot`` id, or the smallest id if the component has no pivot.
        """
        threshold = self.threshold

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("pivot", "descending"), ("doc_id", "ascending")])
            values = [
                np.frombuffer(data, np.uint64) for data in tile["shingles"].to_pylist()
            ]
            build_rows, probe_rows = (
                np.flatnonzero(tile[role]) for role in ("stored", "probing")
            )
            adjacency = np.zeros((len(values), len(values)), bool)
            if len(build_rows) and len(probe_rows):
                trie = SetTrie([values[row] for row in build_rows])
                for build_idx, matches in trie.search(
                    [values[row] for row in probe_rows], threshold
                ):
                    adjacency[build_rows[build_idx], probe_rows[matches]] = True
            roots = smallest_linked(len(values), *np.nonzero(adjacency))
            root_ids = tile["doc_id"].take(roots)
            components = tile.select(["block", "doc_id"]).append_column(
                "root", root_ids
            )
            return components.filter(np.bincount(roots)[roots] > 1)

        with_shingles = lookup_join(
            entries, sets.select("doc_id", "shingles"), ["doc_id"], "inner"
        )
        tiles = with_shingles.groupBy("block", "tile", "wave")
        return materialize(
            tiles.applyInArrow(search_tile, "block long, doc_id long, root long")
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges with the same connected components as all similar pairs within blocks.

        Each tile is first joined with itself and a few pivots from its block. In a large cluster of
        near-duplicates, this connects almost every document to one pivot. Only the remaining
        documents then probe the block's other tiles, so the cost is linear in the cluster size. One
        pivot is the set with the fewest private shingles, as it is closest to the shared template.
        """
        sets = materialize(self.sets(members.select("doc_id")))
        weights = sets.selectExpr("doc_id", "weight", "0L AS private")
        members = materialize(self.tiled(members.join(weights, "doc_id")))
        if not members.filter("tiles > 1").isEmpty():
            members = materialize(self.thinned(members, sets))
        multi_tile = members.filter("tiles > 1")
        explode_tiles = "explode(sequence(0L, tiles - 1)) AS tile"

        pivots = top_rows(
            multi_tile, ["block"], [F.hash("doc_id"), "doc_id"], _PIVOTS
        ).union(top_rows(multi_tile, ["block"], ["private", "doc_id"], 1))
        intra_tile = members.selectExpr(
            "block", "doc_id", "tile", "false AS pivot"
        ).union(pivots.selectExpr("block", "doc_id", explode_tiles, "true"))
        components = self.search_tries(
            intra_tile.selectExpr(
                "*", "0L AS wave", "true AS stored", "true AS probing"
            ),
            sets,
        )
        if not multi_tile.isEmpty():
            component_sizes = components.groupBy("block", "root").count()
            largest_component = component_sizes.groupBy("block").agg(
                F.expr("max(struct(count, root)).root AS root")
            )
            resolved = lookup_join(
                components, largest_component, ["block", "root"], "left_semi"
            )
            unresolved = multi_tile.join(resolved, ["block", "doc_id"], "left_anti")
            probe_batches = materialize(
                self.tiled(
                    unresolved.selectExpr(
                        "block", "doc_id", "weight", "tiles AS targets"
                    )
                ).selectExpr(
                    "block",
                    "doc_id",
                    "tile AS wave",
                    "tiles AS waves",
                    "targets AS tiles",
                )
            )
            probe_side = probe_batches.selectExpr(
                "block", "doc_id", explode_tiles, "wave", "false AS stored"
            )
            build_side = lookup_join(
                multi_tile,
                probe_batches.select("block", "waves").distinct(),
                ["block"],
                "inner",
            )
            cross_tile = probe_side.union(
                build_side.selectExpr(
                    "block",
                    "doc_id",
                    "tile",
                    "explode(sequence(0L, waves - 1))",
                    "true",
                )
            )
            cross_tile = cross_tile.selectExpr(
                "*", "NOT stored AS probing", "false AS pivot"
            )
            components = components.union(self.search_tries(cross_tile, sets))
        return components.selectExpr("doc_id AS src", "root AS dst")


def _count_private_shingles(sets: DataFrame) -> DataFrame:
    """Count each document's shingles that are ``shared`` with other sets or ``private`` to it.

    An id with several sets gets the most optimistic counts: maximum shared and minimum private.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["shingles"], _COUNTED_BYTES):
                data, offsets = byte_view(batch["shingles"][rows])
                values, first_indices, counts = np.unique(
                    data.view(np.int64), return_index=True, return_counts=True
                )
                set_hashes = batch["name"][rows].take(
                    offsets.searchsorted(8 * first_indices, "right") - 1
                )
                yield pa.record_batch(
                    [values, counts, set_hashes], ["shingle", "holders", "name"]
                )

    hashed_sets = sets.withColumn("name", F.xxhash64("shingles"))
    private_counts = (
        hashed_sets.mapInArrow(count_shingles, "shingle long, holders long, name long")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("name").alias("name"))
        .filter("holders = 1")
        .groupBy("name")
        .count()
    )
    set_sizes = hashed_sets.selectExpr(
        "doc_id", "name", "length(shingles) DIV 8 AS size"
    )
    num_private = null_to_zero("count")
    aggregations = [
        F.max(F.col("size") - num_private).alias("shared"),
        F.min(num_private).alias("private"),
    ]
    return (
        set_sizes.join(private_counts, "name", "left")
        .groupBy("doc_id")
        .agg(*aggregations)
    )


def _assign_blocks(keys: DataFrame) -> DataFrame:
    """Return ``(block, doc_id)`` rows where all documents with the same key share a block.

    Near-duplicates share dozens of keys. Using the smallest document id within two hops of a key as
    its block id puts them in one block instead of dozens, without chaining across the corpus.
    """
    id_ranges = keys.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = lookup_join(keys, id_ranges.filter("first < last"), ["key"], "inner")
    doc_blocks = shared_keys.withColumn(
        "block", F.min("first").over(Window.partitionBy("doc_id"))
    )
    key_blocks = doc_blocks.groupBy("key").agg(F.min("block").alias("block"))
    return (
        lookup_join(keys, key_blocks, ["key"], "inner")
        .select("block", "doc_id")
        .distinct()
    )


def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    A document's shingle set holds its distinct ``width``-word n-grams, with A-Z lowercased; a
    shorter document yields one shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``, compared using integer arithmetic. There are no false negatives. A task
    holds at most about twice ``tile_shingles`` shingles. Identical sets are deduplicated first.

    Text that is null or has no words yields an empty set and no links. A row with a null id also
    has no links, and its component is null. Rows with the same id each produce an output row and
    share their links. Long texts are not truncated, and empty input produces empty output.
    """
    if width < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and a threshold between 0.01 and 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    join = _JaccardJoin(select_id_and_text(docs), width, exact_threshold, tile_shingles)
    with temporary_steps(docs.sparkSession) as keep, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        summaries = materialize(join.summaries())
        canonical_docs = materialize(
            summaries.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        common_slots = join.common_slots(
            summaries.agg(F.sum("n_shingles")).first()[0] or 0
        )
        keys = materialize(join.shared_keys(canonical_docs, common_slots))
        links = join.links(materialize(_assign_blocks(keys)))
        exact_matches = lookup_join(
            summaries, canonical_docs.toDF("digest", "original"), ["digest"], "inner"
        )
        components = connected_components(
            links.union(exact_matches.select("doc_id", "original"))
        )
        annotated = lookup_join(
            summaries, components.toDF("doc_id", "component"), ["doc_id"]
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return keep(annotated.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`similarity_groups` component, unchanged.

    Rows with the same id and text are deduplicated to one. Rows with a null id or no words are
    all kept.
    """
    dedup_flags = materialize(
        similarity_groups(docs, width, threshold)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(component_id < doc_id) AS later"),
            F.count("*").alias("uses"),
        )
        .filter("later OR uses > 1")
        .drop("uses")
    )
    flagged = pack_and_join(docs, dedup_flags, doc_id=F.col("doc_id").cast("long"))
    if dedup_flags.filter("NOT later").isEmpty():
        return unpack(flagged.filter("later IS NULL"))
    # Only retained rows with a duplicate id are shuffled by their text.
    flagged = flagged.withColumn("text", sanitized_text("row.text"))
    has_duplicate_id = ~F.col("later")
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    deduplicated = keep_first_per_key(
        flagged.filter(has_duplicate_id & has_words),
        ["doc_id", "text"],
        [F.to_json("row")],
    )
    return unpack(
        flagged.filter(F.isnull("later") | (has_duplicate_id & ~has_words)).union(
            deduplicated
        )
    )

"""Near-duplicate embedding detection using learned binary codes and cosine similarity.

As in multi-index hashing (Norouzi et al., 2012), each code is split into substrings, one key per
hash table. Vectors that share a bucket and whose codes are close in Hamming distance form
candidate pairs, which are then verified against the original vectors.

The tables store only a 32-byte prefix of each code, regardless of dimension. A full vector is
shuffled only to buckets where it has a candidate, and most vectors have none. When a large cluster
skews its buckets, its internal pairs are resolved in bulk (see :mod:`leadloom.llm.tight_groups`).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import null_to_zero
from leadloom.llm.arrays import binary_array, byte_view, list_array, smallest_linked
from leadloom.llm.frames import eager_shuffle_cleanup, pack, unpack
from leadloom.llm.quantisation import HEAD_BITS, Quantiser, fit_quantiser
from leadloom.llm.tight_groups import find_tight_groups, intra_group_links
from leadloom.llm.vectors import is_valid_vector, unit_matrix
from leadloom.operators.graph import connected_components
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize, replace_materialized, temporary_steps

_BUCKET_KEYS = ["scope", "table", "substring"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_SHORTEST_SUBSTRING = 6


def _find_candidate_pairs(
    tile: pa.Table, quantiser: Quantiser
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs with similar codes, across two parts of a bucket or within one.

    A pair is skipped if its codes also collide in an earlier table. With full codes, each pair is
    therefore found exactly once; with code prefixes, it may be found again in later tables.
    Pairs within a tight group are counted separately.
    """
    table_id, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    parts = tile["part"].to_numpy()
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)
    codes = byte_view(tile["code"].combine_chunks())[0].reshape(len(tile), -1)
    groups = pc.coalesce(tile["group"], tile["member"]).to_numpy()

    is_candidate = quantiser.are_near(codes[left], codes[right]) & (
        groups[left, None] != groups[right]
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    left_idx = left[left_idx]
    right_idx = right[right_idx]
    for keys in quantiser.substrings(codes).T[:table_id]:
        keys_differ = keys[left_idx] != keys[right_idx]
        left_idx = left_idx[keys_differ]
        right_idx = right_idx[keys_differ]
    return left_idx, right_idx


def _fit_and_broadcast_quantiser(
    distinct: DataFrame,
    cosine: float,
    recall: float,
    sample_rows: int,
    num_tiles: float,
) -> Broadcast:
    """Fit and broadcast a quantiser for same-dimension vectors that fill ``num_tiles`` tiles."""
    sample_keys = distinct.select("content").orderBy("content").limit(sample_rows)
    sample = distinct.join(F.broadcast(sample_keys), "content").select(
        "content.one", "embedding"
    )
    unit_vectors = unit_matrix(sample.toArrow().sort_by("one")["embedding"])
    # Substring width grows logarithmically with the row count to keep bucket sizes stable.
    width = max(_SHORTEST_SUBSTRING, math.ceil(math.log2(num_tiles)) + 1)
    quantiser = fit_quantiser(unit_vectors, cosine, recall, min(width, 31))
    return distinct.sparkSession.sparkContext.broadcast(quantiser)


def _with_codes(distinct: DataFrame, quantiser: Broadcast) -> DataFrame:
    """Add each vector's ``code``, its ``substrings`` and a surrogate key, ``member``."""

    @F.arrow_udf("code binary, substrings array<int>")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes = quantiser.value.encode(unit_matrix(embeddings))
        keys = quantiser.value.substrings(codes).astype(np.int32)
        row_offsets = np.arange(len(codes) + 1)
        columns = [
            binary_array(codes.ravel(), row_offsets * codes.shape[1]),
            list_array(keys.ravel(), row_offsets * keys.shape[1]),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "substrings"])

    coded = distinct.withColumn("coded", encode("embedding"))
    return coded.select(
        *distinct.columns, "coded.*", F.col("content.one").alias("member")
    )


def _entries(coded: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the hash table entries: one row per ``member`` and table, with its ``code`` prefix."""
    code_prefix = F.substring("code", 1, HEAD_BITS // 8).alias("code")
    keys = F.posexplode("substrings").alias("table", "substring")
    return coded.select("scope", "member", *extra_columns, code_prefix, keys)


def _tile_skewed_buckets(
    entries: DataFrame, skewed_buckets: DataFrame, tile_rows: int
) -> DataFrame:
    """Split each skewed bucket into parts and create one tile for each pair of parts.

    The last parts are reserved for the bucket's largest tight group and need no mutual comparison.
    """
    largest_group = F.max(F.when(F.isnotnull("group"), F.struct("count", "group")))
    largest_group_size = null_to_zero(largest_group["count"])
    group_counts = (
        lookup_join(entries, skewed_buckets, _BUCKET_KEYS, "left_semi")
        .groupBy(*_BUCKET_KEYS, "group")
        .count()
    )
    layouts = group_counts.groupBy(*_BUCKET_KEYS).agg(
        largest_group["group"].alias("settled"),
        F.ceil(largest_group_size / tile_rows).alias("settled_parts"),
        F.ceil((F.sum("count") - largest_group_size) / tile_rows).alias("open_parts"),
    )
    in_largest_group = F.col("group") == F.col("settled")
    unresolved_parts = F.coalesce("open_parts", F.lit(1))
    part = F.when(
        in_largest_group, unresolved_parts + F.pmod("member", F.col("settled_parts"))
    )
    fanout = unresolved_parts + F.when(in_largest_group, 0).otherwise(
        null_to_zero("settled_parts")
    )
    return (
        lookup_join(entries, materialize(layouts), _BUCKET_KEYS)
        .filter(fanout > 0)
        .withColumn("part", part.otherwise(F.pmod("member", unresolved_parts)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), fanout - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select(*entries.columns, "part", "low", "high")
    )


def _retrieve(tiled: DataFrame, quantiser: Broadcast) -> DataFrame:
    """Keep the entries whose ``member`` has at least one candidate in the same tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.drop_columns("code").take(
            np.union1d(*_find_candidate_pairs(tile, quantiser.value))
        )

    return tiled.groupBy(*_TILE_KEYS).applyInArrow(
        filter_candidates, tiled.drop("code").schema.toNullable()
    )


def _rerank(
    shortlisted: DataFrame, coded: DataFrame, quantiser: Broadcast, cosine: float
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    For each tile, returns every linked ``vec_id`` with its ``links`` count and component ``root``.
    """

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        unit_vectors = unit_matrix(tile["embedding"])
        copies = tile["copies"].to_numpy()
        left_idx, right_idx = _find_candidate_pairs(tile, quantiser.value)
        is_link = (unit_vectors @ unit_vectors.T)[left_idx, right_idx] >= cosine
        left_idx = left_idx[is_link]
        right_idx = right_idx[is_link]
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, left_idx, copies[right_idx])
        np.add.at(link_counts, right_idx, copies[left_idx])
        roots = tile["vec_id"].take(smallest_linked(len(tile), left_idx, right_idx))
        return pa.table(
            {"vec_id": tile["vec_id"], "links": link_counts, "root": roots}
        ).filter(link_counts > 0)

    full_vectors = coded.select("member", "vec_id", "copies", "code", "embedding")
    tiles = lookup_join(shortlisted, full_vectors, ["member"], "inner").groupBy(
        *_TILE_KEYS
    )
    return tiles.applyInArrow(verify_candidates, "vec_id long, links long, root long")


def _find_links(
    coded: DataFrame, quantiser: Broadcast, cosine: float, tile_rows: int
) -> DataFrame:
    """Find links between distinct vectors, counting each once, in the schema of :func:`_rerank`."""
    bucket_sizes = (
        _entries(coded).groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("size"))
    )
    skewed_buckets = materialize(bucket_sizes.filter(F.col("size") > tile_rows))
    vectors = coded.select("member", "vec_id", "copies", "embedding")
    if skewed_buckets.isEmpty():
        tight_groups = vectors.withColumn("group", F.col("member")).limit(0)
    else:
        skewed_entries = lookup_join(
            _entries(coded), skewed_buckets, _BUCKET_KEYS, "inner"
        )
        skewed_entries = skewed_entries.select(
            "member", F.xxhash64(*_BUCKET_KEYS).alias("bucket"), "size"
        )
        tight_groups = find_tight_groups(skewed_entries, vectors, cosine)
    entries = _entries(
        lookup_join(coded, tight_groups.select("member", "group"), ["member"]), "group"
    )
    shortlisted = materialize(
        _retrieve(_tile_skewed_buckets(entries, skewed_buckets, tile_rows), quantiser)
    )
    return _rerank(shortlisted, coded, quantiser, cosine).union(
        intra_group_links(tight_groups)
    )


def link_near_duplicates(
    vectors: DataFrame,
    cosine: float = 0.93,
    within: Sequence[str] = (),
    recall: float = 0.995,
    sample_rows: int = 8192,
    tile_rows: int = 1024,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``cosine`` and equal ``within`` columns.

    Adds ``n_links``, the number of directly linked rows; ``component_id``, the smallest id in the
    connected component; and ``kept``, whether the row has that id. There are no false positives.
    Recall is about ``recall`` at the threshold and higher for more similar pairs. Codes are learned
    from at most ``sample_rows`` vectors, and all vectors are indexed. Identical vectors are
    deduplicated first. Each task compares about ``tile_rows`` by ``tile_rows`` vectors and returns
    counts instead of pairs. Each dimension has its own codes and tables, since cosine similarity is
    only defined for vectors of equal length.

    A row has no links, and is kept, if its id or a ``within`` value is null, or its vector is null,
    zero or has a null or non-finite component. Duplicate rows link to each other, and rows that
    share an id share their links. Empty input produces empty output.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must lie in (0, 1] and the recall in (0, 1)")
    spark = vectors.sparkSession
    is_valid = is_valid_vector()
    for column in within:
        is_valid &= F.isnotnull(column)
    scope = F.to_json(F.struct(*within)) if within else F.lit("")
    content_hashes = [
        F.xxhash64(F.lit(salt), scope, "embedding").alias(salt)
        for salt in ("one", "two")
    ]
    columns = {
        "vec_id": F.col("vec_id").cast("long"),
        "content": F.when(is_valid, F.struct(*content_hashes)),
    }
    packed = pack(vectors, scope=scope, **columns)

    with temporary_steps(spark) as keep, eager_shuffle_cleanup(spark):
        distinct = materialize(
            packed.filter("content IS NOT NULL")
            .groupBy("content", "scope", F.col("row.embedding").alias("embedding"))
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        embedding_dim, indexes = F.size("embedding"), []
        dimension_counts = distinct.groupBy(embedding_dim).agg(
            F.sum("copies"), F.count("*").alias("different")
        )
        for dimension, count, _ in dimension_counts.filter("different > 1").collect():
            dim_vectors = distinct.filter(embedding_dim == dimension)
            quantiser = _fit_and_broadcast_quantiser(
                dim_vectors, cosine, recall, sample_rows, count / tile_rows
            )
            indexes.append(
                (materialize(_with_codes(dim_vectors, quantiser)), quantiser)
            )
        distinct = replace_materialized(
            distinct, distinct.select("content", "vec_id", "copies")
        )
        links = distinct.selectExpr("vec_id", "0L AS links", "vec_id AS root").limit(0)
        for coded, quantiser in indexes:
            links = links.union(
                materialize(_find_links(coded, quantiser, cosine, tile_rows))
            )
        link_totals = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        n_links = (F.col("copies") - 1 + null_to_zero("links")).alias("n_links")
        link_counts = distinct.join(link_totals, "vec_id", "left")
        link_counts = keep(
            link_counts.select("content", F.col("vec_id").alias("original"), n_links)
        )
        exact_matches = lookup_join(
            packed.filter("content IS NOT NULL"), link_counts, ["content"], "inner"
        )
        edges = links.select("vec_id", "root").union(
            exact_matches.select("vec_id", "original")
        )
        components = keep(connected_components(edges.toDF("src", "dst")))

    annotated = lookup_join(packed, link_counts, ["content"])
    annotated = lookup_join(
        annotated, components.toDF("vec_id", "component"), ["vec_id"]
    )
    return unpack(
        annotated,
        n_links=null_to_zero("n_links"),
        component_id=F.coalesce("component", "vec_id"),
        kept=F.isnull("component"),
    )

"""Find large groups of vectors in which every pair meets the similarity threshold.

By the triangle inequality for angles, all vectors within half the threshold angle of a centroid
are linked to each other, so their links can be counted without generating pairs. Any centroid
gives correct results; a better one just covers more vectors.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.vectors import unit_matrix
from leadloom.operators.ordered import top_rows
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize, temporary_steps

_MEMBERS_PER_CENTRE = 64
# Tolerance that exceeds the floating-point error of a cosine similarity.
_COSINE_SLACK = 1e-9


def _propose_groups(hot_buckets: DataFrame) -> DataFrame:
    """Assign each ``member`` one candidate ``group``, shared by nearly all of its cluster.

    A member's ``home`` is its largest bucket. Its group is the most common ``home`` among the
    members of that bucket, so the few with a different ``home`` still join their cluster's group.
    """
    largest_bucket = F.expr("max(struct(size, bucket)).bucket AS home")
    home_buckets = materialize(hot_buckets.groupBy("member").agg(largest_bucket))
    votes = hot_buckets.join(home_buckets, "member").groupBy("bucket", "home").count()
    modes = votes.groupBy("bucket").agg(F.expr("max(struct(count, home)).home"))
    return lookup_join(
        home_buckets, modes.toDF("home", "group"), ["home"], "inner"
    ).select("member", "group")


def find_tight_groups(
    hot_buckets: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the grouped rows of ``vectors``, with ``group`` replacing ``embedding``.

    Every pair in a group has a cosine similarity of at least ``min_cosine``, and groups are
    disjoint. Candidates come from ``hot_buckets``, which lists the ``size`` and every ``member`` of
    each oversized ``bucket``. Members not connected through shared buckets are never grouped.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _COSINE_SLACK

    def compute_centroid(sample: pa.Table) -> pa.Table:
        unit_vectors = unit_matrix(sample.sort_by("member")["embedding"])
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine - _COSINE_SLACK
        centroid = unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].mean(axis=0)
        return pa.table({"group": sample["group"][:1], "centre": [centroid]})

    @F.arrow_udf("double")
    def cosine_similarity(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        return pa.array((unit_matrix(embeddings) * unit_matrix(centroids)).sum(axis=1))

    with temporary_steps(vectors.sparkSession) as keep:
        candidates = materialize(
            vectors.join(materialize(_propose_groups(hot_buckets)), "member")
        )
        samples = top_rows(
            candidates, ["group"], ["member"], _MEMBERS_PER_CENTRE
        ).groupBy("group")
        centroids = materialize(
            samples.applyInArrow(compute_centroid, "group long, centre array<double>")
        )
        return keep(
            lookup_join(candidates, centroids, ["group"], "inner")
            .withColumn(
                "nearness",
                cosine_similarity.asNondeterministic()("embedding", "centre"),
            )
            .filter(F.col("nearness") >= half_angle_cosine)
            .drop("embedding", "centre", "nearness")
        )


def intra_group_links(groups: DataFrame) -> DataFrame:
    """Return each ``vec_id`` with its number of in-group ``links`` and the group's ``root``."""
    aggs = [F.sum("copies").alias("total"), F.min("vec_id").alias("root")]
    with_totals = lookup_join(
        groups, groups.groupBy("group").agg(*aggs), ["group"], "inner"
    )
    return with_totals.selectExpr("vec_id", "total - copies AS links", "root").filter(
        "links > 0"
    )

"""Recommend posts to share with each person.

People are clustered into groups that engage with the same posts, and posts are ranked within each
group. Each person gets their group's top unseen posts. No step builds person-person or post-post
pairs, so every table has at most a few rows per person-post link.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.ordered import row_number, with_window_measures, with_row_index
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize

# Each merge round roughly halves the number of groups.
_MERGE_ROUNDS = 2


def with_holdout(links: DataFrame, fraction: float) -> DataFrame:
    """Mark a ``fraction`` of the links as ``hidden``, using a deterministic hash."""
    hash_bucket = "int(conv(left(md5(concat(profile_key, '|', post_urn)), 4), 16, 10))"
    return links.withColumn("hidden", F.expr(hash_bucket) < fraction * 16**4)


def _rank_posts_by_popularity(links: DataFrame) -> DataFrame:
    """Rank posts by ``audience`` size. The zero-based rank, ``post``, doubles as a compact id."""
    audiences = links.groupBy("post_urn").agg(F.expr("count(*) AS audience"))
    return with_row_index(audiences, [F.desc("audience"), "post_urn"], "post")


def _first_unseen_ranks(links: DataFrame, rank_col: str, count: int) -> DataFrame:
    """Return the first ``count`` zero-based ``rank_col`` values missing from each person's links.

    The nth unseen post has rank n plus the number of seen posts ranked above it. This needs only
    one row per link, even for someone who has seen nearly every post.
    """
    ranks = ", ".join(f"{n} + count_if(unknown_above <= {n})" for n in range(count))
    return (
        with_window_measures(links, ["profile_key"], [rank_col], nth=row_number())
        .withColumn("unknown_above", F.expr(f"{rank_col} - (nth - 1)"))
        .groupBy("profile_key")
        .agg(F.expr(f"array({ranks}) AS ranks"))
        .selectExpr("profile_key", f"explode(ranks) AS {rank_col}")
    )


def _init_groups(links: DataFrame) -> DataFrame:
    """Count each person's ``links`` and use their least popular post as the initial ``group``."""
    rarest_post = "max(struct(-audience, hash(post), post)).post AS group"
    link_count = F.expr("count(*) AS links")
    return materialize(
        links.groupBy("profile_key").agg(link_count, F.expr(rarest_post))
    )


def _assign_groups(
    links: DataFrame, nodes: DataFrame, neighbors: DataFrame, total_links: int
) -> DataFrame:
    """Assign each person or post to the ``group`` that maximizes observed minus expected links.

    ``nodes`` and ``neighbors`` need their id as the first column and a ``links`` count;
    ``neighbors`` also needs ``group``. Only groups adjacent to a node are scored, so the cost is
    linear in the number of links.
    """
    node_key = nodes.columns[0]
    neighbor_key = neighbors.columns[0]
    sizes = neighbors.groupBy("group").agg(F.expr("sum(links) AS size"))
    degrees = nodes.select(node_key, "links")
    link_counts = (
        lookup_join(links, neighbors.drop("links"), [neighbor_key], "inner")
        .groupBy(node_key, "group")
        .count()
    )
    candidates = lookup_join(
        lookup_join(link_counts, sizes, ["group"], "inner"),
        degrees,
        [node_key],
        "inner",
    )
    best_group = f"max(struct(count - links * (size / {total_links}), hash(group), group)).group AS group"
    return materialize(candidates.groupBy(node_key, "links").agg(F.expr(best_group)))


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "target"), [column])
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def _merge_groups(
    links: DataFrame, people: DataFrame, posts: DataFrame, total_links: int
) -> DataFrame:
    """Relabel posts by merging each group into its most strongly linked group, if that is larger.

    Reassigning individual people or posts cannot merge two halves of one audience, because each
    node is at a local optimum. Link strength is observed minus expected links, scaled by the
    standard deviation expected by chance.
    """
    member_links = lookup_join(
        links, people.select("profile_key", "group"), ["profile_key"], "inner"
    )
    edges = lookup_join(
        member_links, posts.selectExpr("post", "group AS other"), ["post"], "inner"
    )
    edges = edges.selectExpr(
        "stack(2, group, other, other, group) AS (group, other)", "1 AS links"
    )
    excess = f"(links - size * (other_size / {2 * total_links})) / sqrt(other_size)"
    for _ in range(_MERGE_ROUNDS):
        edges = materialize(
            edges.groupBy("group", "other").agg(F.expr("sum(links) AS links"))
        )
        sizes = edges.groupBy("group").agg(F.expr("sum(links) AS size"))
        cross_edges = lookup_join(
            edges.filter("group <> other"), sizes, ["group"], "inner"
        )
        mapping = materialize(
            lookup_join(
                cross_edges, sizes.toDF("other", "other_size"), ["other"], "inner"
            )
            .groupBy("group", "size")
            .agg(F.expr(f"max(struct({excess} AS excess, other_size, other)) AS best"))
            .filter(
                "best.excess > 0 AND array(best.other_size, group) > array(size, best.other)"
            )
            .select("group", "best.other")
        )
        edges = _remap_column(_remap_column(edges, "group", mapping), "other", mapping)
        posts = _remap_column(posts, "group", mapping)
    return materialize(posts)


def audience_groups(links: DataFrame, ranked_posts: DataFrame) -> DataFrame:
    """Assign each person a ``group`` by label propagation over (``profile_key``, ``post``) links.

    Each post starts as its own group. People and posts are then alternately reassigned to their
    most strongly linked group, before and after whole groups are merged.
    """
    total_links = max(links.count(), 1)
    people = _init_groups(links)
    posts = ranked_posts.selectExpr("post", "audience AS links")
    posts = _merge_groups(
        links, people, _assign_groups(links, posts, people, total_links), total_links
    )
    posts = _assign_groups(
        links, posts, _assign_groups(links, people, posts, total_links), total_links
    )
    return _assign_groups(links, people, posts, total_links).drop("links")


def top_unseen_group_posts(
    links: DataFrame, groups: DataFrame, count: int
) -> DataFrame:
    """Return each person's top ``count`` unseen posts, with their ``rank`` in the person's group.

    Every post seen in a group is ranked by how many members engaged with it, then by ``post``.
    """
    member_links = lookup_join(links, groups, ["profile_key"], "inner")
    post_rarity = materialize(
        member_links.groupBy("group", "post").agg(F.expr("-count(*) AS rarity"))
    )
    numbered = with_window_measures(
        post_rarity, ["group"], ["rarity", "post"], nth=row_number()
    )
    ranked = materialize(numbered.selectExpr("group", "post", "nth - 1 AS rank"))
    seen_ranks = lookup_join(member_links, ranked, ["group", "post"], "inner").select(
        "profile_key", "rank"
    )
    unseen_ranks = _first_unseen_ranks(materialize(seen_ranks), "rank", count).join(
        groups, "profile_key"
    )
    return lookup_join(unseen_ranks, ranked, ["group", "rank"], "inner").select(
        "profile_key", "post", "rank"
    )


def recommend(links: DataFrame, count: int = 5) -> tuple[DataFrame, DataFrame]:
    """Return personalized and baseline recommendations of up to ``count`` unseen posts per person.

    The personalized ranking, ``place``, follows :func:`top_unseen_group_posts` and falls back to
    the most popular posts if a group has too few. The baseline uses popularity alone.
    """
    ranked_posts = _rank_posts_by_popularity(links)
    indexed_links = materialize(
        lookup_join(links, ranked_posts, ["post_urn"], "inner").drop("post_urn")
    )
    popular = materialize(_first_unseen_ranks(indexed_links, "post", count))
    # The collected list is bounded: at most ``count`` group and ``count`` popular posts per person.
    sorted_posts = "sort_array(collect_list(struct(rank IS NULL, rank, post))).post"
    personalized = (
        top_unseen_group_posts(
            indexed_links, audience_groups(indexed_links, ranked_posts), count
        )
        .unionByName(popular, allowMissingColumns=True)
        .groupBy("profile_key")
        .agg(F.expr(f"slice(array_distinct({sorted_posts}), 1, {count:d}) AS posts"))
        .selectExpr("profile_key", "posexplode(posts) AS (above, post)")
        .withColumn("place", F.col("above") + 1)
    )
    return (
        lookup_join(personalized, ranked_posts, ["post"], "inner").select(
            "profile_key", "place", "post_urn"
        ),
        lookup_join(popular, ranked_posts, ["post"], "inner").select(
            "profile_key", "post_urn"
        ),
    )


def holdout_hits(
    personalized: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Count the held-out links recovered by the personalized and baseline recommendations."""
    join_keys = ["profile_key", "post_urn"]
    recommendations = personalized.selectExpr(*join_keys, "true AS learned").union(
        baseline.selectExpr(*join_keys, "false")
    )
    return recommendations.join(holdout, join_keys, "left_semi").selectExpr(
        "count_if(learned) AS hits", "count_if(NOT learned) AS baseline_hits"
    )

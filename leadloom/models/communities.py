"""Community detection on the bipartite engagement graph of people and posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.graph import edges_by
from leadloom.workspace import materialize


def _assign_best_community(
    labelled_edges: DataFrame,
    node_col: str,
    fixed_nodes: DataFrame,
    num_communities: int,
) -> DataFrame:
    """Assign each node on one side of the graph to the community with the best modularity gain."""
    community_ids = range(num_communities)
    shares_sql = ", ".join(
        f"sum(IF(community = {c}, links, 0)) / sum(links)" for c in community_ids
    )
    gains_sql = ", ".join(f"links_to_{c} - links * shares[{c}]" for c in community_ids)
    return materialize(
        labelled_edges.groupBy(node_col)
        .agg(
            F.expr("count(*) AS links"),
            *[
                F.expr(f"count_if(community = {c}) AS links_to_{c}")
                for c in community_ids
            ],
        )
        .withColumn("shares", fixed_nodes.selectExpr(f"array({shares_sql})").scalar())
        .selectExpr(node_col, "links", f"array({gains_sql}) AS gains")
        .selectExpr(
            node_col,
            "links",
            "array_position(gains, array_max(gains)) - 1 AS community",
        )
    )


def find_communities(
    edges: DataFrame, num_communities: int = 16, num_passes: int = 4
) -> DataFrame:
    """Assign each person and post in a materialized edge table one of ``num_communities`` ids.

    Implements BRIM from Barber, "Modularity and community detection in bipartite networks" (2007).
    With post assignments fixed, each person's best community is independent of other people's, and
    vice versa. The two sides are therefore updated alternately, with one aggregation per update,
    and modularity never decreases.
    """
    if num_communities < 1 or num_passes < 1:
        raise ValueError("Communities need at least one community and one pass")
    posts = materialize(
        edges.groupBy("post_urn")
        .agg(F.expr("count(*) AS links"))
        .withColumn("community", F.pmod(F.xxhash64("post_urn"), num_communities))
    )
    with edges_by(edges, "post_urn") as join_post_edges, edges_by(
        edges, "profile_key"
    ) as join_person_edges:
        for _ in range(num_passes):
            people = _assign_best_community(
                join_post_edges(posts), "profile_key", posts, num_communities
            )
            posts = _assign_best_community(
                join_person_edges(people), "post_urn", people, num_communities
            )
    person_nodes = people.selectExpr("'person' AS node_kind", "*")
    post_nodes = posts.selectExpr("'post' AS node_kind", "*")
    return person_nodes.union(post_nodes).withColumnRenamed("profile_key", "node")

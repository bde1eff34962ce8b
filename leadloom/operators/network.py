"""Graph analysis of one-to-one messages between profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.keys import profile_key
from leadloom.functions.times import parse_message_time
from leadloom.operators.graph import nearest_sources, page_rank
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize


def one_to_one_messages(messages: DataFrame) -> DataFrame:
    """Return single-recipient messages with ``sender_key``, ``recipient_key`` and ``sent``."""
    return messages.filter("NOT contains(recipient_urls, ',')").select(
        "message_id",
        profile_key("sender_url").alias("sender_key"),
        profile_key("recipient_urls").alias("recipient_key"),
        parse_message_time("sent_at").alias("sent"),
    )


def exchanges(messages: DataFrame) -> DataFrame:
    """Return one-to-one messages whose sender and recipient keys are non-empty and different."""
    return one_to_one_messages(messages).filter(
        "sender_key <> '' AND recipient_key <> '' AND sender_key <> recipient_key"
    )


def _message_edges(messages: DataFrame) -> DataFrame:
    pairs = exchanges(messages).selectExpr("sender_key AS src", "recipient_key AS dst")
    return materialize(pairs.groupBy("src", "dst").agg(F.expr("count(*) AS messages")))


def influence(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each profile's PageRank, weighted by message count, and its in- and out-degree."""
    edges = _message_edges(messages)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, src, true, dst, false) AS (node, writes)", "messages"
        )
        .groupBy("node")
        .agg(
            F.expr("count_if(NOT writes) AS senders"),
            F.expr("count_if(writes) AS recipients"),
            F.expr("sum(IF(writes, messages, 0)) AS written"),
        )
    )
    weights = lookup_join(
        edges, nodes.selectExpr("node AS src", "written"), ["src"]
    ).selectExpr("src", "dst", "messages / written AS share")
    return page_rank(nodes, weights, iterations, damping).selectExpr(
        "node AS profile_key", "rank AS influence", "senders", "recipients"
    )


def find_nearest_connections(messages: DataFrame, connections: DataFrame) -> DataFrame:
    """Find each profile's nearest existing connection in the message graph, if one is reachable."""
    edges = _message_edges(messages)
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    source_nodes = connections.filter("profile_key IS NOT NULL").selectExpr(
        "profile_key AS node"
    )
    return nodes.join(nearest_sources(edges, source_nodes), "node", "left").selectExpr(
        "node AS profile_key", "hops", "nearest AS nearest_connection"
    )

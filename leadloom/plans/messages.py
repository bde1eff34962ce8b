"""Jobs that compute metrics from the message archive."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import conversations, messages, network
from leadloom.sources.tables import read_table, read_tables
from leadloom.workspace import materialize


def message_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's name, sent and received counts, and latest message time."""
    return messages.summarize_messages(read_table(spark, data_dir, "messages"))


def person_message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message summary per person, with the profile key as the join key."""
    return messages.person_totals(message_summary(spark, data_dir))


def message_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recipients and senders separately by message count."""
    return messages.rank_profiles(
        messages.profile_message_stats(read_table(spark, data_dir, "messages"))
    )


def group_message_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the group messages each person received, which the message summary excludes."""
    return messages.group_reach(read_table(spark, data_dir, "messages"))


def conversation_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply frequency and reply times per person."""
    replies = conversations.replies(read_table(spark, data_dir, "messages"))
    return conversations.reply_times(materialize(replies))


def approx_reply_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly reply time quantiles with a relative rank error of 0.001."""
    replies = conversations.replies(read_table(spark, data_dir, "messages"))
    return conversations.monthly_reply_quantiles(replies)


def unanswered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations with a single sender and no replies."""
    return conversations.single_sender_conversations(
        read_table(spark, data_dir, "messages")
    )


def message_network_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank in the graph of one-to-one messages."""
    return network.influence(
        read_table(spark, data_dir, "messages"), iterations, damping
    )


def introduction_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest existing connection who could introduce each correspondent."""
    return network.find_nearest_connections(
        *read_tables(spark, data_dir, "messages", "connections")
    )

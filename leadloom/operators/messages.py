"""Per-profile message statistics and deduplicated appends to the message archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.columns import null_to_zero
from leadloom.functions.keys import profile_key
from leadloom.operators.ordered import keep_first_per_key
from leadloom.operators.skew import lookup_join

# Composite key used to deduplicate messages.
MESSAGE_IDENTITY = ("conversation_id", "sender_url", "recipient_urls", "sent_at")


def _direction_stats(direction: str) -> Column:
    predicate = f"direction = '{direction}'"
    return F.expr(f"""IF(bool_or({predicate}), struct(
                max_by(name, IF({predicate} AND name IS NOT NULL, arrival, NULL)) AS name,
                count_if({predicate} AND in_conversation) AS message_count,
                max(IF({predicate}, sent_at, NULL)) AS last_at
            ), NULL) AS {direction}""")


def profile_message_stats(
    messages: DataFrame, order: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Return one row per raw ``profile`` string, with nullable ``sent`` and ``received`` structs.

    Each struct has the last non-null ``name`` in ``order``, the ``message_count`` of messages that
    belong to a conversation, and the maximum timestamp string ``last_at``. Both directions are
    computed in a single scan and aggregation, which also supports streaming input.
    """
    participants = messages.selectExpr(
        """stack(2, 'sent', sender_url, sender_name, 'received', recipient_urls, recipient_name)
           AS (direction, profile, name)""",
        "conversation_id IS NOT NULL AS in_conversation",
        "sent_at",
        f"struct({', '.join(order)}) AS arrival",
    )
    identified = participants.filter("profile IS NOT NULL")
    return identified.groupBy("profile").agg(
        _direction_stats("sent"), _direction_stats("received")
    )


def summary_rows(message_stats: DataFrame) -> DataFrame:
    """Flatten the stats to one row per profile, or two if its sender and recipient names differ."""
    names_expr = """CASE WHEN sent IS NULL THEN array(received.name)
                    WHEN received IS NULL THEN array(sent.name)
                    ELSE array_distinct(array(sent.name, received.name)) END"""
    return (
        message_stats.filter("NOT contains(profile, ',')")
        .selectExpr("*", f"explode({names_expr}) AS name")
        .selectExpr(
            "profile",
            "name",
            "IF(sent.name <=> name, sent.message_count, NULL) AS messages_sent",
            "IF(sent.name <=> name, sent.last_at, NULL) AS last_sent",
            "IF(received.name <=> name, received.message_count, NULL) AS messages_received",
            "IF(received.name <=> name, received.last_at, NULL) AS last_received",
        )
    )


def summarize_messages(
    messages: DataFrame, order: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Count sent and received messages per profile and name. Group messages count only as sent."""
    return summary_rows(profile_message_stats(messages, order))


def person_totals(summary: DataFrame) -> DataFrame:
    """Aggregate the summary's URL and name variants into one row per ``profile_key``."""
    return summary.groupBy(profile_key("profile").alias("profile_key")).agg(
        F.expr("sum(messages_sent) AS messages_sent"),
        F.expr("max(last_sent) AS last_sent"),
        F.expr("sum(messages_received) AS messages_received"),
        F.expr("max(last_received) AS last_received"),
        F.expr("count(*) AS summary_rows"),
    )


def rank_profiles(message_stats: DataFrame) -> DataFrame:
    """Rank senders and recipients by descending message count; ties share the same ``place``.

    Ranks are computed over the distinct counts (at most about sqrt(2n) for n messages) and joined
    back, which avoids ranking all profiles in a single task.
    """
    unpivoted = (
        message_stats.selectExpr(
            "profile",
            "stack(2, 'sent', sent, 'received', received) AS (direction, side)",
        )
        .filter("side IS NOT NULL")
        .select("direction", "profile", "side.*")
    )
    higher_counts_window = (
        Window.partitionBy("direction")
        .orderBy(F.desc("message_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_keys = ["direction", "message_count"]
    rank = null_to_zero(F.sum("count").over(higher_counts_window)) + 1
    ranks = (
        unpivoted.groupBy(*join_keys).count().select(*join_keys, rank.alias("place"))
    )
    return lookup_join(unpivoted, ranks, join_keys, "inner").orderBy(
        "direction", "place", "profile"
    )


def group_reach(messages: DataFrame) -> DataFrame:
    """Return each recipient's group message, conversation and sender counts and largest group."""
    profile_keys = F.transform(
        F.split("recipient_urls", ","), lambda url: profile_key(F.trim(url))
    )
    group_messages = messages.filter("contains(recipient_urls, ',')").select(
        "conversation_id",
        profile_key("sender_url").alias("sender_key"),
        F.array_remove(F.array_distinct(profile_keys), "").alias("recipients"),
    )
    return (
        group_messages.withColumn("group_size", F.size("recipients"))
        .withColumn("profile_key", F.explode("recipients"))
        .groupBy("profile_key")
        .agg(
            F.expr("count(*) AS group_messages"),
            F.expr("count(DISTINCT conversation_id) AS conversations"),
            F.expr("count(DISTINCT nullif(sender_key, '')) AS senders"),
            F.expr("max(group_size) AS largest_group"),
        )
    )


def append_new_messages(
    archive: DataFrame, incoming: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Deduplicate incoming messages and append those not yet archived, flagged as ``is_new``."""
    # Struct equality treats null fields as equal, which makes the key comparison null-safe.
    dedup_key = F.struct(*MESSAGE_IDENTITY).alias("identity")
    new_rows = (
        keep_first_per_key(incoming.select("*", dedup_key), ["identity"], order)
        .join(archive.select(dedup_key).distinct(), "identity", "left_anti")
        .drop("identity", *order)
        .withColumn("is_new", F.lit(True))
    )
    return archive.withColumn("is_new", F.lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )

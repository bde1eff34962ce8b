"""Check that skew-aware operators match plain Spark and spread hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from leadloom.operators import ordered
from leadloom.operators.skew import find_hot_keys, lookup_join, salted_join
from leadloom.operators.upsert import assign_batches
from leadloom.session import session_settings
from tests.support import assert_same_rows, get_query_plan

NO_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def create_skewed_df(spark, num_rows: int, seed: int, id_column: str = "id"):
    """Return a DataFrame in which about a third of the keys are 'hot' and a third are null."""
    rng = Random(seed)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randint(1, 30)}"]),
            rng.choice([None, 1, 1, 1, rng.randint(2, 40)]),
            row_id,
            rng.choice([None] * 9 + [rng.randint(-5, 5)]),
        )
        for row_id in range(num_rows)
    ]
    return spark.createDataFrame(
        rows, f"key string, time int, {id_column} int, value int"
    )


def create_hot_key_df(spark):
    df = spark.range(0, 300_000, numPartitions=16)
    return df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS id")


def max_partition_fraction(df) -> float:
    tagged_df = df.withColumn("task", F.spark_partition_id())
    # Reference every column so the optimizer cannot prune the work being measured.
    partition_stats_df = tagged_df.groupBy("task").agg(
        F.count("*"), *map(F.max, df.columns)
    )
    sizes = [row[1] for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("cluster_plans")
def test_window_measures_match_builtin_window_functions(spark):
    df = create_skewed_df(spark, 600, seed=1)
    result_df = ordered.with_window_measures(
        df,
        ["key"],
        ["time", "id"],
        number=ordered.row_number(),
        countdown=ordered.row_number(backward=True),
        total=ordered.running_total("value"),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
        latest=ordered.latest("value"),
        upcoming=ordered.next_non_null("value"),
    )
    asc_window = "OVER (PARTITION BY key ORDER BY time, id)"
    desc_window = "OVER (PARTITION BY key ORDER BY time DESC, id DESC)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {asc_window} AS number",
        f"row_number() {desc_window} AS countdown",
        f"sum(coalesce(value, 0)) {asc_window} AS total",
        f"lag(struct(value)) {asc_window} AS before",
        f"lead(struct(value)) {asc_window} AS after",
        f"last(value, true) {asc_window} AS latest",
        f"last(value, true) {desc_window} AS upcoming",
    )

    assert len(find_hot_keys(df, ["key"]).pieces_by_hash) == 2
    assert_same_rows(result_df, expected_df)


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    ("forward", "inclusive", "comparison"),
    [(False, False, "<"), (False, True, "<="), (True, False, ">"), (True, True, ">=")],
)
def test_as_of_join_selects_nearest_event(spark, forward, inclusive, comparison):
    df = create_skewed_df(spark, 200, seed=2).drop("value")
    events_df = create_skewed_df(spark, 200, seed=3, id_column="event_id")
    expected_df = spark.sql(
        f"""SELECT r.key, r.time, id, {'min' if forward else 'max'}(e.event) AS event
            FROM {{rows}} r
            LEFT JOIN (SELECT *, struct(time, event_id, value) AS event FROM {{events}}) e
                ON r.key = e.key AND e.time {comparison} r.time
            GROUP BY ALL""",
        rows=df,
        events=events_df,
    )
    joined_df = ordered.as_of_join(
        df,
        events_df,
        ["key"],
        ("time", "id"),
        ("time", "event_id"),
        "event",
        forward=forward,
        inclusive=inclusive,
    )

    assert_same_rows(joined_df, expected_df)


def test_row_index_is_contiguous_across_range_partitions(spark):
    with session_settings(spark, NO_COALESCING):
        indexed_df = ordered.with_row_index(
            spark.range(5000), [F.desc("id")], "position"
        )

    assert sorted(indexed_df.collect()) == [(i, 4999 - i) for i in range(5000)]


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_lookup_joins_match_plain_join(spark, how):
    left_df = create_skewed_df(spark, 150, seed=4).select("key", "id")
    right_df = create_skewed_df(spark, 60, seed=5).select("key", "time")
    expected_df = left_df.join(right_df, "key", how)
    left_hot_keys = find_hot_keys(left_df, ["key"])
    right_hot_keys = find_hot_keys(right_df, ["key"])

    assert left_hot_keys and right_hot_keys
    assert_same_rows(salted_join(left_df, right_df, left_hot_keys, how), expected_df)
    assert_same_rows(
        salted_join(left_df, right_df, left_hot_keys, how, right_hot_keys), expected_df
    )
    assert_same_rows(lookup_join(left_df, right_df, ["key"], how), expected_df)


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(
        spark.range(300_000).selectExpr("id % 1000 AS key"), ["key"]
    )


def test_window_measures_spread_hot_key_across_partitions(spark):
    with session_settings(spark, NO_COALESCING):
        result_df = ordered.with_window_measures(
            create_hot_key_df(spark), ["key"], ["id"], n=ordered.row_number()
        )
        assert max_partition_fraction(result_df) < 0.1


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = create_hot_key_df(spark)
    with session_settings(spark, NO_COALESCING):
        joined_df = salted_join(
            df, df.groupBy("key").count(), find_hot_keys(df, ["key"])
        )
        assert max_partition_fraction(joined_df) < 0.1


def test_lookup_join_splits_skewed_partition_unlike_plain_join_to_aggregate(spark):
    df = create_hot_key_df(spark)
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, {**NO_COALESCING, **skew_join_conf}):
        assert max_partition_fraction(df.join(counts_df, "key")) > 0.33
        assert max_partition_fraction(lookup_join(df, counts_df, ["key"])) < 0.1


@pytest.mark.usefixtures("cluster_plans")
def test_sliced_hot_key_aggregation_matches_sorted_collect_list(spark):
    df = create_skewed_df(spark, 3000, seed=5)
    item = F.expr("IF(value IS NULL, NULL, struct(time, id, value))")
    count = F.expr("count(*) AS n")
    hot_keys = find_hot_keys(df, ["key"])

    result_df = ordered.aggregate_with_list(
        df, ["key"], [count], "items", item, ["time", "id"], hot_keys
    )

    assert "_slice" in get_query_plan(result_df)
    expected_df = df.groupBy("key").agg(
        count, F.sort_array(F.collect_list(item)).alias("items")
    )
    assert_same_rows(result_df, expected_df)


@pytest.fixture
def executed_plans(monkeypatch):
    """Capture the query plan of every DataFrame that the test writes or collects."""
    plans = []
    write = DataFrame.write.fget
    collect = DataFrame.collect

    def with_plan_capture(action):
        return lambda df: plans.append(get_query_plan(df)) or action(df)

    monkeypatch.setattr(DataFrame, "write", property(with_plan_capture(write)))
    monkeypatch.setattr(DataFrame, "collect", with_plan_capture(collect))
    return plans


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    "numbering",
    [
        lambda df: assign_batches(df, ["key"], 7).selectExpr(
            "key", "batch_no * 7 + position"
        ),
        lambda df: ordered.with_window_measures(
            df, ["action"], ["key"], n=ordered.row_number()
        ).selectExpr("key", "n - 1"),
    ],
    ids=["batches", "scan"],
)
def test_row_numbering_avoids_single_partition_and_key_literals_in_plans(
    spark, executed_plans, numbering
):
    df = spark.range(0, 3000, numPartitions=5).selectExpr(
        "array('update', 'create', NULL, 'update')[id % 4] AS action",
        "'key' || (9999 - id) AS key",
    )
    with session_settings(spark, NO_COALESCING):
        actual = dict(numbering(df).collect())

    assert not any(
        "SinglePartition" in plan or "key9" in plan for plan in executed_plans
    )
    expected_df = df.selectExpr(
        "key", "row_number() OVER (PARTITION BY action ORDER BY key) - 1"
    )
    assert actual == dict(expected_df.collect())

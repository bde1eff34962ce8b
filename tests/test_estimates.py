"""Test that approximate jobs stay close to exact results, even with sketches in estimation mode."""

from collections import defaultdict
from datetime import timedelta

import pytest

from leadloom.operators import sketches
from leadloom.plans import audience, messages
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sql_rows,
    table_rows,
    write_tables,
)


def group_values(
    rows: list[dict], key_columns: tuple[str, ...], value_column: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row[value_column])
    return dict(groups)


def within_tolerance(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_post_reach(spark, data_dir):
    mentions = [
        {**record, "post": post}
        for record in get_sql_rows("keyed_records", data_dir)
        for post in record["liked_posts"] + record["commented_posts"]
    ]
    profile_keys, snapshots = (
        group_values(mentions, ("post",), name)
        for name in ("profile_key", "snapshot_no")
    )

    reach = {
        post: tuple(metrics)
        for post, *metrics in audience.approx_post_reach(spark, data_dir).collect()
    }

    assert reach == {
        k[0]: (len(set(snapshots[k])), within_tolerance(len(set(profile_keys[k]))))
        for k in profile_keys
    }


def test_incremental_post_reach_with_overlapping_batches_matches_full_run(
    spark, awkward_dir, tmp_path
):
    records = table_rows(awkward_dir, "engagements")

    for run, snapshot_numbers in enumerate([(1, 2), (2, 5, 6)]):
        batch = [row for row in records if row["snapshot_no"] in snapshot_numbers]
        data_dir = write_tables(tmp_path / str(run), engagements=batch)
        reach_df = audience.approx_post_reach(spark, data_dir, str(tmp_path))

    assert_same_rows(reach_df, audience.approx_post_reach(spark, awkward_dir))


def test_rolling_audience(spark, data_dir):
    profile_keys = group_values(
        get_sql_rows("timed_records", data_dir), ("source", "day"), "profile_key"
    )

    def expected_audience(source: str, day, window_days: int):
        daily_keys = [
            profile_keys.get((source, day - timedelta(offset)), [])
            for offset in range(window_days)
        ]
        return within_tolerance(len(set().union(*daily_keys)))

    result = audience.approx_rolling_audience(spark, data_dir).collect()

    assert {row[:2]: row[2:] for row in result} == {
        group: (
            len(profile_keys[group]),
            expected_audience(*group, 7),
            expected_audience(*group, 28),
        )
        for group in profile_keys
    }


def test_audience_overlap(spark, data_dir):
    profile_keys = group_values(
        get_sql_rows("timed_records", data_dir), ("source", "month"), "profile_key"
    )
    company, personal = (
        {
            month: set(profile_keys[source, month])
            for source, month in profile_keys
            if source == page
        }
        for page in ("company", "personal")
    )

    result = audience.approx_audience_overlap(spark, data_dir).collect()

    assert {row[:2]: row[2:] for row in result} == {
        (a, b): (within_tolerance(len(x | y)), within_tolerance(len(x & y)))
        for a, x in company.items()
        for b, y in personal.items()
    }


def test_reply_time_quantiles(spark, data_dir):
    replies = [
        {**r, "month": r["sent"].date().replace(day=1)}
        for r in get_sql_rows("replies", data_dir)
    ]
    delays_by_month = group_values(replies, ("month",), "delay")

    for row in collect_rows(messages.approx_reply_time_quantiles(spark, data_dir)):
        delays = sorted(delays_by_month.pop((row["month"],)))
        assert row["replies"] == len(delays)
        for percentile in (50, 90, 99):
            ranks = [
                n for n, d in enumerate(delays, 1) if d == row[f"p{percentile}_seconds"]
            ]
            expected_rank = percentile / 100 * len(delays)
            assert (
                min(abs(rank - expected_rank) for rank in ranks)
                <= len(delays) / 100 + 1
            )
    assert not delays_by_month


def test_large_audience_sketch_has_bounded_size_and_ignores_duplicates(spark):
    unique_df = spark.range(200_000).selectExpr(
        "'pinned' AS post_urn",
        "int(id % 3) AS snapshot_no",
        "string(id) AS profile_key",
    )
    duplicated_df = unique_df.union(
        unique_df.selectExpr("post_urn", "pmod(hash(profile_key), 3)", "profile_key")
    )
    sketch_dfs = [
        sketches.post_sketches(df) for df in (unique_df, duplicated_df.repartition(5))
    ]

    unique_estimate, duplicated_estimate = (
        sketches.post_reach(df).first().people_estimate for df in sketch_dfs
    )

    assert unique_estimate == duplicated_estimate == within_tolerance(200_000)
    # A sketch holds fewer than twice its nominal number of eight-byte hashes.
    assert all(
        len(row.sketch) < 16 * 2**sketches.PRECISION for row in sketch_dfs[1].collect()
    )

"""Test column expressions on edge cases where they differ from Spark's built-in functions."""

import math
from datetime import date, datetime
from random import Random
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from leadloom.functions import finite, keys, lists, names, times
from leadloom.functions.columns import fingerprint
from leadloom.functions.strict_json import parse_strict_json
from tests.support import collect_rows


def apply(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(function("value").alias("result")))
    ]


TEXT_CASES = {
    keys.last_segment: {
        "h://x/in/a//": "a",
        "a": "a",
        "///": "",
        "x/a/?t=1": "?t=1",
        None: None,
    },
    keys.profile_key: {
        "x/a%2Fb/": "a/b",
        "x/%2541": "%41",
        "x/c++%": "c++%",
        "x/%FF": "\ufffd",
    },
    lists.items: {
        " a || b c |": ["a", "b c"],
        "\ta |\n |b\n": ["a", "b"],
        "": [],
        None: [],
    },
    lists.piece_count: {"a": 1, "a | b": 2, "a |": 2, "||": 3, "": 1, None: None},
    lists.post_urns: {
        "x/urn:li:activity:12?c=urn:li:ugcPost:3 | urn:li:share:1 | urn:li:ugcPost:4": [
            "urn:li:activity:12",
            "urn:li:ugcPost:4",
        ],
        "urn%3Ali%3Aactivity%3A1 | URN:LI:ACTIVITY:1": [],
        None: [],
    },
    times.scrape_time: {
        "2024-02-29T23:59:59.123Z": datetime(2024, 2, 29, 23, 59, 59, 123000),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2023-02-29T10:00:00Z": None,
        "2024-01-05T23:59:60Z": None,
        "2024-01-05T10:00:00.1Z": None,
        "2024-01-05T10:00:00+00:00": None,
        " 2024-01-05T10:00:00Z": None,
    },
    names.fold_name: {"  ÉVA   de\tWit ": "éva de\twit", None: None},
    names.account_key: {
        "ACME  B.V.": "acme",
        "Acme, Inc.": "acme",
        "Inc.": "inc",
        "Acme Ltd NV": "acme ltd",
        "Zinc & Söhne-3": "zinc söhne 3",
        "...": "",
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_percent_decode_matches_standard_library(spark):
    tokens = "% + a F é 🚀 %2B %25 %41 %80 %9f %A0 %BF %C0 %c3 %E0 %E2 %ED %ed %F0 %F4 %FF".split()
    rng = Random(0)
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(5000)]

    assert apply(spark, keys.percent_decode, texts) == [unquote(text) for text in texts]


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        (
            "UTC",
            [
                date(2024, 1, 1),
                date(2024, 6, 30),
                date(1969, 12, 31),
                date(9999, 12, 31),
            ],
        ),
        (
            "Europe/Brussels",
            [date(2024, 1, 2), date(2024, 7, 1), date(1970, 1, 1), None],
        ),
    ],
)
def test_epoch_millis_date_uses_given_time_zone(spark, zone, expected):
    millis = [1704151800000, 1719786600000, -1, 253402300799999, 2**63 - 1, None]
    dates = apply(
        spark, lambda value: times.epoch_millis_date(value, zone), millis, "bigint"
    )

    assert dates == [*expected, None, None]


def test_strict_json_parses_only_complete_values_matching_schema(spark):
    # The malformed JSON strings are synthetic.
    cases = {
        ' {"a": 7, "b": "no list", "c": 1}\n': {"a": "7", "b": None},
        '{"b": [1, null]}': {"a": None, "b": [1, None]},
        '{"a": "x"} trailing': None,
        '{"a": "x"}]': None,
        '{"a": "x"},0]': None,
        '{"a": "x"},"b":1': None,
        '{"a": "x"}],"b":[1': None,
        '{"b": [1,], "a": "x"}': None,
        '{"a": "raw\ttab"}': None,
        "{'a': 'x'}": None,
        '{"a": NaN}': None,
        '[{"a": "x"}]': None,
        "": None,
        None: None,
    }
    parsed = apply(
        spark,
        lambda text: parse_strict_json(text, "struct<a string, b array<int>>"),
        cases,
    )

    assert dict(zip(cases, parsed)) == cases


def test_only_json_integers_are_parsed_as_integers(spark):
    values = ["7", -(2**63), "true", "7.9", "7.0", "7e0", '"7"', 2**63]
    texts = [f'[{{"id": {value}, "edits": [{{"at": {value}}}]}}]' for value in values]
    schema = "array<struct<id bigint, edits array<struct<at bigint>>>>"

    parsed = apply(spark, lambda text: parse_strict_json(text, schema), texts)

    assert parsed == [
        [{"id": n, "edits": [{"at": n}]}] for n in [7, -(2**63), *[None] * 6]
    ]


def test_non_finite_numbers_are_detected_and_nulled_at_any_depth(spark):
    values = [
        (
            "",
            {"x": [(1.0,), None], "y": [(None,), (-math.inf,)], "z": None},
            [[2.0], [math.nan]],
        ),
        ("nan", None, [None, []]),
    ]
    df = spark.createDataFrame(
        values,
        "note string, by_page map<string, array<struct<dwell float>>>, grid array<array<double>>",
    )
    record = F.struct(*df.columns)
    result_df = df.select(
        finite.count_non_finite(record, df.schema).alias("count"),
        finite.first_non_finite(record, df.schema).alias("first"),
        finite.sanitize(record, df.schema).alias("clean"),
    )

    expected_pages = {
        "x": [{"dwell": 1.0}, None],
        "y": [{"dwell": None}, {"dwell": None}],
        "z": None,
    }
    assert collect_rows(result_df) == [
        {
            "count": 2,
            "first": "root.by_page.y[1].dwell = -inf",
            "clean": {"note": "", "by_page": expected_pages, "grid": [[2.0], [None]]},
        },
        {
            "count": 0,
            "first": None,
            "clean": {"note": "nan", "by_page": None, "grid": [None, []]},
        },
    ]


def test_fingerprint_distinguishes_null_empty_and_shifted_values(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        ("a", "b"),
    ]
    df = spark.createDataFrame(values, "x string, y string")

    assert df.select(fingerprint(["x", "y"])).distinct().count() == 6

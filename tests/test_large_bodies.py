"""Response bodies are loaded or quarantined by structure, never size. All bodies are synthetic."""

import json

import pytest

from leadloom.jobs import discover_jobs
from leadloom.plans import streams
from leadloom.sources import inbox, scrapes
from leadloom.sources.outputs import read_published
from tests.support import write_tables


def responses(spark, kind: str, body_sql: str):
    return spark.range(41, 42, numPartitions=1).selectExpr(
        *[f"id AS {name}" for name in ("response_id", "fetch_id", "page_no")],
        f"'{kind}' AS kind",
        "'big.json' AS url",
        f"{body_sql} AS body",
    )


def build_repeat_sql(text: str, times: int) -> str:
    """Return a SQL expression that repeats ``text`` at run time, avoiding constant folding."""
    return f"repeat('{text}', int(id) - 41 + {times})"


def test_lead_list_over_128_mib_loads_all_records(spark):
    entries = build_repeat_sql(
        f'{{"profileSlug":"a","notes":"{"x" * 10_000}"}},', 13_600
    )
    lists_df = scrapes.parse_lead_lists(
        responses(spark, "leads", f"'[' || {entries} || '{{}}]'")
    )

    assert scrapes.listed_leads(lists_df).filter("slug = 'a'").count() == 13_600


def test_string_of_21_million_characters_is_preserved(spark):
    body_sql = f"""'[{{"comments":"' || {build_repeat_sql("x", 21_000_000)} || '"}}]'"""
    files_df = scrapes.parse_result_files(responses(spark, "result", body_sql))

    assert scrapes.file_records(files_df).selectExpr("length(comments)").collect() == [
        (21_000_000,)
    ]


@pytest.mark.parametrize(
    "member",
    [
        f"""'"' || {build_repeat_sql("n", 60_000)} || '":1'""",
        f"""'"numbers":[' || {build_repeat_sql("1e0,", 10_500_000)} || '1]'""",
    ],
    ids=["long name", "huge entry"],
)
def test_parser_limit_raises_with_response_id_instead_of_quarantining(spark, member):
    with pytest.raises(
        Exception, match="limits of the JSON parser: response 41 from big.json"
    ):
        scrapes.parse_lead_lists(
            responses(spark, "leads", f"'[{{' || {member} || '}}]'")
        )


def test_large_integer_preserves_all_digits(spark):
    digits = "123456789" * 5
    body_sql = f"""'[{{"companyId" : {digits}, "jobTitle": ": {digits},"}}]'"""
    lists_df = scrapes.parse_lead_lists(responses(spark, "leads", body_sql))
    [lead] = scrapes.listed_leads(lists_df).collect()

    assert (lead.company_id, lead.job_title) == (digits, f": {digits},")


def test_oversized_entry_raises_only_when_body_matches_schema(spark):
    entry_sql = (
        f"""'{{"numbers":[' || {build_repeat_sql("1e0,", 10_500_000)} || '1]}}'"""
    )

    nested_df = scrapes.parse_lead_lists(
        responses(spark, "leads", f"'[[' || {entry_sql} || ']]'")
    )
    assert nested_df.filter("content IS NULL").count() == 1
    page_df = responses(spark, "inbox", f"""'{{"elements":[' || {entry_sql} || ']}}'""")
    with pytest.raises(Exception, match="limits of the JSON parser: response 41"):
        inbox.parse_inbox_pages(page_df)


@pytest.fixture(scope="module", params=[1000, 17 << 20], ids=["1 KB", "17 MiB"])
def misshapen_dir(request, tmp_path_factory):
    """For each response kind, write valid JSON with the wrong schema between two good bodies."""
    padding = "x" * request.param
    urls = [f"https://files.example/{i}/result.json" for i in range(3)]
    page = {"paging": {"total": 3}, "elements": [{"snapshotData": [{"FROM": "Ana"}]}]}
    bodies = {
        "leads": [
            [{"profileSlug": "ana"}],
            {"error": padding},
            [{"profileSlug": "bo"}],
        ],
        "result": [[{"fullName": "Ana"}], {"error": padding}, [{"fullName": "Bo"}]],
        "inbox": [page, {"paging": {"total": 3}, "elements": {"error": padding}}, page],
        "contacts": [
            {"next": urls[1], "results": [{"id": 5}]},
            [padding],
            {"results": [{}]},
        ],
    }
    response_rows = [
        {
            "response_id": 10 * fetch_id + n,
            "fetch_id": fetch_id,
            "page_no": n,
            "url": urls[n],
        }
        | {"kind": kind, "body": json.dumps(body)}
        for fetch_id, kind in enumerate(bodies)
        for n, body in enumerate(bodies[kind])
    ]
    call_bodies = [
        ({"items": [{"profile_key": "ana"}]}, {"items": padding}),
        ([padding], [padding]),
    ]
    calls = [
        {"call_id": n, "action": "create", "status": 400}
        | {"request_body": json.dumps(request), "response_body": json.dumps(response)}
        for n, (request, response) in enumerate(call_bodies)
    ]
    runs = [{"run_id": n, "log_text": url} for n, url in enumerate(urls)]
    data_dir = tmp_path_factory.mktemp("misshapen")
    return write_tables(
        data_dir, saved_responses=response_rows, scrape_runs=runs, host_calls=calls
    )


@pytest.mark.parametrize(
    ("job", "loaded", "quarantine", "set_aside"),
    [
        ("lead_list_ingest", {"slug": ["ana", "bo"]}, "lead_lists", {"page_no": [1]}),
        (
            "scrape_result_ingest",
            {"run_id": [0, 2]},
            "runs",
            {"cause": ["unreadable_body"]},
        ),
        ("inbox_page_ingest", {"page_no": [0, 2]}, "inbox_pages", {"page_no": [1]}),
        (
            "contact_page_scan",
            {"row_id": [5]},
            "listings",
            {"problem": ["unreadable_page"]},
        ),
        (
            "failed_write_recovery",
            {"outcome": ["resend"]},
            "requests",
            {"call_id": [1]},
        ),
    ],
)
def test_quarantines_schema_mismatches_and_loads_valid_bodies(
    spark, misshapen_dir, tmp_path, job, loaded, quarantine, set_aside
):
    def collect_columns(df, columns):
        return {
            name: sorted(value for (value,) in df.select(name).collect())
            for name in columns
        }

    assert (
        collect_columns(
            discover_jobs()[job](spark, misshapen_dir, str(tmp_path)), loaded
        )
        == loaded
    )
    quarantined_df = read_published(spark, f"{tmp_path}/quarantine/{quarantine}")
    assert collect_columns(quarantined_df, set_aside) == set_aside


def test_stream_continues_after_schema_mismatch(spark, misshapen_dir):
    ledger_df = streams.stream_result_ingest(spark, misshapen_dir).orderBy("url")

    assert ledger_df.select("readable", "records").collect() == [
        (True, 1),
        (False, 0),
        (True, 1),
    ]

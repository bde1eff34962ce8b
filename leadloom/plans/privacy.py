"""Jobs that apply erasure requests to the input tables and the outputs of previous runs."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions import json_parts
from leadloom.functions.strict_json import STRICT_OPTIONS
from leadloom.operators import upkeep
from leadloom.operators.erasure import (
    Erasure,
    PersonalDataTable,
    select_requested_records,
    with_person_key,
    drop_requested_records,
)
from leadloom.operators.suppression import SuppressionList
from leadloom.operators.upsert import BATCH_SIZE, KEY, assign_batches
from leadloom.session import run_writes_concurrently
from leadloom.sources.csv_files import read_csv, write_csv
from leadloom.sources.host_calls import read_id_observations
from leadloom.sources.outputs import VersionedOutput, publish, read_published
from leadloom.sources.requests import read_request_bodies, write_items
from leadloom.sources.tables import read_validated_table, read_table
from leadloom.workspace import materialize, resolve_output_dir, releases_steps

# Maps each table containing personal data to its JSON body columns, if any.
PERSONAL_TABLES = {
    "engagements": (),
    "leads": (),
    "messages": (),
    "contacts": (),
    "contact_imports": (),
    "crm_people": (),
    "connections": (),
    "dispositions": (),
    "saved_responses": ("body",),
    "host_calls": ("request_body", "response_body"),
}
_CSV_EXPORTS = ("export", "report")
_SYNCED_TABLES = ("contacts", "pending", "host_states")


def _holdings(spark: SparkSession, data_dir: str) -> dict[str, PersonalDataTable]:
    return {
        name: PersonalDataTable(
            read_validated_table(spark, data_dir, name, body_columns), body_columns
        )
        for name, body_columns in PERSONAL_TABLES.items()
    }


def _write_cleaned_table(erasure: Erasure, name: str, data_dir: str) -> None:
    erasure.cleaned(name).write.parquet(f"{data_dir}/{name}.parquet")


def _verify_erased(
    tables: Mapping[str, PersonalDataTable], requests: DataFrame
) -> None:
    if tables and (names := Erasure(tables, requests).affected_tables()):
        raise RuntimeError(
            f"People who asked for erasure are still in {', '.join(names)}"
        )


def _read_outbox_items(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Read each outbox ``item`` as a JSON string, with its batch position and identifier fields."""
    entries = F.posexplode(json_parts.extract_json_entries("body", "items")).alias(
        "position", "item"
    )
    items = read_request_bodies(spark, outbox_path).select(
        "action", "batch_no", entries
    )
    identifiers = F.from_json(
        "item", f"{KEY} string, profile_url string", STRICT_OPTIONS
    )
    return items.withColumn("naming", identifiers).select(*items.columns, "naming.*")


def _erase_from_outputs(
    spark: SparkSession, output_dir: str, requests: DataFrame, batch_size: int
) -> dict[str, PersonalDataTable]:
    """Rewrite existing sync and report outputs without the requesters' data and read them back."""
    rewritten = {}
    for name in (*_CSV_EXPORTS, *_SYNCED_TABLES, "requests"):
        path = f"{output_dir}/{name}"
        if not VersionedOutput(spark, path).versions():
            continue
        if name in _CSV_EXPORTS:
            write_csv(drop_requested_records(read_csv(spark, path), requests), path)
            published = read_csv(spark, path)
        elif name in _SYNCED_TABLES:
            cleaned = drop_requested_records(read_published(spark, path), requests)
            published = publish(cleaned, path)
        else:
            items = materialize(
                drop_requested_records(_read_outbox_items(spark, path), requests)
            )
            write_items(
                assign_batches(items, ["batch_no", "position"], batch_size), path
            )
            published = _read_outbox_items(spark, path)
        rewritten[name] = PersonalDataTable(published)
    return rewritten


def _list_outdated_versions(
    spark: SparkSession, output_dir: str, names: list[str]
) -> DataFrame:
    """Return one row per outdated version directory of the named outputs."""
    version_dirs = []
    for name in names:
        output = VersionedOutput(spark, f"{output_dir}/{name}")
        version_dirs += sorted(set(output.folders()) - {output.current()})
        version_dirs += VersionedOutput(
            spark, f"{output.location}-superseded"
        ).folders()
    return spark.tvf.explode(F.lit(version_dirs).cast("array<string>")).toDF("folder")


@releases_steps
def person_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Erase requesters' records, matching all key variants, and report the removals per table.

    The cleaned ``tables`` are written to a new data directory, which is committed only after
    verifying that no requester remains. Existing exports, requests and contacts in ``output_dir``
    are also rewritten, and later syncs to it suppress the requesters, as with
    :func:`erasure_suppression`. Set ``requests_dir`` if the requests are not in ``data_dir``.

    Input files are never modified, so ``erasure`` lists the manual follow-ups: the ``row_ids``,
    ``unstored_row_ids`` and ``crm_ids`` to delete at their hosts, the ``outdated_folders``, and the
    ``unreadable_bodies`` that could not be scanned.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    tables = _holdings(spark, data_dir)
    requests = with_person_key(
        read_table(spark, requests_dir or data_dir, "erasure_requests")
    )
    SuppressionList.extend(output_dir, requests)
    erasure = Erasure(tables, requests)

    with VersionedOutput(spark, f"{output_dir}/tables").new_version() as version_dir:
        run_writes_concurrently(
            spark,
            [
                partial(_write_cleaned_table, erasure, name, version_dir)
                for name in tables
            ],
        )
        _verify_erased(_holdings(spark, version_dir), requests)
    rewritten = _erase_from_outputs(spark, output_dir, requests, batch_size)
    _verify_erased(rewritten, requests)

    id_observations = read_id_observations(tables["host_calls"].rows)
    host_only_rows = upkeep.host_rows_missing_from_contacts(
        tables["contacts"].rows, id_observations
    )
    unreadable_dfs = [
        table.unreadable_bodies().select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
        if table.bodies
    ]
    follow_ups = {
        "row_ids": erasure.removed("contacts").select("row_id").dropna(),
        "unstored_row_ids": select_requested_records(host_only_rows, requests).select(
            "row_id"
        ),
        "crm_ids": erasure.removed("crm_people").select("crm_id").distinct(),
        "outdated_folders": _list_outdated_versions(
            spark, output_dir, ["tables", *rewritten]
        ),
        "unreadable_bodies": reduce(DataFrame.union, unreadable_dfs),
    }
    erasure_dir = f"{output_dir}/erasure"
    run_writes_concurrently(
        spark,
        [partial(publish, df, f"{erasure_dir}/{n}") for n, df in follow_ups.items()],
    )
    return publish(erasure.report(), f"{erasure_dir}/report")


def erasure_suppression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests_dir: str | None = None,
) -> DataFrame:
    """Exclude erasure requesters from future syncs and count the suppressed records per scrape.

    Requesters are added to the suppression list in ``output_dir``. Subsequent syncs, imports,
    exports, review lists, CRM feeds and lead alerts that write there skip their records, matching
    all key variants. Existing rows remain until :func:`person_erasure` removes them.
    """
    requests = with_person_key(
        read_table(spark, requests_dir or data_dir, "erasure_requests")
    )
    suppression_list = SuppressionList.extend(
        resolve_output_dir(spark, output_dir), requests
    )
    return suppression_list.counts_by_scrape(read_table(spark, data_dir, "engagements"))

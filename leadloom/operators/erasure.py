"""Find and delete all records of people who requested erasure.

A ``person`` is a clean key, and a record's ``owners`` are all the people referenced by its URLs,
slug or key. Names are never matched, because they are not unique. A record is deleted if any of
its owners requested erasure.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import empty_to_null, null_to_zero
from leadloom.functions.keys import clean_key, clean_stored_key, percent_decode
from leadloom.functions.strict_json import is_json
from leadloom.operators.skew import lookup_join
from leadloom.sources.body_records import explode_body_records, without_records
from leadloom.workspace import materialize

# Maps each column that identifies people, in any table, to a function that extracts their keys.
_PERSON_KEY_EXTRACTORS: Mapping[str, Callable[[str], Column]] = {
    "profile_url": lambda url: F.array(clean_key(url)),
    "crm_url": lambda url: F.array(clean_key(url)),
    "sender_url": lambda url: F.array(clean_key(url)),
    "recipient_urls": lambda urls: F.transform(F.split(urls, ","), clean_key),
    "slug": lambda slug: F.array(clean_stored_key(percent_decode(slug))),
    "profile_key": lambda key: F.array(clean_stored_key(key)),
    "previous_key": lambda key: F.array(clean_stored_key(key)),
}


def with_person_key(requests: DataFrame) -> DataFrame:
    """Return each request's id and ``person`` key, which is null if the URL yields no key."""
    return requests.select(
        "request_id", empty_to_null(clean_key("profile_url")).alias("person")
    )


def _with_owner_keys(records: DataFrame) -> DataFrame:
    key_arrays = [
        extract(name)
        for name, extract in _PERSON_KEY_EXTRACTORS.items()
        if name in records.columns
    ]
    if not key_arrays:
        raise ValueError(
            f"None of these columns names a person: {', '.join(records.columns)}"
        )
    keys = F.flatten(F.array_compact(F.array(*key_arrays)))
    return records.withColumn(
        "_owners", F.array_distinct(F.filter(keys, lambda key: key != ""))
    )


def _census(records: DataFrame) -> DataFrame:
    """Count records per set of owners, collapsing a hot key's records into one row."""
    return records.groupBy("_owners").agg(F.expr("count(*) AS records"))


def _claims(owner_counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Explode the owner counts to one row per owner (``person``) who requested erasure."""
    by_person = owner_counts.withColumn("person", F.explode("_owners"))
    return lookup_join(
        by_person, requests.select("person").distinct(), ["person"], "left_semi"
    )


def _filter_by_owners(records: DataFrame, claims: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        records, claims.select("_owners").distinct(), ["_owners"], how
    ).drop("_owners")


def select_requested_records(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows owned by anyone who made one of the requests."""
    records = _with_owner_keys(rows)
    return _filter_by_owners(records, _claims(_census(records), requests), "left_semi")


def drop_requested_records(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop the rows matched by :func:`select_requested_records`, leaving the rest unchanged."""
    records = _with_owner_keys(rows)
    return _filter_by_owners(records, _claims(_census(records), requests), "left_anti")


@dataclass(frozen=True)
class PersonalDataTable:
    """A table of personal data, with records stored as rows or nested in JSON ``bodies`` columns.

    Tables with JSON bodies must have a unique id as their first column.
    """

    rows: DataFrame
    bodies: Sequence[str] = ()

    def _each_body(self) -> DataFrame:
        stack_args = ", ".join(f"'{name}', {name}" for name in self.bodies)
        unpivot_expr = f"stack({len(self.bodies)}, {stack_args}) AS (column_name, body)"
        return self.rows.selectExpr(f"{self.rows.columns[0]} AS id", unpivot_expr)

    def owned_records(self) -> DataFrame:
        """Return records with their owners. Bodies are parsed once, keeping locations, not values."""
        if not self.bodies:
            return _with_owner_keys(self.rows)
        records = _with_owner_keys(explode_body_records(self._each_body(), "body"))
        return materialize(
            records.select("id", "column_name", "list", "position", "_owners")
        )

    def unreadable_bodies(self) -> DataFrame:
        """Return the ``id`` and ``column_name`` of each non-empty body that is not valid JSON."""
        return (
            self._each_body()
            .filter((F.col("body") != "") & ~is_json("body"))
            .drop("body")
        )

    def without(self, records: DataFrame, claims: DataFrame) -> DataFrame:
        """Drop the records whose owners match ``claims``. Unaffected bodies are kept verbatim."""
        if not self.bodies:
            return _filter_by_owners(records, claims, "left_anti")
        id_column = self.rows.columns[0]
        erased_positions = (
            _filter_by_owners(records, claims, "left_semi")
            .groupBy("id", F.concat_ws("/", "column_name", "list").alias("place"))
            .agg(F.expr("sort_array(collect_set(position)) AS positions"))
            .groupBy(F.col("id").alias(id_column))
            .agg(
                F.expr("map_from_entries(collect_list((place, positions))) AS _erased"),
                F.expr("collect_set(substring_index(place, '/', 1)) AS _columns"),
            )
        )
        redacted_bodies = {
            name: _redacted_body(name, id_column) for name in self.bodies
        }
        joined = lookup_join(self.rows, erased_positions, [id_column])
        return joined.withColumns(redacted_bodies).drop("_erased", "_columns")


def _redacted_body(body: str, id_column: str) -> Column:
    def get_erased_positions(list_name: Column) -> Column:
        return F.try_element_at("_erased", F.concat(F.lit(f"{body}/"), list_name))

    error = F.raise_error(
        F.format_string(f"Cannot rewrite the {body} of row %d", id_column)
    )
    redacted = F.coalesce(without_records(body, get_erased_positions), error)
    return F.when(F.array_contains("_columns", body), redacted).otherwise(F.col(body))


class Erasure:
    """Match erasure requests from :func:`with_person_key` to records across several tables.

    Records in all tables are counted by owner set in one pass, and only those counts are joined
    to the requests.
    """

    def __init__(self, tables: Mapping[str, PersonalDataTable], requests: DataFrame):
        self._holdings, self._requests = tables, requests
        self._owned = {name: table.owned_records() for name, table in tables.items()}
        counts = [
            _census(df).withColumn("table_name", F.lit(name))
            for name, df in self._owned.items()
        ]
        self._census = materialize(reduce(DataFrame.union, counts))
        self._claims = materialize(_claims(self._census, requests))

    def _claims_on(self, name: str) -> DataFrame:
        return self._claims.filter(F.col("table_name") == name)

    def affected_tables(self) -> list[str]:
        """Return the names of the tables that contain records to erase."""
        return sorted(
            name for (name,) in self._claims.select("table_name").distinct().collect()
        )

    def cleaned(self, name: str) -> DataFrame:
        """Return the table with the requested records erased and everything else unchanged."""
        return self._holdings[name].without(self._owned[name], self._claims_on(name))

    def removed(self, name: str) -> DataFrame:
        """Return the records to be erased from the table."""
        return _filter_by_owners(self._owned[name], self._claims_on(name), "left_semi")

    def report(self) -> DataFrame:
        """Count the person's records ``removed`` and the total ``remaining`` per request and table.

        A record matching several requests counts toward each of them, but is deleted only once.
        """
        deltas = (
            self._claims.drop("person")
            .distinct()
            .withColumn("records", -F.col("records"))
        )
        remaining = (
            self._census.unionByName(deltas).groupBy("table_name").sum("records")
        )
        removed = self._claims.groupBy("table_name", "person").agg(
            F.sum("records").alias("own")
        )
        table_requests = self._requests.withColumn(
            "table_name", F.explode(F.lit(list(self._holdings)))
        )
        joined = lookup_join(table_requests, removed, ["table_name", "person"])
        joined = lookup_join(joined, remaining, ["table_name"])
        counts = null_to_zero("own").alias("removed"), null_to_zero(
            "sum(records)"
        ).alias("remaining")
        return joined.select("request_id", "table_name", *counts)

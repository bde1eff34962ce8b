"""Match engaged people and their companies against the CRM.

A CRM row with a non-null name is a candidate for a person if it matches on profile key or full
name. Names are not unique, so the CRM is aggregated to one row per name before joining to avoid
fan-out, except where the candidate pairs themselves are the output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.keys import profile_key
from leadloom.functions.names import account_key, fold_name
from leadloom.functions.times import parse_crm_time, days, whole_days_between
from leadloom.operators.graph import connected_components
from leadloom.operators.ordered import (
    latest,
    running_total,
    with_window_measures,
    next_non_null,
)
from leadloom.operators.records import SOURCES, TIMELINE_ORDER
from leadloom.operators.similarity import similar_texts
from leadloom.operators.skew import find_hot_keys, lookup_join, salted_join
from leadloom.workspace import materialize

# Shorter names are within two edits of too many others to match reliably.
MIN_FUZZY_NAME_LENGTH = 6


def keyed_crm(crm: DataFrame) -> DataFrame:
    """Add ``crm_key``, the profile key derived from each CRM row's URL."""
    return crm.withColumn("crm_key", profile_key("crm_url"))


def _matchable_crm_rows(crm: DataFrame) -> DataFrame:
    return keyed_crm(crm.filter("crm_name IS NOT NULL"))


def _distinct_matchable_crm_rows(crm: DataFrame) -> DataFrame:
    return _matchable_crm_rows(crm).select("crm_id", "crm_key", "crm_name").distinct()


def with_crm_match(people: DataFrame, crm: DataFrame) -> DataFrame:
    """Add each person's CRM candidate with the lowest id, and the ``match_rule`` that found it.

    Rows without a CRM id yet still match, but rank after all rows that have one.
    """
    best_candidate = F.expr(
        "min(struct(crm_id IS NULL AS unnumbered, crm_id, crm_name, crm_url, org_name, add_time))"
    )
    crm_rows = _matchable_crm_rows(crm)
    by_key = crm_rows.groupBy(F.expr("crm_key AS profile_key")).agg(
        best_candidate.alias("_by_key")
    )
    by_name = crm_rows.groupBy(F.expr("crm_name AS full_name")).agg(
        best_candidate.alias("_by_name")
    )
    return (
        lookup_join(people.join(by_key, "profile_key", "left"), by_name, ["full_name"])
        .withColumn("_best", F.least("_by_key", "_by_name"))
        .selectExpr(
            "*",
            "_best.*",
            """CASE WHEN _best = _by_key THEN 'key'
                    WHEN _best IS NOT NULL THEN 'name' END AS match_rule""",
        )
        .drop("_by_key", "_by_name", "_best", "unnumbered")
    )


def with_crm_presence(people: DataFrame, crm: DataFrame) -> DataFrame:
    """Add ``in_crm``: whether :func:`with_crm_match` would find a match for the person."""
    crm_rows = _matchable_crm_rows(crm)
    keys = crm_rows.selectExpr("crm_key AS profile_key", "true AS _by_key").distinct()
    names = crm_rows.selectExpr("crm_name AS full_name", "true AS _by_name").distinct()
    return (
        lookup_join(people.join(keys, "profile_key", "left"), names, ["full_name"])
        .withColumn("in_crm", F.expr("coalesce(_by_key, _by_name, false)"))
        .drop("_by_key", "_by_name")
    )


def with_account_presence(people: DataFrame, crm: DataFrame) -> DataFrame:
    """Add ``account_in_crm``: whether the person's company name has an exact match in the CRM."""
    accounts = crm.filter("org_name <> ''").selectExpr(
        "org_name AS company_name", "true AS account_in_crm"
    )
    return lookup_join(people, accounts.distinct(), ["company_name"]).fillna(
        False, "account_in_crm"
    )


def candidate_pairs(people: DataFrame, crm: DataFrame) -> DataFrame:
    """Return all (person, CRM row) pairs that match ``by_key`` or ``by_name``.

    Uses two equi-joins, because a single join on "key or name" would compare all pairs.
    """
    crm_rows = _distinct_matchable_crm_rows(crm)
    named_people = people.filter("full_name IS NOT NULL")
    named_crm = crm_rows.withColumnRenamed("crm_name", "full_name")
    people_hot_keys, crm_hot_keys = (
        find_hot_keys(df, ["full_name"]) for df in (named_people, named_crm)
    )
    name_matches = salted_join(
        named_people, named_crm, people_hot_keys, "inner", crm_hot_keys
    ).selectExpr(
        "profile_key", "crm_id", "profile_key <=> crm_key AS by_key", "true AS by_name"
    )
    key_only_matches = people.join(
        crm_rows, F.expr("profile_key = crm_key AND NOT full_name <=> crm_name")
    ).selectExpr("profile_key", "crm_id", "true AS by_key", "false AS by_name")
    return name_matches.union(key_only_matches)


def with_ambiguity(pairs: DataFrame) -> DataFrame:
    """Add candidate counts per person and per CRM row, and flag each person's best match."""
    per_person = pairs.groupBy("profile_key").agg(
        F.expr("count(*) AS person_candidates"), F.expr("min(crm_id) AS best_id")
    )
    per_crm_row = pairs.groupBy("crm_id").agg(F.expr("count(*) AS crm_candidates"))
    joined = lookup_join(
        lookup_join(pairs, per_person, ["profile_key"]), per_crm_row, ["crm_id"]
    )
    return joined.selectExpr("* EXCEPT (best_id)", "crm_id = best_id AS is_best")


def fuzzy_matches(
    people: DataFrame, crm: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find the closest CRM row by normalized-name edit distance for people with no exact match."""
    has_min_length = f"length(folded) >= {MIN_FUZZY_NAME_LENGTH}"
    unmatched = materialize(
        with_crm_presence(people, crm)
        .filter("NOT in_crm")
        .select("profile_key", "full_name", fold_name("full_name").alias("folded"))
        .filter(has_min_length)
    )
    crm_names = crm.withColumn("folded", fold_name("crm_name")).filter(has_min_length)
    crm_by_name = crm_names.groupBy(F.expr("folded AS probe")).agg(
        F.expr("min(struct(crm_id, crm_name)) AS lowest"),
        F.expr("count(DISTINCT crm_id) AS ids"),
    )
    similar_names = similar_texts(
        crm_names.selectExpr("folded AS probe"),
        unmatched.selectExpr("folded AS target"),
        max_distance,
    )
    best_matches = (
        lookup_join(similar_names, crm_by_name, ["probe"], "inner")
        .groupBy(F.expr("target AS folded"))
        .agg(
            F.expr("min(struct(distance, lowest)) AS best"),
            F.expr("sum(ids) AS candidates"),
        )
    )
    return lookup_join(unmatched, best_matches, ["folded"], "inner").select(
        "profile_key", "full_name", "best.lowest.*", "best.distance", "candidates"
    )


def find_url_mismatches(people: DataFrame, crm: DataFrame) -> DataFrame:
    """Return CRM rows whose URL matches one person but whose name uniquely matches another.

    Such a row is matched to both people. Names are normalized before comparison.
    """
    named_people = people.withColumn("folded", fold_name("full_name")).filter(
        "folded <> ''"
    )
    unique_names = (
        named_people.groupBy("folded")
        .agg(F.expr("IF(count(*) = 1, min(profile_key), NULL) AS name_key"))
        .filter("name_key IS NOT NULL")
    )
    url_owners = named_people.selectExpr(
        "profile_key AS crm_key", "full_name AS url_name"
    )
    crm_rows = _distinct_matchable_crm_rows(crm).withColumn(
        "folded", fold_name("crm_name")
    )
    return (
        lookup_join(
            lookup_join(crm_rows, unique_names, ["folded"], "inner"),
            url_owners,
            ["crm_key"],
            "inner",
        )
        .filter("name_key <> crm_key")
        .selectExpr("crm_id", "crm_name", "crm_key AS url_key", "url_name", "name_key")
    )


def match_accounts(leads: DataFrame, crm: DataFrame) -> DataFrame:
    """Match lead company names to CRM rows on :func:`account_key` and count the matches."""
    join_key = account_key("company_name").alias("account_key")
    companies = (
        leads.groupBy("company_name")
        .agg(F.expr("count(*) AS lead_rows"))
        .select("company_name", join_key, "lead_rows")
        .filter(r"company_name RLIKE r'[\p{L}\p{M}\p{Nd}]'")
    )
    name_variants = crm.groupBy(F.expr("org_name AS company_name")).agg(
        F.expr("count(DISTINCT crm_id) AS exact_records"),
        F.expr("min(crm_id) AS lowest_id"),
    )
    accounts = name_variants.groupBy(join_key).agg(
        F.expr("sum(exact_records) AS crm_records"),
        F.expr("min_by(company_name, lowest_id) AS org_name"),
    )
    return (
        lookup_join(
            companies.join(name_variants, "company_name", "left"),
            accounts,
            ["account_key"],
        )
        .select(*companies.columns, "crm_records", "exact_records", "org_name")
        .fillna(0, ["crm_records", "exact_records"])
    )


def attribute_touches(
    records: DataFrame, crm: DataFrame, window_days: int = 90
) -> DataFrame:
    """Attribute to each CRM row its person's touches in the ``window_days`` before it was added.

    A touch is a timestamped record. Each lookback window adds start and end markers to the
    person's timeline, and its counts are the difference between the running totals at those
    markers. This avoids a range join between records and CRM rows.
    """
    crm_rows = (
        keyed_crm(crm)
        .select(
            "crm_id",
            F.expr("crm_key AS profile_key"),
            parse_crm_time("add_time").alias("added"),
        )
        .filter("profile_key <> '' AND added IS NOT NULL")
        .distinct()
    )
    window_bounds = F.array(F.col("added") - days(window_days), "added")
    markers = crm_rows.select("*", F.posexplode(window_bounds).alias("closes", "seen"))
    # Markers have a null source_rank, so they sort before records with the same timestamp.
    timeline = records.select("profile_key", "source", *TIMELINE_ORDER).unionByName(
        markers, allowMissingColumns=True
    )
    touch_columns = [f"touches_{label}" for label in SOURCES]
    totals = [
        running_total((F.col("source") == label).cast("int")) for label in SOURCES
    ]
    windowed = with_window_measures(
        timeline,
        ["profile_key"],
        [*TIMELINE_ORDER, "crm_id"],
        source_before=latest("source"),
        touch_after=next_non_null(
            F.expr("IF(closes IS NULL, struct(source, seen), NULL)")
        ),
        **dict(zip(touch_columns, totals)),
    )
    return (
        windowed.filter("closes IS NOT NULL")
        .groupBy("crm_id", "profile_key", "added")
        .agg(
            *[
                F.expr(f"sum(IF(closes = 1, {name}, -{name})) AS {name}")
                for name in touch_columns
            ],
            F.expr(
                "max(IF(closes = 0 AND touch_after.seen < added, touch_after, NULL)) AS first"
            ),
            F.expr("max(IF(closes = 1, source_before, NULL)) AS last_source"),
        )
        .select(
            "crm_id",
            "profile_key",
            *touch_columns,
            F.expr("first.source AS first_source"),
            F.expr("IF(first IS NULL, NULL, last_source) AS last_source"),
            whole_days_between("first.seen", "added").alias("days_to_crm"),
        )
    )


def plan_crm_feed(people: DataFrame, crm: DataFrame) -> DataFrame:
    """Return each reviewed person's existing CRM row, or the row to create if none matches."""
    is_matched = "match_rule IS NOT NULL"
    return with_crm_match(people, crm).selectExpr(
        "profile_key",
        f"IF({is_matched}, 'exists', 'create') AS action",
        "crm_id",
        f"IF({is_matched}, crm_name, coalesce(nullif(full_name, ''), profile_key)) AS crm_name",
        f"IF({is_matched}, crm_url, profile_url) AS crm_url",
        f"IF({is_matched}, org_name, nullif(company_name, '')) AS org_name",
        "decided_at",
    )


def extend_crm(crm: DataFrame, feed: DataFrame) -> DataFrame:
    """Append the feed's new people, leaving their id and creation time for the CRM to assign."""
    new_rows = feed.filter("action = 'create'").select(
        "crm_name", "crm_url", "org_name"
    )
    return crm.unionByName(new_rows, allowMissingColumns=True)


def cluster_identities(people: DataFrame, crm: DataFrame) -> DataFrame:
    """Cluster people and CRM rows into the connected components of :func:`candidate_pairs`.

    When a name occurs in both tables, all people and rows with that name are connected, so they
    are collapsed into one node up front without generating their pairs. The only edges left to
    traverse are the few key matches between different nodes.
    """
    crm_rows = _distinct_matchable_crm_rows(crm).withColumnRenamed(
        "crm_name", "full_name"
    )
    entities = people.select("profile_key", "full_name").unionByName(
        crm_rows, allowMissingColumns=True
    )
    name_overlap = entities.groupBy("full_name").agg(
        F.expr("count(profile_key) > 0 AND count(crm_id) > 0 AS links")
    )
    members = materialize(
        lookup_join(entities, name_overlap.filter("links"), ["full_name"]).selectExpr(
            "profile_key",
            "crm_id",
            "crm_key",
            """CASE WHEN links THEN concat('name:', full_name)
                    WHEN crm_id IS NULL THEN concat('person:', profile_key)
                    ELSE concat('row:', crm_id) END AS node""",
        )
    )
    key_matches = lookup_join(
        members.filter("crm_key IS NOT NULL").selectExpr(
            "crm_key AS profile_key", "node AS src"
        ),
        members.selectExpr("profile_key", "node AS dst"),
        ["profile_key"],
        "inner",
    )
    assignments = lookup_join(
        members, connected_components(key_matches), ["node"]
    ).selectExpr("profile_key", "crm_id", "coalesce(component, node) AS cluster")
    clusters = assignments.groupBy("cluster").agg(
        F.expr("min(profile_key) AS cluster_key"),
        F.expr("count(profile_key) AS cluster_people"),
        F.expr("count(crm_id) AS cluster_crm_records"),
        F.expr("min(crm_id) AS master_crm_id"),
    )
    return lookup_join(
        assignments.filter("profile_key IS NOT NULL"), clusters, ["cluster"]
    ).drop("crm_id", "cluster")

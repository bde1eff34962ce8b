"""Jobs that match engaged people and their companies to the CRM and add new CRM records."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import crm
from leadloom.operators.decisions import latest_decisions
from leadloom.operators.records import timed_records
from leadloom.operators.rollup import person_names, build_rollup
from leadloom.sources.outputs import publish, read_published
from leadloom.sources.tables import read_unsuppressed_engagements, read_tables
from leadloom.workspace import materialize, resolve_output_dir


def _read_people_and_crm(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    engagements, crm_people = read_tables(spark, data_dir, "engagements", "crm_people")
    return person_names(engagements), crm_people


def crm_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each engaged person to their oldest CRM record by profile key or full name."""
    return crm.with_crm_match(*_read_people_and_crm(spark, data_dir)).drop("crm_url")


def crm_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate CRM records per person for manual review of ambiguous matches."""
    people, crm_people = _read_people_and_crm(spark, data_dir)
    return crm.with_ambiguity(
        materialize(crm.candidate_pairs(materialize(people), crm_people))
    )


def crm_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each engaged person and their company exist in the CRM."""
    engagements, leads, crm_people = read_tables(
        spark, data_dir, "engagements", "leads", "crm_people"
    )
    return (
        build_rollup(engagements, leads)
        .transform(crm.with_crm_presence, crm_people)
        .transform(crm.with_account_presence, crm_people)
        .select("profile_key", "company_name", "in_crm", "account_in_crm")
    )


def crm_fuzzy_name_match(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match unmatched people to CRM records, allowing for typos, case and whitespace."""
    return crm.fuzzy_matches(*_read_people_and_crm(spark, data_dir), max_distance)


def crm_url_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CRM records with another person's profile URL and suggest the likely correct person."""
    people, crm_people = _read_people_and_crm(spark, data_dir)
    return crm.find_url_mismatches(materialize(people), crm_people)


def crm_account_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lead companies to CRM organizations, allowing for spelling variants."""
    return crm.match_accounts(*read_tables(spark, data_dir, "leads", "crm_people"))


def crm_touch_attribution(
    spark: SparkSession, data_dir: str, *, window_days: int = 90
) -> DataFrame:
    """Return the pages each person engaged with in the ``window_days`` before entering the CRM."""
    engagements, crm_people = read_tables(spark, data_dir, "engagements", "crm_people")
    return crm.attribute_touches(timed_records(engagements), crm_people, window_days)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transitively matched people and CRM records to find duplicates and false matches."""
    return crm.cluster_identities(*_read_people_and_crm(spark, data_dir))


def nurture_crm_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crm_dir: str | None = None,
) -> DataFrame:
    """Publish a new ``crm_people`` version, adding any missing people marked for cold nurturing.

    Returns the action taken per person. ``crm_dir`` points to a CRM table from a previous run.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    engagements = read_unsuppressed_engagements(spark, data_dir, output_dir)
    leads, crm_people, decisions = read_tables(
        spark, data_dir, "leads", "crm_people", "dispositions"
    )
    if crm_dir:
        crm_people = read_published(spark, crm_dir, crm_people.schema)
    nurture_decisions = latest_decisions(decisions).filter(
        "status = 'nurture_cold' AND profile_key <> ''"
    )
    people = build_rollup(engagements, leads).join(nurture_decisions, "profile_key")
    feed = materialize(crm.plan_crm_feed(people, crm_people))
    publish(crm.extend_crm(crm_people, feed), f"{output_dir}/crm_people")
    return feed

"""Link CRM records to engaged people by name and company, training on records that have a URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import ColumnOrName, empty_to_null
from leadloom.functions.names import account_key, words
from leadloom.models.fitting import with_class_probabilities, with_features
from leadloom.operators.crm import keyed_crm
from leadloom.operators.ordered import keep_first_per_key
from leadloom.operators.records import keyed_records
from leadloom.operators.rollup import summarize_leads
from leadloom.operators.similarity import similar_texts
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize

# Degrees and titles that people add to their names.
TITLES = ("bsc", "dr", "mba", "msc", "phd", "prof")

# Allow an edit distance of one for names up to this length, and two for longer names.
_LETTERS_PER_ERROR = 5

_FEATURES = [
    "distance",
    "distance / length(alias)",
    "int(abbreviated)",
    "int(same_employer)",
    "int(employer IS NULL)",
    "ln(namesakes)",
]


def _normalize_name(name: ColumnOrName) -> Column:
    return F.array_join(F.filter(words(name), lambda word: ~word.isin(*TITLES)), " ")


def _build_aliases(engagements: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the distinct ``alias`` and ``employer`` pairs for each person.

    Each record yields two names (full name and profile key) and two companies (headline and lead).
    Names and companies from different records are never paired.
    """
    profiles = (
        keyed_records(engagements)
        .select("profile_key", "full_name", "occupation")
        .distinct()
    )
    name_in_key = F.regexp_replace("profile_key", r"-[^-]*[0-9][^-]*\z", "")
    headline_company = F.regexp_extract("occupation", "(?s) at (.+)", 1)
    names = F.array(_normalize_name("full_name"), _normalize_name(name_in_key))
    companies = F.array(account_key(headline_company), account_key("company_name"))
    return (
        lookup_join(
            profiles, summarize_leads(leads, columns=["company_name"]), ["profile_key"]
        )
        .select("profile_key", companies.alias("companies"), names.alias("names"))
        .selectExpr("profile_key", "companies", "explode(names) AS alias")
        .selectExpr("profile_key", "alias", "explode(companies) AS employer")
        .distinct()
    )


def _with_split(crm: DataFrame, aliases: DataFrame) -> DataFrame:
    keys = aliases.selectExpr("profile_key AS crm_key", "true AS engaged").filter(
        "crm_key <> ''"
    )
    return lookup_join(keyed_crm(crm.distinct()), keys.distinct(), ["crm_key"]).select(
        "crm_id",
        F.expr("IF(engaged, IF(crm_id % 5 = 0, 'test', 'train'), 'open') AS split"),
        F.expr("IF(engaged, crm_key, NULL) AS url_key"),
        "crm_name",
        empty_to_null(account_key("org_name")).alias("employer"),
    )


def _match_aliases(crm_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fuzzy-match CRM names to aliases, trying both the original and the reversed name order."""
    surname_last = F.regexp_replace("crm_name", r"(?s)\A\s*([^,]+,|\S+)(.*)", "$2 $1")
    name_variants = (
        crm_rows.withColumn("name", F.explode(F.array("crm_name", surname_last)))
        .select("crm_id", "employer", _normalize_name("name").alias("probe"))
        .filter("probe <> ''")
    )
    targets = aliases.filter("alias <> ''").selectExpr("alias AS target").distinct()
    is_short = F.length("probe") <= _LETTERS_PER_ERROR
    short_targets = targets.filter(F.length("target") <= _LETTERS_PER_ERROR + 1)
    probes = name_variants.select("probe").distinct()
    fuzzy_matches = similar_texts(probes.filter(~is_short), targets, 2).union(
        similar_texts(probes.filter(is_short), short_targets, 1)
    )
    matches = fuzzy_matches.filter("distance > 0").union(
        probes.selectExpr("probe", "probe", "0")
    )
    return lookup_join(name_variants, matches, ["probe"], "inner").withColumnRenamed(
        "target", "alias"
    )


def _with_abbreviations(aliases: DataFrame) -> DataFrame:
    """Add ``abbreviated`` first-initial aliases, e.g. "j smith" for "john smith" or "jo smith"."""
    abbreviated = aliases.filter(r"alias RLIKE r'\A\S\S+ '").withColumns(
        {
            "alias": F.regexp_replace("alias", r"\A(\S)\S+", "$1"),
            "abbreviated": F.lit(True),
        }
    )
    return aliases.withColumn("abbreviated", F.lit(False)).union(abbreviated.distinct())


def _build_candidates(crm_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Generate candidates for each CRM row, matching on alias and employer, and on alias alone.

    People with the same alias and features collapse into one candidate with a count, so a common
    name, an initial or a placeholder adds a few rows per CRM row instead of one per person.
    They would all get the same score, so only the smallest key, which wins the tie, is kept.
    """
    candidate_aggs = [
        F.expr("min(profile_key) AS candidate"),
        F.expr("count(*) AS namesakes"),
    ]
    all_aliases = _with_abbreviations(aliases)
    alias_cols = ["alias", "abbreviated"]
    by_alias = (
        all_aliases.drop("employer")
        .distinct()
        .groupBy(*alias_cols)
        .agg(*candidate_aggs)
    )
    by_alias_employer = all_aliases.groupBy(*alias_cols, "employer").agg(
        *candidate_aggs
    )
    matches = materialize(_match_aliases(crm_rows, aliases))
    employer_matches = lookup_join(
        matches, by_alias_employer, ["alias", "employer"], "inner"
    )
    name_matches = lookup_join(matches, by_alias, ["alias"], "inner").selectExpr(
        "*", "false AS same_employer"
    )
    candidates = employer_matches.selectExpr("*", "true AS same_employer").union(
        name_matches
    )
    match_priority = [
        F.desc("same_employer"),
        "abbreviated",
        "distance",
        "namesakes",
        "alias",
    ]
    return keep_first_per_key(candidates, ["crm_id", "candidate"], match_priority)


def link_crm_rows(
    engagements: DataFrame,
    leads: DataFrame,
    crm: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each CRM row's best match as ``predicted_key``, or null if below ``min_confidence``.

    Rows whose URL matches an engaged person provide the ground truth. Those with an id divisible
    by five are held out for testing. URLs are never used as a feature.
    """
    aliases = materialize(_build_aliases(engagements, leads))
    crm_rows = materialize(_with_split(crm, aliases))
    candidates = with_features(
        materialize(
            _build_candidates(crm_rows, aliases)
            .join(
                crm_rows.filter("split = 'train'").select("crm_id", "url_key"),
                "crm_id",
                "left",
            )
            .withColumn("target", F.expr("int(candidate = url_key)"))
        ),
        _FEATURES,
    )
    train_df = candidates.filter("target IS NOT NULL")
    scored = with_class_probabilities(train_df, candidates, 2, penalty=0.01).selectExpr(
        "crm_id",
        "candidate AS predicted_key",
        "round(probabilities[1], 6) AS confidence",
    )
    best_matches = keep_first_per_key(
        scored, ["crm_id"], [F.desc("confidence"), "predicted_key"]
    )
    links = best_matches.filter(F.col("confidence") >= min_confidence)
    return crm_rows.select("crm_id", "split", "url_key").join(links, "crm_id", "left")


def link_quality(links: DataFrame, people: DataFrame, crm: DataFrame) -> DataFrame:
    """Count correct and incorrect test links for the model and an exact-name-match baseline."""
    baseline = people.groupBy(F.expr("full_name AS crm_name")).agg(
        F.expr("min(profile_key) AS baseline_key")
    )
    names = crm.select("crm_id", "crm_name").distinct()
    test_links = links.filter("split = 'test'").join(names, "crm_id")
    return lookup_join(test_links, baseline, ["crm_name"]).selectExpr(
        "count(*) AS test_rows",
        "count_if(predicted_key = url_key) AS right_links",
        "count_if(predicted_key <> url_key) AS wrong_links",
        "count_if(baseline_key = url_key) AS baseline_right_links",
        "count_if(baseline_key <> url_key) AS baseline_wrong_links",
    )

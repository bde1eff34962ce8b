"""Normalize person and company names for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.columns import ColumnOrName

# Legal entity suffixes that are ignored when matching company names.
LEGAL_FORMS = ("bv", "nv", "ltd", "inc", "gmbh")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def fold_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def account_key(company: ColumnOrName) -> Column:
    """Lowercase a company name and strip punctuation and legal suffix: ``Acme B.V.`` -> ``acme``."""
    normalized = F.array_join(words(F.replace(F.lower(company), F.lit("."))), " ")
    return F.regexp_replace(normalized, rf" (?:{'|'.join(LEGAL_FORMS)})\z", "")

"""Supplier labels and text normalization. Case conversion applies to ASCII letters only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

ALL = "All"
UNKNOWN_COUNTRY = "unknown"


def supplier_label() -> Column:
    """Build the dropdown label ``<id> — <name>``, or null if either part is null."""
    return concat(col("supplier_id").cast("string"), lit(" — "), "supplier_name")


def normalize_country_code(country: Column | str) -> Column:
    """Trim and uppercase a country code, returning ``unknown`` if it is null or blank."""
    code = translate(trim(country), ascii_lowercase, ascii_uppercase)
    return when(code != "", code).otherwise(UNKNOWN_COUNTRY)


def normalize_company_name(name: Column | str) -> Column:
    """Trim and lowercase a company name and collapse repeated spaces, so that variants match."""
    return regexp_replace(
        translate(trim(name), ascii_uppercase, ascii_lowercase), " +", " "
    )

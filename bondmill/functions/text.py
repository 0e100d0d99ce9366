"""Cleaning and strict parsing of raw string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_extract,
    regexp_replace,
    when,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's plain ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return empty_to_null(trim_whitespace(text))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A{pattern}\z")


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast trimmed text to ``data_type``; null unless it fully matches and the cast succeeds."""
    padded_pattern = rf"\A{_WHITE_SPACE_PATTERN}*+({pattern}){_WHITE_SPACE_PATTERN}*+\z"
    return empty_to_null(regexp_extract(text, padded_pattern, 1)).try_cast(data_type)


def parse_number(text: Column | str, data_type: str) -> Column:
    """Parse a plain numeric string as an integer or decimal ``data_type``, returning null if invalid.

    Decimals are rounded half away from zero, and values out of the type's range are null.
    """
    return cast_if_matches(
        text,
        DECIMAL_PATTERN if data_type.startswith("decimal") else INTEGER_PATTERN,
        data_type,
    )


def comparable_text(text: Column | str) -> Column:
    """Normalize whitespace, case and Unicode composition for comparison.

    Null and blank values become the empty string. Spark has no NFC normalization function, so
    non-ASCII text is passed to the ICU library that Spark bundles for its collations.
    """
    collapsed = regexp_replace(trim_whitespace(text), f"{_WHITE_SPACE_PATTERN}+", " ")
    lowercased = coalesce(lower(collapsed), lit(""))
    nfc_text = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), lowercased, lit(False)
    )
    return when(octet_length(text) > length(text), nfc_text).otherwise(lowercased)

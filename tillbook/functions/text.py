"""Unicode-aware text cleaning functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; ``trim`` would leave tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace, including between words."""
    return translate(text, WHITE_SPACE, "")


def strip_accents(text: Column | str) -> Column:
    """Apply canonical decomposition (NFD) and remove combining marks.

    Spark has no Unicode normalisation function, so this calls the ICU library bundled with Spark.
    The call is slow and is skipped for ASCII text, which has one byte per character.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    has_non_ascii = octet_length(text) > length(text)
    return coalesce(when(has_non_ascii, regexp_replace(decomposed, r"\p{M}", "")), text)


def fold_case_and_accents(text: Column | str) -> Column:
    """Normalise text for case- and accent-insensitive comparison."""
    return lower(strip_accents(text))

"""Text expressions: loose matching of names and extract cleaning.

Status and category names arrive with varying case, accents and trailing
spaces.  They are matched under Spark's ICU collation
``UNICODE_CI_AI_RTRIM`` (case-insensitive, accent-insensitive, trailing
spaces ignored), which keeps the work inside the JVM and still allows
hash joins and hash aggregation on the collated key.  Identifiers and
state codes stay binary.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Collation for names that must match ignoring case, accents and trailing spaces.
LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"

# Label of the category group for products without an English category name.
UNKNOWN_CATEGORY = "Unknown"

# Order status that marks a completed sale.
DELIVERED = "delivered"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_key(c: str | Column, collation: str = LOOSE_COLLATION) -> Column:
    """The value under the loose collation; use as a join or grouping key."""
    return F.collate(_col(c), collation)


def loose_equals(c: str | Column, literal: str, collation: str = LOOSE_COLLATION) -> Column:
    """``c = literal`` ignoring case, accents and trailing spaces."""
    return loose_key(c, collation) == F.lit(literal)


def is_delivered(status: str | Column = "order_status", collation: str = LOOSE_COLLATION) -> Column:
    return loose_equals(status, DELIVERED, collation)


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes null; white space is kept."""
    return F.nullif(_col(c), F.lit(""))


def flatten_line_breaks(c: str | Column) -> Column:
    """Each CR and each LF becomes one space, so CR LF gives two spaces."""
    return F.translate(_col(c), "\r\n", "  ")


def clean_comment(c: str | Column) -> Column:
    """Review comment cleaning: blanks to null, then line breaks to spaces."""
    return flatten_line_breaks(blank_to_null(c))


def name_form(c: str | Column, inner_spaces: bool = False) -> Column:
    """Spelling-free form of a place or category name.

    Canonical decomposition with combining marks removed, lower case,
    surrounding white space trimmed and inner runs collapsed to one space;
    with ``inner_spaces`` only trailing spaces are removed.
    Spark has no Unicode normalisation function, so this one step runs as
    an Arrow-batched pandas UDF; callers apply it to distinct spellings.
    The UDF body is a closure, so it ships to the workers by value.
    """

    def forms(values: pd.Series) -> pd.Series:
        def one(value: str) -> str:
            decomposed = unicodedata.normalize("NFD", value)
            unmarked = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
            return unmarked.lower().rstrip(" ") if inner_spaces else " ".join(unmarked.lower().split())

        return values.map(one, na_action="ignore")

    return F.pandas_udf(forms, T.StringType())(_col(c))

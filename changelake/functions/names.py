"""Helpers for table, column and field names."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, nullif, translate, when

# Word separators, and the fallback for names that are empty after sanitization.
_SEPARATORS = re.compile(r"[ \-.]")
_FALLBACK_NAME = "table"


def sanitize_name(name: str) -> str:
    """``name`` as a lower-case identifier: ``Unit Price ($)`` becomes ``unit_price``."""
    words = (re.sub(r"\W", "", word) for word in _SEPARATORS.split(name.lower()))
    return "_".join(words).strip("_") or _FALLBACK_NAME


def sanitize_unique_names(names: Iterable[str]) -> list[str]:
    """Sanitize ``names``, raising ``ValueError`` on collisions, since one name would shadow another."""
    sanitized = [sanitize_name(name) for name in names]
    duplicates = sorted(name for name, count in Counter(sanitized).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several names become {', '.join(duplicates)}")
    return sanitized


def normalize_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` with sanitized column names."""
    return df.toDF(*sanitize_unique_names(df.columns))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or null if there are none."""
    matched_names = [when(conditions[name], name) for name in sorted(conditions)]
    return nullif(concat_ws(",", *matched_names), lit(""))

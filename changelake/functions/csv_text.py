"""Predicates for validating raw CSV records.

Fields are comma-delimited. A field that starts with a double quote extends to the closing quote and may contain
commas, line breaks and doubled quotes. Backslashes, spaces and quotes elsewhere are literal characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def has_balanced_quotes(text: str) -> bool:
    """Check whether a Python string, such as a header, closes all of its quoted fields."""
    return re.fullmatch(_RECORD, text) is not None


def leaves_quote_open(text: Column) -> Column:
    """Check whether ``text`` ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(rf"\A{_RECORD}\z")


def continues_record(line: Column) -> Column:
    """Check whether a line starting inside a quoted field leaves it open, or closes it and leaves another open."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_TEXT}(?:"(?:,{_FIELD})*+,"{_QUOTED_TEXT})?\z'
    )


def closes_record(line: Column) -> Column:
    """Check whether a line starting inside a quoted field ends it with a closing quote and leaves no other open."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def is_self_delimiting(record: Column) -> Column:
    """Check whether a line reader can find the record boundary: multiline fields must end at their closing quote."""
    field_pattern = (
        rf'(?:"{_QUOTED_TEXT}"(?=,|\z)|"(?:[^"\n]++|"")*+"[^,\n]*+|(?!")[^,\n]*+)'
    )
    return ~(record.contains('"') | record.contains("\n")) | record.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )


def fits_header(text: Column, max_fields: int) -> Column:
    """Check whether ``text`` closes all quoted fields and has at most ``max_fields`` fields."""
    return (
        text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{0,{max_fields - 1}}}+\z")
        if max_fields
        else lit(False)
    )

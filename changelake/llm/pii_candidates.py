"""Extraction of candidate PII spans and their format and context features.

The patterns are written to run in linear time and constant stack space on any input: they use
possessive quantifiers and do not retry inside a run of characters that has just failed to match.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    flatten,
    forall,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from changelake.functions.evaluation import with_value

PII_KINDS = ("email", "ip", "card", "phone", "id_number", "secret")

_CONTEXT_CHARACTERS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).isin(*range(13, 20)), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).isin(*range(9, 16))


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of ``pattern`` in texts that match the cheaper prefilter regex ``needs``.

    Matches that satisfy ``is_certain`` are treated as PII regardless of the model score.
    """

    kind: str
    needs: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    # Email addresses obfuscated to prevent scraping, such as "name [at] host [dot] org".
    CandidateGenerator(
        "email",
        r"[\[(]at[\])]",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)*+",
    ),
    # IPv6 addresses.
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])"
    ),
    # Phone numbers without a country code.
    CandidateGenerator(
        "phone", "[0-9]", r"[(0-9](?<![\w+.(-].)[ ().0-9-]{5,16}[0-9](?![.-]?\w)"
    ),
    CandidateGenerator(
        "id_number",
        "[0-9]",
        r"[0-9](?<![\w.-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![.-]?\w)",
    ),
    # Long tokens containing a digit or a long run of uppercase letters.
    CandidateGenerator(
        "secret",
        "[0-9A-Z](?:(?<=[0-9])|[A-Z]{7})",
        r"(?<![\w-])(?=[\w-]{16})(?=[\w-]*?(?:[0-9]|[A-Z]{8}))[\w-]++",
    ),
    # Values in key-value assignments.
    CandidateGenerator("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"'=:,;&<>]{6,}+"""),
)

# Character classes whose counts within a span are used as features.
_COUNTED_CHAR_CLASSES = ("0-9", "a-z", "A-Z", " ", ".", "-", ":", "/")

_FORMAT_PATTERNS = (
    r"^\p{XDigit}+$",
    r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4})\b",
    r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
    r"^\(?0[0-9]",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^[0-9]{4}(?:[ -][0-9]{4}){3}$",
    r"::|\p{XDigit}{3}:",
    r"[\[(]at[\])].*(?:\.|[\[(]dot[\])])",
    # Access key prefixes used by common services.
    r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[_-]|xox[abp]-)",
)

# Context features, matched against the text immediately before a span.
_CONTEXT_PATTERNS = (
    r"(?iu)\b(?:phone|t[eé]l|t[eé]l[eé]phone|telefon|tel[eé]fono|mobile|cell|fax|call|whatsapp)\b[^\n0-9]*$",
    r"(?i)\b(?:card|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta)\b[^\n0-9]*$",
    r"(?i)\b(?:ssn|social security|taxpayer|tax id|passport|national id)\b[^\n0-9]*$",
    r"(?iu)(?:password|passwd|pwd|passwort|contraseña|secret|token|key|bearer|credentials?)(?: is)?\W*$",
    r"(?i)\b(?:order|invoice|isbn|sku|serial|tracking|version|build|commit|sha\d*|md5|checksum|total)\b[^\n0-9]*$",
    r"""[=:] ?["']?$""",
    r"[$€£#] ?$",
)
_UNIT_SUFFIX_PATTERN = r"(?i)^ ?(?:[%€]|(?:eur|usd|km|kg|ms|bytes|people|views)\b)"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, using doubling for O(n log n) work instead of O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(values))) - 1)
        return aggregate(exponents, values.cast("array<int>"), scan_step)

    return with_value(values, scan)


def extract_candidates(text: Column) -> Column:
    """Return the candidate spans in a non-null text: ``kind``, ``start``, ``end``, ``is_certain`` and ``features``.

    Offsets are zero-based and count code points, and ``end`` is exclusive. Spans from different generators may overlap.
    """

    def to_candidate(match: Column) -> Column:
        return struct(
            *[
                match[name].alias(name)
                for name in ("kind", "start", "end", "is_certain")
            ],
            _extract_features(match),
        )

    matches = [
        when(text.rlike(generator.needs), _matches(text, generator, i))
        for i, generator in enumerate(CANDIDATE_GENERATORS)
    ]
    return transform(flatten(array_compact(array(matches))), to_candidate)


def _matches(
    text: Column, generator: CandidateGenerator, generator_index: int
) -> Column:
    """Return a generator's matches with their offsets and surrounding context.

    Spark's regex extraction returns no offsets, so they are derived from the match and gap lengths.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(end: Column, i: Column) -> Column:
            return struct(
                lit(generator_index).alias("generator"),
                lit(generator.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(values[i]).alias("is_certain"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                substring(gaps[i + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_match)

    values = regexp_extract_all(text, lit(generator.pattern), 0)
    return with_value(
        struct(values.alias("values"), split(text, generator.pattern).alias("gaps")),
        locate_matches,
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]
    counts = [
        length(regexp_replace(value, f"[^{char_class}]+", ""))
        for char_class in _COUNTED_CHAR_CLASSES
    ]
    flags = [
        *map(value.rlike, _FORMAT_PATTERNS),
        *map(match["before"].rlike, _CONTEXT_PATTERNS),
        match["after"].rlike(_UNIT_SUFFIX_PATTERN),
    ]
    features = [
        match["generator"],
        length(value),
        *counts,
        *[flag.cast("int") for flag in flags],
    ]
    return array(features).alias("features")

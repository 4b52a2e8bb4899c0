"""Synthetic training data for the PII detector, for users without annotated texts.

Each example is a phrase template filled with one generated value: either PII or a hard negative.
"""

from __future__ import annotations

import json
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)

# Each of these placeholders in a format is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "%": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}


class _TemplateFamily(NamedTuple):
    """Template ``phrases`` and the value ``formats`` that can fill their ``{}``. ``kind`` is None for negatives."""

    kind: str | None
    phrases: tuple[str, ...]
    formats: tuple[str, ...]


_GENERIC_PHRASES = (
    "{}",
    "and then {} was there",
    "It is {}.",
    "see {}, too",
    "Details: {}",
    "one\n{}\ntwo",
)
_PHONE_PHRASES = (
    "Phone: {}",
    "call me at {} today",
    "Tel. {}",
    "Telefon {}",
    "my mobile is {}.",
    "fax {}",
    "teléfono: {}",
)
_CARD_PHRASES = (
    "card number {}",
    "Visa: {}",
    "my credit card is {}.",
    "Kreditkarte {}",
    "tarjeta {}",
)
_ID_PHRASES = (
    "SSN: {}",
    "social security number {}",
    "tax id {}",
    "my passport is {}.",
)
_SECRET_ASSIGNMENT_PHRASES = (
    "password={}",
    "Password: {}",
    'token = "{}"',
    "api_key={}&x",
    "secret: '{}'",
    "DB_PASSWD={}",
)
_TOKEN_PHRASES = ("Bearer {}", "the token is {} now", "use the key {}")
_REFERENCE_PHRASES = (
    "order {}",
    "Invoice: {}",
    "ISBN {}",
    "serial number {}",
    "tracking {}",
    "ticket #{}",
    "sku={}",
)
_QUANTITY_PHRASES = ("total {} EUR", "${}", "{} bytes", "about {} people", "{} km away")
_RELEASE_PHRASES = (
    "version {}",
    "commit {}",
    "sha256: {}",
    "build={}",
    "md5 {}",
    "checksum: {}",
)
_SETTING_PHRASES = (
    "name={}",
    "Note: {} follows",
    'class="{}"',
    "color: {};",
    "lang = '{}'",
    "https:{}",
    "id={}&x",
)

_AMERICAN_PHONES = ("(###) ###-####", "###-###-####", "###.###.####")
_LOCAL_PHONES = (
    "0## #### ####",
    "0# ## ## ## ##",
    "0### #######",
    "### ### ###",
    "##########",
    "###-####",
)
_LONG_NUMBERS = ("#### #### #### ####", "####-####-####-####", "#" * 16, "#" * 15)
_NUMBERS = (
    "##",
    "####",
    "#" * 7,
    "#" * 9,
    "#" * 10,
    "#" * 13,
    "###-#-##-######-#",
    "### ### ###",
    "##-#####",
)
_AMOUNTS = (
    "# ### ###",
    "#.###.###",
    "######.##",
    "#.#######",
    "#" * 9,
    "## ## ## ##",
    "#### #### ####",
)
_DATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#-2#-20##",
    "19##-20##",
    "(19##-20##)",
    "1#:3#:0#",
    "20##-0#-2# 1#:0#",
)
_VERSIONS = ("#.##.###", "##.#.####.###", "#.#", "9##.3##.#.##")
_HASHES = (
    "%" * 16,
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)
_NAMES = (
    "~" * 6,
    "~" * 11,
    "~~~~-~~~~~~-~~~-20##",
    "~~~~~_~~~~~~~_~~#",
    "^" * 17,
    "//~~~~~.org/~~~~/##",
    "~~~~##",
)
_KEYS = (
    "AKIA" + "^" * 16,
    "ghp_" + "*" * 36,
    "sk-" + "*" * 32,
    "AIza" + "*" * 35,
    "xoxb-" + "#" * 11 + "-" + "*" * 24,
)
_TOKENS = ("%" * 18, "%" * 32, "%" * 40, "*" * 20, "*" * 44)

_FAMILIES = (
    _TemplateFamily(
        "email",
        _GENERIC_PHRASES,
        (
            "~~~~ [at] ~~~~~~ [dot] org",
            "~~~.~~~~~(at)~~~~.com",
            "~~~~~##[at]~~~~~[dot]net",
        ),
    ),
    _TemplateFamily(
        "ip",
        _GENERIC_PHRASES,
        (
            "%%%%:" * 7 + "%%%%",
            "2001:%%%::%%:%",
            "fe80::%%%%:%%%:%%%%:%%%%",
            "2a0#:%%%%:%:%%::#",
        ),
    ),
    _TemplateFamily("card", _CARD_PHRASES, _LONG_NUMBERS),
    _TemplateFamily("phone", _GENERIC_PHRASES, _AMERICAN_PHONES),
    _TemplateFamily("phone", _PHONE_PHRASES, _AMERICAN_PHONES + _LOCAL_PHONES),
    _TemplateFamily("id_number", _GENERIC_PHRASES, ("###-##-####",)),
    _TemplateFamily("id_number", _ID_PHRASES, ("###-##-####", "### ## ####", "#" * 9)),
    _TemplateFamily(
        "secret", _GENERIC_PHRASES + _SECRET_ASSIGNMENT_PHRASES + _TOKEN_PHRASES, _KEYS
    ),
    _TemplateFamily(
        "secret", _SECRET_ASSIGNMENT_PHRASES, (*_TOKENS, "*" * 8, "~~~~~~##!", "~" * 9)
    ),
    _TemplateFamily("secret", _TOKEN_PHRASES, _TOKENS),
    _TemplateFamily(None, _GENERIC_PHRASES, ("~~~~ (at) ~~~~~", "~~~ [at] ~~~")),
    _TemplateFamily(None, _GENERIC_PHRASES, _NUMBERS + _LONG_NUMBERS),
    _TemplateFamily(
        None, _GENERIC_PHRASES + _PHONE_PHRASES + _CARD_PHRASES, _DATES + ("##", "####")
    ),
    _TemplateFamily(None, _GENERIC_PHRASES + _QUANTITY_PHRASES, _AMOUNTS),
    _TemplateFamily(None, _GENERIC_PHRASES + _RELEASE_PHRASES, _VERSIONS + _HASHES),
    _TemplateFamily(None, _GENERIC_PHRASES + _SETTING_PHRASES, _NAMES),
    _TemplateFamily(None, _SETTING_PHRASES, _NUMBERS + _HASHES),
    _TemplateFamily(
        None,
        _REFERENCE_PHRASES,
        (*_NUMBERS, *_LONG_NUMBERS, "###-###-####", "###-##-####"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, each with ``kind``, ``start`` and ``end``."""

    def random_choice(options: Column, *salt: Column) -> Column:
        return get(
            options, pmod(xxhash64("id", lit(seed), *salt), size(options)).cast("int")
        )

    def fill_placeholder(char: Column, i: Column) -> Column:
        return coalesce(random_choice(split(alphabets[char], ""), i), char)

    alphabets = from_json(lit(json.dumps(_ALPHABETS)), "map<string, string>")
    families = lit(json.dumps([family._asdict() for family in _FAMILIES]))
    families = from_json(
        families,
        "array<struct<kind: string, phrases: array<string>, formats: array<string>>>",
    )
    samples = spark.range(count).select("id", inline(array(random_choice(families))))
    samples = samples.select(
        "kind",
        split(random_choice(col("phrases"), lit("phrase")), r"\{\}").alias("around"),
        array_join(
            transform(
                split(random_choice(col("formats"), lit("format")), ""),
                fill_placeholder,
            ),
            "",
        ).alias("value"),
    )
    span_expr = "named_struct('kind', kind, 'start', length(around[0]), 'end', length(around[0] || value))"
    return samples.selectExpr(
        "around[0] || value || around[1] as text",
        f"if(kind is null, array(), array({span_expr})) as spans",
    )

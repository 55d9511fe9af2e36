"""Parsing of raw string columns: missing values, numbers, timestamps and tokens.

Helpers that are applied to dozens of columns take a column name and build a single SQL
expression to keep query plan construction cheap.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    lit,
    ltrim,
    pmod,
    regexp_replace,
    split,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

# Strings treated as missing values. Matching is case-sensitive because NONE is a valid label.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WILDCARD = "<*>"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

# Avoid ranges in character classes so the JVM can match with one table lookup per character.
_DECIMAL_ALPHABET = r"\A[0123456789.eE+\- \t\n\x0B\f\r]++\z"
_EPOCH_SECONDS = r"\A\d{1,10}\z"
_EPOCH_MILLISECONDS = r"\A\d{13}\z"
_ONLY_PLAIN_SPACES = r"\A(?:[ -~]++|(?U:\S))*+\z"
_SPACE_AND_TOKEN_WITH_DIGIT = r" [^ 0123456789]*+\d[^ ]*+"


def or_null(name: str) -> Column:
    """Replace missing-value markers with null."""
    return expr(f"CASE WHEN `{name}` NOT IN ({_MARKER_LIST}) THEN `{name}` END")


def fill_missing_text(name: str) -> Column:
    """Replace nulls and missing-value markers with an empty string."""
    return expr(f"CASE WHEN `{name}` NOT IN ({_MARKER_LIST}) THEN `{name}` ELSE '' END")


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def number(name: str) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    A plain cast would also accept ``1d``, ``0x1p3`` and ``Infinity``. Adding ``value - value``
    turns an overflow into NaN, which then becomes null.
    """
    value = f"CASE WHEN `{name}` RLIKE r'{_DECIMAL_ALPHABET}' THEN try_cast(`{name}` AS DOUBLE) END"
    return expr(f"nanvl({value} - {value} + {value}, CAST(NULL AS DOUBLE))")


def time_unit(name: str) -> Column:
    """Infer the epoch unit: ``s`` for up to 10 digits, ``ms`` for exactly 13, otherwise null."""
    digits = trim_whitespace(name)
    return when(digits.rlike(_EPOCH_SECONDS), "s").when(
        digits.rlike(_EPOCH_MILLISECONDS), "ms"
    )


def event_time(name: str) -> Column:
    """Parse epoch seconds or milliseconds as a timestamp, returning null if invalid."""
    digits = trim_whitespace(name)
    epoch = digits.try_cast("long")
    return when(digits.rlike(_EPOCH_SECONDS), timestamp_seconds(epoch)).when(
        digits.rlike(_EPOCH_MILLISECONDS), timestamp_millis(epoch)
    )


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor ``timestamp`` to its epoch-aligned period, regardless of the session time zone."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch, lit(seconds)))


def has_tokens(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def normalize_whitespace(name: str) -> Column:
    """Collapse runs of Unicode whitespace into single spaces and trim the result.

    Nearly all messages are already normalized, and checking is much cheaper than replacing.
    """
    return expr(
        rf"""trim(IF(`{name}` RLIKE r'{_ONLY_PLAIN_SPACES}' AND NOT contains(`{name}`, '  '),
                     `{name}`, regexp_replace(`{name}`, r'(?U)\s+', ' ')))"""
    )


def tokenize(name: str) -> Column:
    """Split non-blank text into whitespace-delimited tokens."""
    return split(normalize_whitespace(name), " ")


def apply_masks(text: Column, masks: Iterable[Sequence[str]]) -> Column:
    """Apply the masks in order, replacing each pattern's matches with its literal replacement."""
    for pattern, replacement in masks:
        text = regexp_replace(text, pattern, re.sub(r"[\\$]", r"\\\g<0>", replacement))
    return text


def masked(normalized_text: Column) -> Column:
    """Replace tokens containing a digit with the wildcard; expects normalized whitespace."""
    padded = concat(lit(" "), normalized_text)
    return ltrim(regexp_replace(padded, _SPACE_AND_TOKEN_WITH_DIGIT, f" {WILDCARD}"))


def signature(name: str) -> Column:
    """Normalize whitespace and mask tokens that contain a digit."""
    return masked(normalize_whitespace(name))

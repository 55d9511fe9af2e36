"""Detect and redact credentials, including those under nested encoding and compression."""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faultsift.llm.arrays import struct_array
from faultsift.llm.decoding import ENCODED_HINT, Unwrapping
from faultsift.llm.frames import (
    make_temp_column_name,
    sanitize_text,
    with_text_results,
    with_text_struct,
)
from faultsift.llm.spans import replace_spans

# Limit on decoded characters per text: a fixed budget plus an allowance per input character.
DECODE_BUDGET_CHARS = 32 << 20
DECODE_BUDGET_PER_CHAR = 16

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Maps each kind to a pattern that captures the secret and the minimum length of the capture.
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT + "([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    "access": (re.compile("(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

OPAQUE = "opaque"
KINDS = (*_PATTERNS, OPAQUE)

_PREFILTER_PATTERN = "|".join(
    (*(pattern.pattern for pattern, _ in _PATTERNS.values()), ENCODED_HINT)
)
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_SECRET_FIELDS = {
    "kind": pa.string(),
    **_SPAN_FIELDS,
    "encodings": pa.list_(pa.string()),
}


class Secret(NamedTuple):
    """A detected secret: its kind, code point span in the original text and encoding layers."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...] = ()


def find_secrets(
    text: str, decoded_chars: int = DECODE_BUDGET_CHARS, with_names: bool = False
) -> list[Secret]:
    """Return the secrets in a text and all its decoded layers, sorted by start, kind and end."""
    encodings_by_span: dict[tuple[str, int, int], tuple[str, ...]] = {}
    layers = Unwrapping(text, decoded_chars + DECODE_BUDGET_PER_CHAR * len(text))
    for layer in layers:
        for kind, (pattern, min_length) in _PATTERNS.items():
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    span = layer.origin(*match.span(0 if with_names else 1))
                    encodings_by_span.setdefault((kind, *span), layer.encodings())
    secrets = [
        Secret(*span, encodings) for span, encodings in encodings_by_span.items()
    ]
    secrets += [Secret(OPAQUE, *span) for span in layers.opaque]
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def scan_secrets(
    docs: DataFrame, decoded_chars: int = DECODE_BUDGET_CHARS, with_names: bool = False
) -> DataFrame:
    """Scan each full ``text`` and add a ``secrets`` array of (kind, start, end, encodings).

    The kinds are ``assign`` (a value of 6 or more characters assigned to a password, secret, token
    or API key), ``access`` (an access key id) and ``hex`` (24 or more lowercase hex digits). Spans
    are end-exclusive code point offsets into the original text. A secret found by decoding lists
    the ``encodings`` removed, and its span covers the encoded runs that contain it; compression
    counts as part of the enclosing base64. Content that would exceed the ``decoded_chars`` budget
    is reported as ``opaque``, so nothing is silently skipped. An ``assign`` span covers the value,
    or the whole assignment including the name if ``with_names`` is set.

    Null and empty texts have no secrets. Each row, including duplicates, is scanned independently
    without a shuffle. An existing ``secrets`` column is overwritten.
    """
    find = partial(find_secrets, decoded_chars=decoded_chars, with_names=with_names)
    scan = partial(_scan, find, pa.struct(_SECRET_FIELDS))
    schema = "secrets array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
    return with_text_results(docs, scan, schema, sanitize_text("text"))


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace the spans that ``scan_secrets`` finds with ``marker``, merging overlapping spans.

    No rows are dropped, and ``n_chars`` is updated for redacted texts. Clean, empty and null texts
    and all other columns are unchanged.
    """
    temp_col = make_temp_column_name(docs, "_found")
    scan = partial(_scan, _find_redaction_spans, pa.struct(_SPAN_FIELDS))
    schema = "secrets array<struct<start: int, end: int>>"
    scanned_df = with_text_struct(docs, temp_col, scan, schema, sanitize_text("text"))
    return replace_spans(scanned_df, col(temp_col)["secrets"], marker).drop(temp_col)


def _scan(
    find: Callable[[str], list], element: pa.DataType, texts: pa.Array
) -> pa.StructArray:
    """Run ``find`` only on texts matching an Arrow regex prefilter for secrets or encoded data."""
    findings: list[list] = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        findings[row] = find(texts[row].as_py())
    return struct_array(secrets=pa.array(findings, pa.list_(element)))


def _find_redaction_spans(text: str) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for _, start, end, _ in find_secrets(text):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans

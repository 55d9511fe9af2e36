"""Decode nested encodings in a text while tracking the source offsets of each decoded character.

Layers are processed from a queue. Each decoder creates a new layer from every line it can decode,
until no new layers appear. Layers are deduplicated by content and source span, which breaks cycles
and merges the results of applying the same steps in different orders.
"""

import binascii
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import unquote_plus, unquote_to_bytes

import zstandard

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_PERCENT_PATTERN = "(?:%[0-9A-Fa-f]{2})+"
# A plus is a space in form encoding but a literal elsewhere, so both interpretations are tried.
_FORM_PATTERN = r"(?:%[0-9A-Fa-f]{2}|\+)+"
# JSON, Python and HTML escapes; invisible characters; and full-width ASCII variants.
_UNICODE_PATTERN = (
    r"(?:\\u[0-9A-Fa-f]{4})+|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\[\\/\x22\x27]"
    "|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos);"
    "|[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
# A line-wrapped block (full lines plus a final one), or one sequence long enough to hold a secret.
_BASE64_PATTERN = f"(?<!{_BASE64_CHAR})(?:(?:(?:{_BASE64_CHAR}{{76}}|{_BASE64_CHAR}{{64}})\r?\n)+{_BASE64_CHAR}+|{_BASE64_CHAR}{{16,}})={{0,2}}"

# Prefilter that matches every text with a decodable layer. Unlike a long word, base64 has an
# uppercase letter or a digit after its first character.
ENCODED_HINT = f"{_PERCENT_PATTERN}|{_UNICODE_PATTERN}|{_BASE64_CHAR}{{8}}[A-Z0-9]|{_BASE64_CHAR}[A-Z0-9]{_BASE64_CHAR}{{8}}"

# Budget charged for each decoding step in a layer's trail, so the budget also limits nesting depth.
_STEP_COST = 64

# A newline after a token this long may just be wrapping an encoded block, which must not be split.
_LINE_END = re.compile(r"\n(?<![^ \n]{64}\n)")

_BASE64_HINT = re.compile(".[A-Z0-9]")
_PRINTABLE_RUN = re.compile(rb"[ -~]{12}")
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")

_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)

# Decompressors copy any input past the end of their stream, so feed them small chunks.
_CHUNK_BYTES = 4096


def _decompress_members(new_reader: Callable, packed: bytes, limit: int) -> bytes:
    """Decompress concatenated streams, stopping at ``limit`` output bytes or at corrupt data."""
    content = bytearray()
    offset = 0
    reader = new_reader()
    with suppress(*_DECOMPRESSION_ERRORS):
        while offset < len(packed) and len(content) < limit:
            chunk = packed[offset : offset + _CHUNK_BYTES]
            content += reader.decompress(chunk, limit - len(content))
            offset += len(chunk) - len(reader.unused_data)
            reader = new_reader() if reader.eof else reader
    return bytes(content)


def _decompress_zstd(packed: bytes, limit: int) -> bytes:
    content = bytearray()
    reader = zstandard.ZstdDecompressor().stream_reader(packed)
    with suppress(*_DECOMPRESSION_ERRORS):
        while chunk := reader.read(min(_CHUNK_BYTES, limit - len(content))):
            content += chunk
    return bytes(content)


# Decompressors keyed by magic bytes (gzip and zlib, bzip2, xz, Zstandard).
_DECOMPRESSORS: dict[tuple[bytes, ...], Callable[[bytes, int], bytes]] = {
    (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"): partial(
        _decompress_members, partial(zlib.decompressobj, zlib.MAX_WBITS | 32)
    ),
    (b"BZh",): partial(_decompress_members, bz2.BZ2Decompressor),
    (b"\xfd7zXZ",): partial(_decompress_members, lzma.LZMADecompressor),
    (b"\x28\xb5\x2f\xfd",): _decompress_zstd,
}

# Separators in paths and names are also valid base64, so a match can span several segments.
_AFTER_SEPARATOR = re.compile("[+/](?=(.{8}))")


def _decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard base64, dropping a trailing character that completes no byte."""
    return binascii.a2b_base64(encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "==")


def _decode_archive_after_separator(encoded: str) -> bytes:
    """Decode the base64 after the first separator that is followed by compressed data, if any."""
    magic_prefixes = tuple(chain.from_iterable(_DECOMPRESSORS))
    for separator in _AFTER_SEPARATOR.finditer(encoded):
        if binascii.a2b_base64(separator[1]).startswith(magic_prefixes):
            return _decode_base64(encoded[separator.end() :])
    return b""


def _try_decode_text(content: bytes) -> str | None:
    """Decode bytes as UTF-8, or return None if they are invalid and have no printable ASCII run."""
    text = content.decode(errors="replace")
    return text if "\ufffd" not in text or _PRINTABLE_RUN.search(content) else None


class _SpanMapping(NamedTuple):
    """Mapping from a span of a decoded layer to its source span in the parent layer."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Trail:
    """A layer's lineage: the decoded ``encoding``, its ``edits`` and the parent trail (``above``)."""

    encoding: str
    edits: list[_SpanMapping]
    above: "Trail | None"

    def source(self, offset: int) -> tuple[int, int]:
        """Return the span of the parent layer that produced the character at ``offset``."""
        edit = self.edits[
            bisect_right(self.edits, offset, key=lambda edit: edit.start) - 1
        ]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        return (
            edit.source_end + offset - edit.end,
            edit.source_end + offset - edit.end + 1,
        )


@dataclass(frozen=True)
class Layer:
    """The original text, or some of its lines after one or more decoding steps."""

    text: str
    trail: Trail | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to the original text, expanding it to whole encoded sequences."""
        for step in self._steps():
            start = step.source(start)[0]
            end = step.source(end - 1)[1]
        return start, end

    def encodings(self) -> tuple[str, ...]:
        """Return the encodings that were decoded to produce this layer, outermost first."""
        return tuple(step.encoding for step in self._steps())[::-1]

    def _steps(self) -> Iterator[Trail]:
        step = self.trail
        while step:
            yield step
            step = step.above


class _DecodeBudgetExceeded(Exception):
    """Raised when decoding a sequence would exceed the text's remaining budget."""


class Unwrapping:
    """Iterate over the layers of a text in breadth-first order.

    Decoded layers are limited to ``budget`` characters in total. Spans that would exceed it, such
    as decompression bombs, are listed in ``opaque`` once iteration finishes.
    """

    def __init__(self, text: str, budget: int) -> None:
        self._text, self._budget = text, budget
        self.opaque: set[tuple[int, int]] = set()
        self._decoders = {
            "url": (re.compile(_PERCENT_PATTERN), self._from_percent),
            "form": (re.compile(_FORM_PATTERN), self._from_form),
            "unicode": (re.compile(_UNICODE_PATTERN), self._from_unicode),
            "base64": (re.compile(_BASE64_PATTERN), self._from_base64),
        }

    def __iter__(self) -> Iterator[Layer]:
        pending, seen = deque([Layer(self._text)]), set()
        while pending:
            layer = pending.popleft()
            yield layer
            for encoding in self._decoders:
                for child in self._decoded_lines(layer, encoding):
                    digest = hashlib.blake2b(
                        child.text.encode(errors="replace")
                    ).digest()
                    key = (child.origin(0, len(child.text)), digest)
                    if key not in seen:
                        seen.add(key)
                        self._budget -= len(child.text) + _STEP_COST * len(
                            child.encodings()
                        )
                        pending.append(child)

    def _decoded_lines(self, layer: Layer, encoding: str) -> Iterator[Layer]:
        """Yield a layer for each line with decodable sequences, with all of them decoded."""
        if replacements := list(self._decoded_runs(layer, encoding)):
            line_ends = [
                -1,
                *(match.start() for match in _LINE_END.finditer(layer.text)),
                len(layer.text),
            ]
            for line, group in groupby(
                replacements, key=lambda span: bisect_right(line_ends, span[0])
            ):
                child = _build_decoded_layer(
                    layer, encoding, group, line_ends[line - 1] + 1, line_ends[line]
                )
                if child.text:
                    yield child

    def _decoded_runs(
        self, layer: Layer, encoding: str
    ) -> Iterator[tuple[int, int, str]]:
        pattern, decode = self._decoders[encoding]
        for match in pattern.finditer(layer.text):
            try:
                decoded = decode(match[0])
                if decoded is not None and self._budget <= 0:
                    raise _DecodeBudgetExceeded
            except _DecodeBudgetExceeded:
                self.opaque.add(layer.origin(*match.span()))
            else:
                if decoded is not None:
                    yield *match.span(), decoded

    @staticmethod
    def _from_percent(encoded: str) -> str:
        return unquote_to_bytes(encoded).decode(errors="replace")

    @staticmethod
    def _from_form(encoded: str) -> str | None:
        return unquote_plus(encoded) if "+" in encoded and "%" in encoded else None

    @staticmethod
    def _from_unicode(encoded: str) -> str:
        if encoded.startswith("\\u"):
            return bytes.fromhex(encoded.replace("\\u", "")).decode(
                "utf-16-be", "replace"
            )
        if encoded.startswith("\\"):
            return chr(int(encoded[2:], 16)) if encoded[2:] else encoded[1]
        if encoded.startswith("&"):
            return html.unescape(encoded)
        return (
            ""
            if unicodedata.category(encoded) == "Cf"
            else unicodedata.normalize("NFKC", encoded)
        )

    def _from_base64(self, encoded: str) -> str | None:
        if not _BASE64_HINT.search(encoded):
            return None
        normalized = encoded.translate(_TO_STANDARD_BASE64)
        # A match may start with non-payload characters, such as a path, so try each alignment.
        candidates = (
            _try_decode_text(self._inflated(_decode_base64(normalized[offset:])))
            for offset in range(4)
        )
        full_text = next(filter(None, candidates), None)
        archive_text = _try_decode_text(
            self._inflated(_decode_archive_after_separator(normalized))
        )
        return "\n".join(filter(None, (full_text, archive_text))) or None

    def _inflated(self, content: bytes) -> bytes:
        """Decompress all nested compression layers, stopping if the data decompresses to itself."""
        seen = set()
        while content not in seen:
            seen.add(content)
            magic = next(filter(content.startswith, _DECOMPRESSORS), None)
            if magic is None:
                break
            # Allow half the remaining budget, so that one decompression bomb cannot prevent the
            # rest of the text from being decoded.
            limit = max(self._budget, 0) // 2
            decompressed = _DECOMPRESSORS[magic](content, limit + 1)
            self._budget -= len(decompressed)
            if len(decompressed) > limit:
                raise _DecodeBudgetExceeded
            content = decompressed or content
        return content


def _build_decoded_layer(
    layer: Layer,
    encoding: str,
    replacements: Iterable[tuple[int, int, str]],
    offset: int,
    line_end: int,
) -> Layer:
    """Build a layer by applying ``replacements`` to the line from ``offset`` to ``line_end``."""
    parts = []
    edits = [_SpanMapping(0, 0, offset, offset)]
    for start, end, decoded in replacements:
        decoded_start = edits[-1].end + start - offset
        edits.append(
            _SpanMapping(decoded_start, decoded_start + len(decoded), start, end)
        )
        parts += [layer.text[offset:start], decoded]
        offset = end
    return Layer(
        "".join(parts) + layer.text[offset:line_end],
        Trail(encoding, edits, layer.trail),
    )

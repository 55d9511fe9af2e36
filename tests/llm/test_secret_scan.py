"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from collections import Counter
from itertools import product
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from faultsift.llm import decoding
from faultsift.llm.queries import secret_findings
from faultsift.llm.secret_scan import Secret, find_secrets, redact_secrets, scan_secrets
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.cases import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    count_retained_docs,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = {
    "assign": (rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "json": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "html": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "invisible": "\u200b".join,
    "base64": make_compressed_encoder(bytes),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped base64": lambda text: base64.encodebytes(b"." * 50 + text.encode())
    .decode()
    .strip(),
    "gzip": make_compressed_encoder(gzip.compress),
    "zlib in gzip": make_compressed_encoder(
        lambda content: gzip.compress(zlib.compress(content))
    ),
    "bzip2": make_compressed_encoder(bz2.compress),
    "xz": make_compressed_encoder(lambda content: lzma.compress(content, preset=0)),
    "zstd": make_compressed_encoder(zstandard.compress),
}


def reference_scan(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = ["token", "API_key", "to\u212aen", "=", ": ", '"', "é", "\n"]
FRAGMENTS += ["abc", "0" * 12, "AKIA", "Z" * 8]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=500, deadline=None)
def test_plaintext_secrets_match_reference_patterns(text):
    plaintext_spans = [
        secret[:3] for secret in find_secrets(text) if not secret.encodings
    ]
    assert plaintext_spans == reference_scan(text)


def test_redacts_secrets_under_every_pair_of_nested_encodings(spark):
    blobs = [
        outer(inner(ACCESS_KEY))
        for outer, inner in product(ENCODERS.values(), repeat=2)
    ]
    docs_df = make_docs_df(
        spark, enumerate(f"é\U0001f600\nsee ({blob}) ok" for blob in blobs)
    )
    expected = [(i, "é\U0001f600\nsee ([REDACTED]) ok") for i in range(len(blobs))]
    assert count_retained_docs(redact_secrets(docs_df)) == Counter(expected)


def test_spans_map_to_source_offsets_through_partially_encoded_layers():
    text = "x\n?next=" + quote(quote('password: "made/up"', safe=""), safe="") + " y"
    start = text.index("made")
    assert find_secrets(text) == [
        Secret("assign", start, text.rindex("%2522"), ("url", "url"))
    ]
    fullwidth_text = "".join(chr(ord(char) + 0xFEE0) for char in "token=") + "madeup"
    assert find_secrets(fullwidth_text) == [Secret("assign", 6, 12, ("unicode",))]


@pytest.mark.parametrize("field", ['{"password": "madeup1"}', "a b token  =  madeup1"])
def test_decodes_plus_as_space_in_form_encoded_text(field):
    for url_layers, text in [
        (0, quote_plus(field)),
        (1, quote_plus(quote_plus(field))),
    ]:
        (secret,) = find_secrets(text)
        assert text[secret.start : secret.end] == "madeup1"
        assert secret.encodings == ("url",) * url_layers + ("form",)


def test_detects_url_encoded_secret_containing_literal_plus():
    assert find_secrets("token%3Dab+%2Fcd") == [Secret("assign", 8, 16, ("url",))]


@pytest.mark.parametrize("alphabet", [b"+/", b"-_"])
@pytest.mark.parametrize(
    "codec", [gzip, zlib, bz2, lzma, zstandard], ids=lambda codec: codec.__name__
)
def test_scans_compressed_blob_at_end_of_url_path(codec, alphabet):
    for prefix in ("s/", "to/", "get/", "file/", "a/b/state-", "dump_"):
        for content, expected_kinds in [
            (f"{ACCESS_KEY} ", {"access"}),
            ("just some words ", set()),
        ]:
            blob = base64.b64encode(
                codec.compress(content.encode() * 20), alphabet
            ).decode()
            url = f"https://example.com/{prefix}{blob}"
            findings = find_secrets(f"{url} ")
            assert {secret.kind for secret in findings} == expected_kinds
            assert all(blob in url[secret.start : secret.end] for secret in findings)


def test_detects_deeply_nested_secrets_and_repeated_blobs():
    nested = "token%" + "25" * 60 + "3Dmadeup"
    assert find_secrets(nested)[-1] == Secret(
        "assign", len(nested) - 6, len(nested), ("url",) * 61
    )
    blob = ENCODERS["gzip"](ACCESS_KEY)
    assert [secret.start for secret in find_secrets(f"{blob} \n{blob} ")] == [
        0,
        len(blob) + 2,
    ]


@pytest.mark.parametrize(
    "tail", [b"", b"\xff\xfe stray bytes"], ids=["whole", "stray tail"]
)
@pytest.mark.parametrize(
    "codec", [gzip, zlib, bz2, lzma, zstandard], ids=lambda codec: codec.__name__
)
def test_scans_every_member_of_concatenated_archive(codec, tail):
    members = [b"nothing here\n", f"{ACCESS_KEY}\n".encode(), b"", b"token=madeup\n"]
    blob = base64.b64encode(b"".join(map(codec.compress, members)) + tail).decode()
    spans = [secret[:3] for secret in find_secrets(f"{blob} ")]
    assert spans == [("assign", 0, len(blob)), ("access", 0, len(blob))]


def test_decoding_terminates_when_layers_decode_to_themselves(monkeypatch):
    monkeypatch.setattr(
        decoding.Unwrapping, "_from_percent", staticmethod(lambda text: text)
    )
    monkeypatch.setitem(
        decoding._DECOMPRESSORS, (b"SELF",), lambda content, limit: content
    )
    decoder = decoding.Unwrapping(
        "%41\n" + make_compressed_encoder(bytes)("SELF unpacking"), 10**6
    )
    assert [layer.text for layer in decoder][1:] == ["%41", "SELF unpacking"]
    assert not decoder.opaque


def test_reports_decompression_bomb_without_missing_other_secrets():
    bomb = ENCODERS["bzip2"](" " * 5_000_000)
    blob = ENCODERS["gzip"](ACCESS_KEY)
    findings = find_secrets(f"{bomb} {blob}", decoded_chars=100_000)
    assert [secret[:2] for secret in findings] == [
        ("opaque", 0),
        ("access", len(bomb) + 1),
    ]


def test_ignores_benign_and_malformed_encodings():
    corrupt = [
        base64.b64encode(magic[0] + bytes(range(200, 240)))
        for magic in decoding._DECOMPRESSORS
    ]
    benign = [encode("just some words") for encode in ENCODERS.values()]
    malformed = [
        "100%",
        "%ff%fe",
        "\\ud800",
        "\\U0000d800",
        "&#9999999;",
        "\u200b",
        "A" * 17,
    ]
    assert (
        find_secrets("\n".join([*map(bytes.decode, corrupt), *benign, *malformed]))
        == []
    )


def test_sample_corpus_findings_match_reference(spark, corpus, documents):
    findings = {
        row["doc_id"]: row for row in collect_rows(secret_findings(spark, corpus))
    }
    assert len(findings) == len(documents) and any(
        row["spans"] for row in findings.values()
    )
    for document in documents:
        row, spans = findings[document["doc_id"]], reference_scan(
            document["text"], group=0
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["spans"] == serialized_spans
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PATTERNS}
        ) == Counter(s[0] for s in spans)


def test_assignment_findings_start_at_key_name(spark, tmp_path):
    text = f'\U0001f600 Token": "{"ab" * 12}" passwd=short secret%3Dmadeup'
    make_docs_df(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = collect_rows(secret_findings(spark, str(tmp_path)))
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
    assert row["base_sha256"] == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert row["spans"] == "assign:2:35,hex:11:35,assign:50:65"


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_rows_without_secrets_are_unchanged(spark, rows):
    docs_df = make_docs_df(spark, rows)
    assert count_retained_docs(redact_secrets(docs_df)) == Counter(rows)
    scanned_df = scan_secrets(docs_df.withColumn("secrets", lit("mine")))
    assert [row["secrets"] for row in collect_rows(scanned_df)] == [[]] * len(rows)
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_redacts_overlapping_secrets_at_end_of_long_text_with_one_marker(spark):
    text = generate_text(1, 300_000)
    docs_df = make_docs_df(
        spark, [(1, f'{text} token = "{"ab" * 20}.x"'), (2, "clean")]
    )
    redacted_df = redact_secrets(docs_df.withColumn("n_chars", lit(-1)), "_")
    expected = f'{text} token = "_"'
    lengths = {row["text"]: row["n_chars"] for row in collect_rows(redacted_df)}
    assert lengths == {expected: len(expected), "clean": -1}

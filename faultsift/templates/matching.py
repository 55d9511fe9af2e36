"""Match log messages against a frozen template model."""

import json
import zlib
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)

from faultsift.functions.text import WILDCARD, tokenize, apply_masks
from faultsift.operators.columns import with_pushdown_barrier, split_codegen_methods
from faultsift.operators.skew import find_hot_keys, salted_join
from faultsift.session import materialize
from faultsift.settings import Masks

NO_TEMPLATE_ID = -1

# Models within these limits are inlined in the query plan; larger ones use a shuffle join.
MAX_INLINE_TEMPLATES = 2_048
MAX_INLINE_TEMPLATE_BYTES = 32 << 10
MAX_INLINE_MODEL_BYTES = 2 << 20

# Shapes up to this length are unrolled token by token, which generates faster code.
_MAX_UNROLLED_TOKENS = 24

_KEYS_PER_BUCKET = 4

# When several templates match, the one whose struct sorts first is selected.
_MATCH_TYPE = "struct<literals: int, template_id: bigint, unknown: boolean>"


class TemplateMatcher:
    """Selects each message's matching template with the most wildcards, breaking ties by lowest id.

    A template's *shape* marks each position as literal (``x``) or wildcard (``*``), and its *key*
    is its literal tokens. A message matches if and only if its tokens at the literal positions
    produce that key. Models have few shapes per length, so matching takes a few hash lookups
    regardless of the number of templates.

    ``templates`` requires ``template_id`` and ``template`` columns. ``known_ids`` requires
    ``template_id``; if omitted, every template is known. Both are read once at construction, so
    later changes don't affect a job. ``masks`` must be the masks the model was trained with, and
    are applied to messages before matching.
    """

    def __init__(
        self,
        templates: DataFrame,
        known_ids: DataFrame | None = None,
        masks: Masks = (),
    ) -> None:
        self._masks = masks
        known_flags = (templates if known_ids is None else known_ids).selectExpr(
            "template_id", "1 known"
        )
        markers_sql = f"transform(_tokens, token -> IF(token = '{WILDCARD}', '*', 'x'))"
        entries = (
            templates.select("template_id", tokenize("template").alias("_tokens"))
            .selectExpr("*", f"array_join({markers_sql}, '') AS _shape")
            .join(known_flags, "template_id", "left")
            .selectExpr(
                "_shape",
                f"{_key_sql('_shape')} AS _key",
                f"""CAST(struct(length(replace(_shape, '*')), template_id, known IS NULL)
                    AS {_MATCH_TYPE}) AS _choice""",
            )
        )
        inline_entries = _collect_if_small(entries)
        self._inline = (
            None if inline_entries is None else _inline_best_match(inline_entries)
        )
        self._entries = materialize(entries) if inline_entries is None else None

    def match(self, lines: DataFrame) -> DataFrame:
        """Add ``template_id`` and ``is_novel`` to lines with a trimmed ``log_message``.

        Unmatched messages get ``NO_TEMPLATE_ID``. A message is novel if it is unmatched or its
        template isn't known. Empty messages get a null id and aren't novel. Match streaming input
        one micro-batch at a time.
        """
        if self._inline is None:
            matched = self._join_choice(lines)
        else:
            matched = with_pushdown_barrier(
                self._with_tokens(lines), "_choice", self._inline
            )
        return matched.selectExpr(
            *(f"`{name}`" for name in lines.columns),
            f"IF(log_message = '', NULL, nvl(_choice.template_id, {NO_TEMPLATE_ID})) AS template_id",
            "log_message != '' AND nvl(_choice.unknown, true) AS is_novel",
        )

    def _with_tokens(self, lines: DataFrame) -> DataFrame:
        lines = lines.withColumn(
            "_masked", apply_masks(col("log_message"), self._masks)
        )
        return with_pushdown_barrier(lines, "_tokens", tokenize("_masked"))

    def _join_choice(self, lines: DataFrame) -> DataFrame:
        """Match each distinct message once, then join the best match back to its lines."""

        def join_with_salting(
            df: DataFrame, lookup_df: DataFrame, *join_keys: str
        ) -> DataFrame:
            hot_keys = find_hot_keys(df, join_keys)
            return salted_join(
                df, lookup_df, join_keys, "inner", hot=hot_keys, spread_by="log_message"
            )

        messages = materialize(
            self._with_tokens(lines.select("log_message").distinct())
        )
        shapes = self._entries.select(
            "_shape", F.length("_shape").alias("_length")
        ).distinct()
        message_shapes = join_with_salting(
            messages.withColumn("_length", size("_tokens")), shapes, "_length"
        )
        message_keys = message_shapes.selectExpr(
            "log_message", "_shape", f"{_key_sql('_shape')} AS _key"
        )
        matches = join_with_salting(
            materialize(message_keys), self._entries, "_shape", "_key"
        )
        best_matches = matches.groupBy("log_message").agg(
            F.min("_choice").alias("_choice")
        )
        hashed_lines = lines.withColumn("_row", xxhash64(*lines.columns))
        hot_keys = find_hot_keys(lines, ["log_message"])
        return salted_join(
            hashed_lines,
            best_matches,
            ["log_message"],
            "left",
            hot=hot_keys,
            spread_by="_row",
        )


def match_lines(lines: DataFrame, matcher: TemplateMatcher | None) -> DataFrame:
    """Match lines to templates. Without a matcher, ``template_id`` is null and no line is novel."""
    if matcher is not None:
        return matcher.match(lines)
    return lines.withColumns(
        {"template_id": lit(None).cast("long"), "is_novel": lit(False)}
    )


def _collect_if_small(entries: DataFrame) -> list[Row] | None:
    """Collect the model's entries with a bounded fetch, or return None if too large to inline."""
    within_limit = octet_length(concat("_shape", "_key")) <= MAX_INLINE_TEMPLATE_BYTES
    collected = entries.select(when(within_limit, struct("*"))).take(
        MAX_INLINE_TEMPLATES + 1
    )
    rows = [row for (row,) in collected]
    if len(rows) > MAX_INLINE_TEMPLATES or None in rows:
        return None
    total_bytes = sum(len(shape) + len(key.encode()) for shape, key, _ in rows)
    return rows if total_bytes <= MAX_INLINE_MODEL_BYTES else None


def _key_sql(shape_sql: str) -> str:
    markers_sql = f"split({shape_sql}, '')"
    literals_sql = f"zip_with(_tokens, {markers_sql}, (token, mark) -> IF(mark = 'x', token, NULL))"
    return f"array_join({literals_sql}, ' ')"


def _inline_best_match(entries: Sequence[Row]) -> Column:
    """Build the best-match expression for ``_tokens``, using one constant hash table per shape."""
    tables_by_length = defaultdict(lambda: defaultdict(dict))
    for shape, key, candidate in sorted(entries):
        tables_by_length[len(shape)][shape].setdefault(key, candidate.asDict())

    def build_lookup_sql(shape: str, table: dict) -> str:
        literals_sql = "".join(
            f", _tokens[{position}]"
            for position, marker in enumerate(shape)
            if marker == "x"
        )
        should_unroll = len(shape) <= _MAX_UNROLLED_TOKENS
        key_sql = (
            f"concat_ws(' '{literals_sql})" if should_unroll else _key_sql(f"'{shape}'")
        )
        # Spark map lookups are linear scans, so hash the keys into small buckets.
        buckets = [{} for _ in range(-(-len(table) // _KEYS_PER_BUCKET))]
        for entry_key, candidate in table.items():
            buckets[zlib.crc32(entry_key.encode()) % len(buckets)][
                entry_key
            ] = candidate
        bucket_index = (
            f"int(crc32(binary({key_sql})) % {len(buckets)})" if len(buckets) > 1 else 0
        )
        # A binary literal needs no escaping, whatever characters the templates contain.
        json_literal = f"string(X'{json.dumps(buckets).encode().hex()}')"
        return f"from_json({json_literal}, 'array<map<string, {_MATCH_TYPE}>>')[{bucket_index}][{key_sql}]"

    null_sql = f"CAST(NULL AS {_MATCH_TYPE})"
    cases = [
        f"WHEN {length} THEN least({null_sql}, {', '.join(build_lookup_sql(*item) for item in shapes.items())})"
        for length, shapes in sorted(tables_by_length.items())
    ]
    return split_codegen_methods(
        expr(f"CASE size(_tokens) {' '.join(cases)} END" if cases else null_sql)
    )

"""Mine templates by clustering similar messages in arrival order, without requiring masks.

The algorithm is sequential (He et al., ICWS 2017): within a group with the same token count and
first token, a message either merges into the most similar template, replacing differing tokens
with wildcards, or starts a new one. Very few messages *change* a template; the rest only increment
a count. A group of any size can therefore be split across tasks with exactly the sequential result:

1. Each group is hash-partitioned into slices of bounded size. Its earliest messages are the
   initial *merge candidates* (``movers``).
2. Every slice replays all candidates, so all slices build the same template history, and matches
   its own messages against that history.
3. Any message that would have changed a template is reported. The earliest reported messages
   become candidates, and only their groups are replayed. A pass with no reports has converged.

The earliest report is always a real change, so every pass extends the correct prefix of the history.

Messages made up mostly of unique tokens, such as request ids, would all become candidates. They
cannot merge with any template or message, so they are detected by token frequency and emitted as
singleton templates.

Training does not require arrival order, only clusters that cannot be merged further. Each slice is
clustered independently, and the resulting templates are merged again until a group fits in one slice.
"""

import logging
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    split,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.functions.text import WILDCARD, normalize_whitespace, apply_masks
from faultsift.operators.columns import union_by_name
from faultsift.operators.skew import find_hot_keys, salted_join
from faultsift.session import materialize, ship_library
from faultsift.settings import DEFAULTS, Masks, Settings
from faultsift.templates import replay

MESSAGES_PER_SLICE = 100_000
INITIAL_MERGE_CANDIDATES = 1_000

# Tokens never contain whitespace, so a tab can safely represent a literal wildcard in a message.
_ESCAPED_WILDCARD = "\t"

log = logging.getLogger(__name__)


class MiningResult(NamedTuple):
    """The most frequent templates, with counts of what the template limit kept and dropped."""

    templates: DataFrame
    kept_templates: int
    dropped_templates: int
    dropped_lines: int


def merge_similar(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    slice_messages: int = MESSAGES_PER_SLICE,
    first_movers: int = INITIAL_MERGE_CANDIDATES,
) -> MiningResult:
    """Cluster lines in arrival order. Requires ``ingest_seq`` and a non-blank ``log_message``.

    ``slice_messages`` and ``first_movers`` only control task size and never affect the result.
    """
    messages = _with_slice_count(
        _deduplicate_messages(lines, settings.masks), slice_messages
    )
    return _largest(
        _merge_in_order(messages, settings.similarity, first_movers), settings
    )


def train_templates(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    slice_messages: int = MESSAGES_PER_SLICE,
) -> MiningResult:
    """Train a template model whose clusters cannot be merged further.

    Ids start at 1, in descending order of size. A literal ``<*>`` in a message is compared like
    any other token.
    """
    pending = _deduplicate_messages(lines, settings.masks, _ESCAPED_WILDCARD)
    results = []
    while True:
        sliced = _assign_slices(
            _with_slice_count(pending, slice_messages), mover=lit(True)
        )
        merged = materialize(_run_slices(sliced, settings.similarity, reports=0))
        results.append(merged.where("slices = 1"))
        pending = merged.where("slices > 1")
        output_count, input_count = pending.agg(F.count("*"), F.sum("members")).first()
        if not output_count:
            break
        if 2 * output_count > input_count:
            # These groups have more templates than fit in one slice, so merge across slices.
            remaining = _with_slice_count(pending, slice_messages)
            results.append(
                _merge_in_order(
                    remaining, settings.similarity, INITIAL_MERGE_CANDIDATES
                )
            )
            break
    mining_result = _largest(union_by_name(results), settings)
    rank = F.row_number().over(Window.orderBy(desc("size"), "first_ingest_seq"))
    model = mining_result.templates.select(
        rank.cast("long").alias("template_id"),
        replace("template", lit(_ESCAPED_WILDCARD), lit(WILDCARD)).alias("template"),
        col("size").alias("trained_lines"),
    )
    return mining_result._replace(templates=model)


def _largest(partial_counts: DataFrame, settings: Settings) -> MiningResult:
    """Sum per-slice counts and keep the top ``max_templates``, warning if any are dropped."""
    templates = partial_counts.groupBy(
        col("seq").alias("first_ingest_seq"), col("text").alias("template")
    ).agg(F.sum("members").alias("distinct_messages"), F.sum("lines").alias("size"))
    top_templates = templates.orderBy(desc("size"), "first_ingest_seq").limit(
        settings.max_templates
    )
    template_count, line_count = templates.agg(F.count("*"), F.sum("size")).first()
    if template_count <= settings.max_templates:
        return MiningResult(top_templates, template_count, 0, 0)
    dropped = template_count - settings.max_templates, line_count - (
        top_templates.agg(F.sum("size")).first()[0] or 0
    )
    log.warning(
        "The limit drops %d templates of %d lines, which may read as novel.", *dropped
    )
    return MiningResult(top_templates, settings.max_templates, *dropped)


def _merge_in_order(
    pending: DataFrame, similarity: float, first_movers: int
) -> DataFrame:
    """Return templates (``seq``, ``text``) with per-slice ``members`` and ``lines`` counts."""
    candidate_limit = first_movers
    unmergeable_removed = False
    partial_counts = []
    candidates = _get_earliest_messages(pending.where("slices > 1"), candidate_limit)
    while True:
        replay_result = materialize(
            _replay(pending, candidates, similarity, candidate_limit)
        )
        reports = replay_result.where("reported")
        report_count = reports.count()
        if not report_count:
            return union_by_name([*partial_counts, replay_result])
        unconverged = reports.select("group").distinct()
        partial_counts.append(
            replay_result.where("NOT reported").join(unconverged, "group", "anti")
        )
        salt_options = {"hot": find_hot_keys(pending, ["group"]), "spread_by": "seq"}
        pending = materialize(
            salted_join(pending, unconverged, ["group"], "semi", **salt_options)
        )
        candidates = candidates.join(unconverged, "group", "semi").unionByName(
            _get_earliest_messages(reports, candidate_limit)
        )
        if report_count > candidate_limit and not unmergeable_removed:
            unmergeable = materialize(_find_unmergeable_messages(pending, similarity))
            partial_counts.append(
                _as_singleton_templates(pending.join(unmergeable, "seq", "semi"))
            )
            pending = materialize(pending.join(unmergeable, "seq", "anti"))
            unmergeable_removed = True
        candidates = materialize(candidates)
        candidate_limit = 2 * candidate_limit


def _deduplicate_messages(
    lines: DataFrame, masks: Masks, wildcard: str = WILDCARD
) -> DataFrame:
    """Return distinct masked messages with their first sequence number, line count and group key."""
    lines = lines.withColumn("log_message", apply_masks(col("log_message"), masks))
    text = replace(normalize_whitespace("log_message"), lit(WILDCARD), lit(wildcard))
    messages = lines.groupBy(text.alias("text")).agg(
        F.min("ingest_seq").alias("seq"), F.count("*").alias("lines")
    )
    first_token = substring_index("text", " ", 1)
    first_token = when(first_token.rlike("[0-9]"), "0").otherwise(first_token)
    group_key = concat_ws(" ", size(split("text", " ")).cast("string"), first_token)
    return materialize(messages.withColumn("group", group_key))


def _with_slice_count(messages: DataFrame, slice_messages: int) -> DataFrame:
    """Add each group's slice count to materialized messages as ``slices``.

    Only multi-slice groups are joined. They are checkpointed so Spark can broadcast them if there
    are few, or otherwise split the skewed join partitions.
    """
    slice_count = ceil(F.count("*") / slice_messages).alias("slices")
    large_groups = materialize(
        messages.groupBy("group").agg(slice_count).where("slices > 1")
    )
    joined = messages.select("group", "seq", "text", "lines").join(
        large_groups, "group", "left"
    )
    return joined.fillna(1, subset=["slices"])


def _as_singleton_templates(messages: DataFrame) -> DataFrame:
    return messages.select("seq", "text", lit(1).cast("long").alias("members"), "lines")


def _find_unmergeable_messages(messages: DataFrame, similarity: float) -> DataFrame:
    """Return the ``seq`` of messages that share too few tokens by position to reach ``similarity``."""
    tokens = split("text", " ")
    exploded = messages.withColumn("length", size(tokens)).select(
        "group", "length", "seq", posexplode(tokens).alias("place", "word")
    )
    unique_tokens = (
        exploded.groupBy("group", "length", "place", "word")
        .agg(F.min("seq").alias("seq"), F.count("*").alias("holders"))
        .where("holders = 1")
    )
    shared_ratio = (col("length") - col("count")) / col("length")
    return (
        unique_tokens.groupBy("seq", "length")
        .count()
        .where(shared_ratio < similarity)
        .select("seq")
    )


def _get_earliest_messages(messages: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` messages per group. Spark applies small limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("seq"))
    ranked = messages.withColumn("place", row_number).where(col("place") <= count)
    return ranked.select("group", "seq", "text", "slices")


def _replay(
    messages: DataFrame, movers: DataFrame, similarity: float, reports: int
) -> DataFrame:
    """Replay each slice with a copy of its group's merge candidates.

    In a single-slice group, every message is a candidate.
    """
    sliced = _assign_slices(messages, mover=col("slices") == 1)
    replicated_candidates = movers.withColumns(
        {"lines": lit(0), "mover": lit(True)}
    ).withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    return _run_slices(sliced.unionByName(replicated_candidates), similarity, reports)


def _assign_slices(messages: DataFrame, mover: Column) -> DataFrame:
    return messages.withColumns(
        {"slice": pmod(xxhash64("seq"), "slices"), "mover": mover}
    )


def _run_slices(messages: DataFrame, similarity: float, reports: int) -> DataFrame:
    def process_slice(table: pa.Table) -> pa.Table:
        return replay.replay_slice(table, similarity, reports)

    ship_library(messages.sparkSession)
    with_counts = messages.withColumn(
        "rows", F.count("*").over(Window.partitionBy("group", "slice"))
    )
    # The only message in a group is its own template, so it can skip the Python UDF.
    is_singleton = (col("rows") == 1) & (col("slices") == 1)
    singletons = with_counts.where(is_singleton).withColumns(
        {"members": col("rows"), "reported": ~col("mover")}
    )
    slices = with_counts.where(~is_singleton).groupBy("group", "slice")
    merged = slices.applyInArrow(
        process_slice, from_arrow_schema(replay.REPLAY_RESULT_SCHEMA)
    )
    return merged.union(singletons.select(*merged.columns))

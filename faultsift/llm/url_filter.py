"""URL allowlists and blocklists, matched using a trie of host labels and path segments."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from faultsift.llm.frames import make_temp_column_name, sanitize_text, with_text_results
from faultsift.schemas import TEXT, schema_of
from faultsift.session import materialize, create_local_dataframe

ALLOW, BLOCK = "allow", "block"

MAX_TRIE_BYTES = 128 << 20

# Upper estimate of the memory per trie node (one label or segment), excluding its text.
_NODE_BYTES = 500

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


class RuleEntry(NamedTuple):
    """A URL rule. When several rules match, the greatest tuple takes precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str


class _TrieNode:
    __slots__ = ("labels", "segments", "entries")

    def __init__(self) -> None:
        self.labels: dict[str, _TrieNode] = {}
        self.segments: dict[str, _TrieNode] = {}
        # Keyed by the text after the rule's last slash, which must prefix the next segment.
        self.entries: dict[str, RuleEntry] = {}


class RuleTrie:
    """A trie that indexes rules by host labels in reverse order, then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root = _TrieNode()
        for host, path, verdict in rules:
            node = self._root
            *segments, prefix = path.split("/")
            for label in reversed(host.split(".")):
                node = node.labels.setdefault(label, _TrieNode())
            for segment in segments:
                node = node.segments.setdefault(segment, _TrieNode())
            entry = RuleEntry(len(host + path), len(host), verdict, host + path)
            node.entries[prefix] = max(entry, node.entries.get(prefix, entry))

    def longest_match(self, host: str, path: str) -> RuleEntry | None:
        """Return the longest matching rule or None, in time independent of the rule count."""
        return max(self._matches(host, path.split("/")), default=None)

    def _matches(self, host: str, segments: list[str]) -> Iterator[RuleEntry]:
        domain = self._root
        for label in reversed(host.split(".")):
            if (domain := domain.labels.get(label)) is None:
                return
            node = domain
            for segment in segments:
                if len(node.entries) <= len(segment):
                    yield from (
                        e
                        for prefix, e in node.entries.items()
                        if segment.startswith(prefix)
                    )
                else:
                    prefixes = (segment[:size] for size in range(len(segment) + 1))
                    yield from filter(None, map(node.entries.get, prefixes))
                if (node := node.segments.get(segment)) is None:
                    break


def build_rule_table(
    spark: SparkSession, allow: Iterable[str], block: Iterable[str]
) -> DataFrame:
    """Short lists of rules such as ``example.com/de/`` as the table that ``judge_urls`` takes."""
    rules = [*((rule, ALLOW) for rule in allow), *((rule, BLOCK) for rule in block)]
    return create_local_dataframe(spark, rules, schema_of(rule=TEXT, verdict=TEXT))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    ``rules`` has a ``rule`` (a host with an optional path) and a ``verdict`` (allow or block). A
    rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule
    takes precedence; ties prefer the longer host, then block. If no rule matches, ``default``
    applies. Rules with a null field or no host are ignored, and any other verdict raises an error.

    The host follows the first ``://``, with A-Z lowercased, and includes any port. A null URL, or
    one without ``://``, has an empty host and path. Every row is evaluated, including duplicates,
    and existing columns with the four output names are overwritten.

    The trie is broadcast, so pages are not shuffled. If its estimated size exceeds
    ``max_trie_bytes``, matching falls back to an equivalent join with the trie nodes as join keys.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default}"
        )
    rules = _parse_rules(rules)
    host, path = (
        regexp_extract(sanitize_text(url), _URL_PATTERN, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})

    rule = concat("host", "path")
    rule_bytes = (regexp_count(rule, lit("[./]")) + 2) * _NODE_BYTES + 8 * F.length(
        rule
    )
    can_broadcast = (rules.agg(F.sum(rule_bytes)).first()[0] or 0) <= max_trie_bytes
    matched_df = (
        _match_in_trie(pages, rules) if can_broadcast else _match_by_join(pages, rules)
    )
    return matched_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_rules(rules: DataFrame) -> DataFrame:
    verdict_error = raise_error(concat(lit("Unknown verdict: "), "verdict"))
    parsed_df = rules.dropna(subset=["rule", "verdict"]).select(
        _ascii_lower(substring_index("rule", "/", 1)).alias("host"),
        regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
            verdict_error
        ),
    )
    return parsed_df.toDF("host", "path", "verdict").filter(col("host") != "")


def _match_in_trie(pages: DataFrame, rules: DataFrame) -> DataFrame:
    rule_tuples = zip(*rules.toArrow().to_pydict().values())
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rule_tuples))

    def match_batch(paths: pa.Array, hosts: pa.Array) -> pa.Array:
        matches = map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [(e.rule, e.verdict) if e else (None, None) for e in matches], _MATCH_TYPE
        )

    schema = "rule string, verdict string"
    return with_text_results(pages, match_batch, schema, col("path"), col("host"))


def _match_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each distinct host and path by joining on its domain suffixes and path prefixes."""
    depth = regexp_count("path", lit("/"))
    max_depth = rules.agg(F.max(depth)).first()[0] or 0
    rule = concat("host", "path")
    entries_df = rules.distinct().select(
        col("host").alias("domain"),
        regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
        col("path").alias("prefix"),
        struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule")).alias(
            "entry"
        ),
    )
    label_counts = sequence(lit(1), regexp_count("host", lit(r"\.")) + 1)
    segment_counts = sequence(lit(1), greatest(least(depth, lit(max_depth)), lit(1)))
    join_keys_df = (
        pages.select("host", "path")
        .distinct()
        .withColumn("labels", explode(label_counts))
        .withColumn("segments", explode(segment_counts))
        .withColumn("domain", expr("substring_index(host, '.', -labels)"))
        .withColumn("folder", expr("substring_index(path, '/', segments)"))
    )
    matches_df = join_keys_df.join(entries_df, ["domain", "folder"]).filter(
        startswith("path", "prefix")
    )
    temp_col = make_temp_column_name(pages, "_winner")
    best_matches_df = matches_df.groupBy("host", "path").agg(
        F.max("entry").alias("entry")
    )
    # Checkpoint this side so Spark can split join partitions skewed by a very frequent URL.
    best_matches_df = materialize(
        best_matches_df.select(struct("host", "path", "entry").alias(temp_col))
    )
    best_match = col(temp_col)
    join_condition = (col("host") == best_match["host"]) & (
        col("path") == best_match["path"]
    )
    match_cols = {field: best_match["entry"][field] for field in _MATCH_TYPE.names}
    return (
        pages.join(best_matches_df, join_condition, "left")
        .withColumns(match_cols)
        .drop(temp_col)
    )

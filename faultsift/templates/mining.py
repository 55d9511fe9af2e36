"""Mine templates by masking tokens. The result is independent of line order.

All functions expect normalised lines with a non-empty ``log_message``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    asc_nulls_first,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    left,
    lit,
    min_by,
    nullif,
    posexplode,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
)

from faultsift.functions.text import WILDCARD, signature
from faultsift.operators.ordered import with_row_numbers
from faultsift.operators.skew import find_hot_keys, salted_join
from faultsift.operators.split import select_training_lines
from faultsift.session import materialize
from faultsift.templates.matching import NO_TEMPLATE_ID

TOP_TEMPLATES = 15
MAX_DISPLAY_CHARS = 80

# A token is rare at a position if it appears there in less than 1/RARITY of its group's lines.
RARITY = 10

_GROUP_KEY = ("token_count", "first_token")


def count_distinct_nonempty(column: str) -> Column:
    """Count the distinct values of a null-filled column, excluding the empty string."""
    return count_distinct(nullif(column, lit("")))


def count_lines_by_signature(lines: DataFrame) -> DataFrame:
    """Return the line count (``size``) of each digit-masked ``template``."""
    template = signature("log_message").alias("template")
    return lines.groupBy(template).agg(count("*").alias("size"))


def mine_signatures(lines: DataFrame) -> DataFrame:
    """Return one template per distinct digit-masked message, with ids in lexicographic order."""
    templates = lines.groupBy(signature("log_message").alias("template")).agg(
        count("*").alias("size"),
        count_distinct_nonempty("episode_id").alias("episodes"),
        F.min("ingest_seq").alias("first_ingest_seq"),
    )
    return with_row_numbers(templates, [], ["template"], "template_id").select(
        "template",
        "template_id",
        size(split("template", " ")).alias("token_count"),
        "size",
        "episodes",
        "first_ingest_seq",
    )


def get_top_signatures(lines: DataFrame, limit: int = TOP_TEMPLATES) -> DataFrame:
    """Return the most frequent digit-masked templates with their share of all lines.

    The rollup's grand total sorts first, so one top-k pass yields the total and the top templates.
    """
    sort_order = [desc("size"), asc_nulls_first("template")]
    line_counts = (
        count_lines_by_signature(lines)
        .rollup("template")
        .agg(F.sum("size").alias("size"))
    )
    rank_window = Window.orderBy(*sort_order)
    top_rows = line_counts.orderBy(*sort_order).limit(limit + 1)
    return top_rows.select(
        (row_number().over(rank_window) - 1).alias("rank"),
        left("template", lit(MAX_DISPLAY_CHARS)).alias("template_start"),
        "size",
        (col("size") / first("size").over(rank_window)).alias("line_share"),
    ).filter(col("rank") > 0)


def mine_frequent_tokens(lines: DataFrame, rarity: int = RARITY) -> DataFrame:
    """Mine templates by also masking tokens that are rare at their position (Vaarandi, 2003).

    Lines are grouped by token count and first token. At most ``rarity`` tokens can be frequent at
    one position, so a group's vocabulary stays small regardless of its line count.
    """
    tokens = split("template", " ")
    signatures = materialize(count_lines_by_signature(lines)).select(
        size(tokens).alias("token_count"),
        tokens[0].alias("first_token"),
        tokens.alias("words"),
        "size",
    )
    hot_keys = find_hot_keys(signatures, _GROUP_KEY)
    group_sizes = signatures.groupBy(*_GROUP_KEY).agg(F.sum("size").alias("group_size"))
    token_support = (
        signatures.select(
            *_GROUP_KEY, "size", posexplode("words").alias("place", "word")
        )
        .groupBy(*_GROUP_KEY, "place", "word")
        .agg(F.sum("size").alias("support"))
    )
    vocabularies = (
        salted_join(
            token_support,
            group_sizes,
            _GROUP_KEY,
            "inner",
            hot=hot_keys,
            spread_by="word",
        )
        .filter(col("support") * rarity >= col("group_size"))
        .groupBy(*_GROUP_KEY)
        .agg(collect_list(struct("place", "word")).alias("frequent"))
    )

    def mask_rare_token(token: Column, position: Column) -> Column:
        is_frequent = array_contains(
            "frequent", struct(position.alias("place"), token.alias("word"))
        )
        return when(is_frequent, token).otherwise(WILDCARD)

    template = array_join(transform("words", mask_rare_token), " ").alias("template")
    return (
        salted_join(
            signatures,
            vocabularies,
            _GROUP_KEY,
            "inner",
            hot=hot_keys,
            spread_by="words",
        )
        .groupBy(template, "token_count")
        .agg(F.sum("size").alias("size"), count("*").alias("signatures"))
    )


def find_episodes_with_unseen_signatures(
    lines: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return ids of episodes with a signature absent from the training set. Ids may repeat."""
    episode_signatures = materialize(
        lines.select(
            "episode_id", signature("log_message").alias("template")
        ).distinct()
    )
    train_signatures = (
        select_training_lines(episode_signatures, episodes, "template")
        .select("template")
        .distinct()
    )
    hot_keys = find_hot_keys(episode_signatures, ["template"])
    unseen = salted_join(
        episode_signatures,
        train_signatures,
        ["template"],
        "anti",
        hot=hot_keys,
        spread_by="episode_id",
    )
    return unseen.select("episode_id")


def summarize_novel_patterns(matched_lines: DataFrame) -> DataFrame:
    """Return line, episode and service counts and the earliest example per novel digit-masked pattern."""
    is_unmatched = col("template_id") == NO_TEMPLATE_ID
    return (
        matched_lines.filter("is_novel")
        .groupBy(signature("log_message").alias("pattern"))
        .agg(
            count_if(is_unmatched).alias("unmatched_lines"),
            count_if(~is_unmatched).alias("unknown_id_lines"),
            count_distinct_nonempty("episode_id").alias("episodes"),
            count_distinct_nonempty("service").alias("services"),
            F.min("ingest_seq").alias("first_ingest_seq"),
            min_by("log_message", "ingest_seq").alias("example"),
        )
    )


def profile_failure_modes(matched_lines: DataFrame) -> DataFrame:
    """Count lines per failure mode and template, with their share of the mode and template totals."""
    counts = matched_lines.groupBy("failure_mode", "template_id").agg(
        count("*").alias("line_count"),
        count_distinct_nonempty("episode_id").alias("episodes"),
    )

    def compute_share(column: str) -> Column:
        return col("line_count") / F.sum("line_count").over(Window.partitionBy(column))

    return counts.withColumns(
        {
            "share_of_mode": compute_share("failure_mode"),
            "share_of_template": compute_share("template_id"),
        }
    )


def as_catalog(templates: DataFrame) -> DataFrame:
    """Convert a model to the catalog schema, which tracks additions made after training."""
    if "added_lines" not in templates.columns:
        templates = templates.selectExpr("*", "false AS is_new", "0L AS added_lines")
    return templates.select(
        "template_id", "template", "trained_lines", "is_new", "added_lines"
    )


def extend_catalog(
    catalog: DataFrame, matched_lines: DataFrame, max_template_id: int
) -> DataFrame:
    """Update the catalog's line counts and add a template for each unmatched signature.

    New ids follow ``max_template_id`` in order of first appearance. The result is materialized.
    """
    is_unmatched = col("template_id") == NO_TEMPLATE_ID
    new_template_text = when(is_unmatched, signature("log_message")).alias("template")
    line_counts = materialize(
        matched_lines.groupBy("template_id", new_template_text).agg(
            count("*").alias("added_lines"),
            F.min("ingest_seq").alias("first_ingest_seq"),
        )
    )
    new_templates = with_row_numbers(
        line_counts.filter(is_unmatched), [], ["first_ingest_seq"], "place"
    ).withColumns({"template_id": col("place") + max_template_id, "is_new": lit(True)})
    updates = new_templates.unionByName(
        line_counts.filter(~is_unmatched), allowMissingColumns=True
    )
    updates = updates.withColumn("trained_lines", col("added_lines"))
    return materialize(
        catalog.unionByName(updates.select(*catalog.columns))
        .groupBy("template_id")
        .agg(
            F.max("template").alias("template"),
            F.sum("trained_lines").alias("trained_lines"),
            bool_or("is_new").alias("is_new"),
            F.sum("added_lines").alias("added_lines"),
        )
    )

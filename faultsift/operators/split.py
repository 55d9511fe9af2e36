"""An exact, stratified and deterministic train/test split of episodes."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from faultsift.operators.ordered import BLOCK, with_row_numbers
from faultsift.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    salted_join,
)
from faultsift.session import materialize
from faultsift.settings import DEFAULTS, Settings

# The top 12 bits of the episode hash partition each label into 4,096 evenly sized blocks.
_BLOCK_SHIFT = 52


def allocate_test_quotas(
    label_counts: DataFrame, test_fraction: float | Fraction
) -> DataFrame:
    """Allocate ``ceil(test_fraction * n)`` test slots to labels in proportion to their ``count``.

    Slots left after rounding down go first to labels that would otherwise be missing from the
    test set, last to those that would have no training episodes left, and otherwise by largest
    remainder. The arithmetic is exact, and the unpartitioned windows process one row per label.
    """
    numerator, denominator = (
        Fraction(test_fraction).limit_denominator(10**9).as_integer_ratio()
    )
    total_sql = "CAST(sum(count) OVER () AS DECIMAL(19))"
    allocations = label_counts.selectExpr("*", f"{total_sql} AS total").selectExpr(
        "*",
        f"(total * {numerator} + {denominator - 1}) DIV {denominator} AS places",
        "CAST(count AS DECIMAL(19)) * places DIV total AS sure",
        "CAST(count AS DECIMAL(19)) * places % total AS rest",
    )
    priority_order = "rest = 0, sure + 1 = count, sure > 0, rest DESC, failure_mode"
    gets_extra_slot = (
        f"row_number() OVER (ORDER BY {priority_order}) <= places - sum(sure) OVER ()"
    )
    return allocations.selectExpr(
        "failure_mode", f"sure + int({gets_extra_slot}) AS quota"
    )


def stratified_split(episodes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) and materialize the result.

    Expects one row per labelled episode. Each label's episodes are ordered by a seeded hash of
    their ID, and the first ones fill its test quota. The split therefore depends only on the set
    of episodes, never on row order or partitioning.
    """
    episodes = materialize(episodes)
    block_keys = ["failure_mode", BLOCK]
    id_hash = xxhash64(lit(settings.seed), "episode_id")
    hashed_df = episodes.withColumns(
        {"_draw": id_hash, BLOCK: shiftright(id_hash, _BLOCK_SHIFT)}
    )

    quotas = allocate_test_quotas(
        episodes.groupBy("failure_mode").count(), settings.test_share
    )
    running_count = F.sum("count").over(
        Window.partitionBy("failure_mode").orderBy(BLOCK)
    )
    blocks = hashed_df.groupBy(*block_keys).count().join(quotas, "failure_mode")
    remaining_slots = blocks.select(
        *block_keys, (col("quota") - running_count + col("count")).alias("_places")
    )

    rank = row_number().over(
        Window.partitionBy(*block_keys).orderBy("_draw", "episode_id")
    )
    split = when(rank <= col("_places"), "test").otherwise("train").alias("split")
    return materialize(
        hashed_df.join(remaining_slots, block_keys).select(*episodes.columns, split)
    )


def _join_by_label(episodes: DataFrame, labels: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(episodes, ["failure_mode"])
    return salted_join(
        episodes,
        labels,
        ["failure_mode"],
        "inner",
        hot=hot_keys,
        spread_by="episode_id",
    )


def select_training_lines(
    lines: DataFrame, episodes: DataFrame, id_col: str
) -> DataFrame:
    """Return the lines of training episodes, salting very large episodes on the unique ``id_col``.

    ``episodes`` must provide each episode's size in a ``line_count`` or ``log_count`` column.
    """
    train_ids = episodes.filter(col("split") == "train").select("episode_id")
    line_count = col("line_count" if "line_count" in episodes.columns else "log_count")
    hot_keys = find_hot_keys_from_counts(episodes, ["episode_id"], line_count)
    return salted_join(
        lines, train_ids, ["episode_id"], "semi", hot=hot_keys, spread_by=id_col
    )


def compute_class_balance(episodes: DataFrame) -> DataFrame:
    """Count train and test episodes per label, with novel-template counts when available."""
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    conditions = {
        "episodes": lit(True),
        "train_episodes": is_train,
        "test_episodes": is_test,
    }
    if "log_has_novel_template" in episodes.columns:
        is_novel = col("log_has_novel_template") == 1
        conditions.update(
            novel_episodes=is_novel,
            novel_train=is_novel & is_train,
            novel_test=is_novel & is_test,
        )
    return episodes.groupBy("failure_mode").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        (bool_or(is_train) & bool_or(is_test)).alias("in_both_splits"),
    )


def compute_split_leakage(
    eval_split: DataFrame, training_split: DataFrame
) -> DataFrame:
    """Count, per label, the test episodes of one split that are training episodes in another."""
    train_flags = training_split.select(
        "episode_id", (col("split") == "train").alias("seen")
    )
    return (
        eval_split.filter(col("split") == "test")
        .join(train_flags, "episode_id", "left")
        .groupBy("failure_mode")
        .agg(
            count("*").alias("test_episodes"), count_if("seen").alias("leaked_episodes")
        )
        .withColumn("leaked_share", col("leaked_episodes") / col("test_episodes"))
    )


def with_label_code(episodes: DataFrame) -> DataFrame:
    """Add ``label_code``, the label's zero-based index in sort order, to materialized episodes."""
    labels = with_row_numbers(
        episodes.select("failure_mode").distinct(), [], ["failure_mode"], "_place"
    )
    label_code = (col("_place") - 1).cast("int").alias("label_code")
    return _join_by_label(episodes, labels).select(*episodes.columns, label_code)

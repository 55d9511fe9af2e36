"""Helpers that log job statistics and return them for the job's report file."""

import logging
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, zeroifnull

from faultsift.operators.split import compute_class_balance

SPLITS = ("train", "test")

# Maximum number of labels listed in a report; labels found in only one split take priority.
# Totals, warnings and the accompanying ``label_balance`` table still cover every label.
NAMED_LABELS = 10_000

log = logging.getLogger(__name__)


def report_duplicates(table: str, deduplicated_df: DataFrame) -> int:
    """Log and return the number of duplicates removed from a table, by summing ``repeats``."""
    (duplicate_count,) = deduplicated_df.agg(zeroifnull(F.sum("repeats"))).first()
    log.info("Removed %d repeated rows from %s.", duplicate_count, table)
    return duplicate_count


def report_split(episodes: DataFrame) -> dict:
    """Log and return the row, label and novel episode counts for each split.

    Warns about labels found in only one split and train episodes with novel templates.
    """
    balance_df = compute_class_balance(episodes).withColumns(
        {"one_sided": expr("int(NOT in_both_splits)"), "labels": lit(1)}
    )
    count_columns = [
        name
        for name in balance_df.columns
        if name not in ("failure_mode", "in_both_splits")
    ]
    rollup_df = balance_df.rollup("failure_mode").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    sorted_df = rollup_df.orderBy(desc("one_sided"), desc("episodes"), "failure_mode")
    totals, *label_rows = sorted_df.take(NAMED_LABELS + 1) or [
        dict.fromkeys(count_columns, 0)
    ]
    label_rows.sort()

    single_split_labels = [row.failure_mode for row in label_rows if row.one_sided]
    report = {
        "rows": {},
        "label_count": totals["labels"],
        "labels": {},
        "one_sided_label_count": totals["one_sided"],
        "labels_not_in_both_splits": single_split_labels,
    }
    for split in SPLITS:
        report["rows"][split] = totals[f"{split}_episodes"]
        report["labels"][split] = {
            row.failure_mode: row[f"{split}_episodes"] for row in label_rows
        }
        log.info(
            "%d %s episodes: %s", report["rows"][split], split, report["labels"][split]
        )
    label_iter = iter(single_split_labels)
    if totals["one_sided"] > len(single_split_labels):
        label_iter = (
            row.failure_mode
            for row in balance_df.filter("one_sided = 1").toLocalIterator()
        )
    while label_batch := list(islice(label_iter, NAMED_LABELS)):
        log.warning(
            "Labels that are not in both splits (%d): %s",
            totals["one_sided"],
            label_batch,
        )
    if "log_has_novel_template" in episodes.columns:
        novel_counts = report["novel_episodes"] = {
            split: totals[f"novel_{split}"] for split in SPLITS
        }
        log.info("Episodes with novel templates: %s", novel_counts)
        if novel_counts["train"]:
            log.warning(
                "%d train episodes have novel templates; retrain them.",
                novel_counts["train"],
            )
    return report

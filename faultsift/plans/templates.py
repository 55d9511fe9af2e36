"""Jobs and queries that mine, match, audit and update log templates."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    left,
    lit,
    size,
    split,
)

from faultsift.functions.text import apply_masks
from faultsift.operators.columns import union_by_name
from faultsift.operators.dedupe import keep_first_unseen
from faultsift.operators.logs import (
    deduplicate_logs,
    normalize_logs,
    get_non_blank_lines,
)
from faultsift.operators.split import select_training_lines
from faultsift.plans.logs import episode_split
from faultsift.schemas import BINARY, LOG_COLUMNS, LONG, schema_of
from faultsift.session import materialize, resolve_output_folder, run_concurrently
from faultsift.settings import DEFAULTS, DIGIT_MASKS, Settings
from faultsift.sources import files, landing
from faultsift.sources.arrivals import (
    FILE_VERSION_SCHEMA,
    PendingFiles,
    digest,
    with_occurrence,
)
from faultsift.sources.batch_table import BatchTable
from faultsift.sources.tables import Location, read_landed_lines, read_table
from faultsift.templates import mining
from faultsift.templates.clustering import merge_similar, train_templates
from faultsift.templates.matching import NO_TEMPLATE_ID, TemplateMatcher
from faultsift.templates.store import (
    STORE_NAME,
    TemplateModel,
    TemplateStore,
    load_matcher,
    load_model,
)

__all__ = [
    "template_training_job",
    "template_signatures",
    "template_frequent_tokens",
    "template_greedy_merge",
    "template_tuning_job",
    "template_top_summary",
    "template_match",
    "novel_message_patterns",
    "template_mode_profile",
    "template_store_audit",
    "template_catalog_upsert",
]

TUNING_SIMILARITIES = (0.4, 0.55, 0.7)

_LINE_KEY_SCHEMA = schema_of(digest=BINARY, occurrence=LONG)

log = logging.getLogger(__name__)


def _read_nonblank_lines(spark: SparkSession, data: Location) -> DataFrame:
    return get_non_blank_lines(read_table(spark, data, "log_lines"))


def _read_matched_lines(spark: SparkSession, data: Location) -> DataFrame:
    return load_matcher(spark, data).match(_read_nonblank_lines(spark, data))


def train_and_publish_model(
    spark: SparkSession,
    data: Location,
    episodes: DataFrame,
    folder: str,
    settings: Settings,
) -> TemplateModel:
    """Train templates on the train split of ``episodes``, publish the model and reload it."""
    store = TemplateStore(spark, f"{folder}/{STORE_NAME}")
    mining_result = train_templates(
        select_training_lines(
            _read_nonblank_lines(spark, data), episodes, "ingest_seq"
        ),
        settings,
    )
    model = TemplateModel(mining_result.templates, known_ids=None, masks=settings.masks)
    store.save(model, trained_on=episodes.filter("split = 'train'"))
    counts = {
        name: value
        for name, value in mining_result._asdict().items()
        if name != "templates"
    }
    files.write_json(spark, f"{folder}/template_counts.json", counts)
    return store.load()


def template_training_job(
    spark: SparkSession,
    data: Location,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train log templates on the train episodes only, and save a frozen model for feature jobs.

    Writes the ``template_model`` store, ``largest_templates.json``, and ``template_counts.json``,
    which records how many templates and lines were dropped because of the template limit.
    """
    folder = resolve_output_folder(spark, out_dir, "templates")
    episodes = episode_split(spark, data, settings)
    templates = train_and_publish_model(
        spark, data, episodes, folder, settings
    ).templates
    model_df = templates.select(
        "template_id",
        "template",
        size(split("template", " ")).alias("token_count"),
        col("trained_lines").alias("size"),
    )
    truncated_df = model_df.withColumn(
        "template", left("template", lit(mining.MAX_DISPLAY_CHARS))
    )
    top_templates = truncated_df.orderBy(desc("size"), "template_id").take(
        mining.TOP_TEMPLATES
    )
    for row in top_templates:
        log.info("Template %d, %d lines: %s", row.template_id, row.size, row.template)
    files.write_json(
        spark,
        f"{folder}/largest_templates.json",
        [row.asDict() for row in top_templates],
    )
    return model_df


def template_signatures(spark: SparkSession, data: Location) -> DataFrame:
    """Mine templates by masking every token that contains a digit, independent of line order."""
    return mining.mine_signatures(_read_nonblank_lines(spark, data))


def template_frequent_tokens(spark: SparkSession, data: Location) -> DataFrame:
    """Mine templates that also generalise variable tokens without digits, such as user names."""
    return mining.mine_frequent_tokens(_read_nonblank_lines(spark, data))


def template_greedy_merge(
    spark: SparkSession, data: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine templates by merging similar messages in arrival order, by default without masks."""
    return merge_similar(_read_nonblank_lines(spark, data), settings).templates


def template_tuning_job(
    spark: SparkSession,
    data: Location,
    settings: Settings = DEFAULTS,
    similarities: Sequence[float] = TUNING_SIMILARITIES,
) -> DataFrame:
    """Compare miner settings by model size and by novelty counts on the landed logs.

    Each threshold in ``similarities`` is evaluated with and without masks, using ``settings.masks``
    or ``DIGIT_MASKS`` if none are set. The landed lines are used only for evaluation.
    """
    training_lines = _read_nonblank_lines(spark, data)
    records = landing.accepted(landing.parse_logs(read_landed_lines(spark, data)))
    landed_lines = normalize_logs(deduplicate_logs(records, "line_seq")).filter(
        "log_message != ''"
    )
    validation_lines = materialize(landed_lines.select("episode_id", "log_message"))

    def run_trial(trial_settings: Settings) -> DataFrame:
        mining_result = merge_similar(training_lines, trial_settings)
        model_df = mining_result.templates.withColumnRenamed(
            "first_ingest_seq", "template_id"
        )
        return (
            TemplateMatcher(model_df, masks=trial_settings.masks)
            .match(validation_lines)
            .agg(
                lit(round(100 * trial_settings.similarity)).alias("similarity_pct"),
                lit(bool(trial_settings.masks)).alias("masked"),
                lit(mining_result.kept_templates).cast(LONG).alias("templates"),
                lit(mining_result.dropped_templates)
                .cast(LONG)
                .alias("dropped_templates"),
                lit(mining_result.dropped_lines).cast(LONG).alias("dropped_lines"),
                count("*").alias("checked_lines"),
                count_if("is_novel").alias("novel_lines"),
                expr(
                    "count(DISTINCT IF(is_novel, episode_id, NULL)) AS novel_episodes"
                ),
            )
        )

    trials = (
        partial(run_trial, replace(settings, similarity=similarity, masks=masks))
        for similarity in similarities
        for masks in ((), settings.masks or DIGIT_MASKS)
    )
    return union_by_name(run_concurrently(spark, *trials))


def template_top_summary(spark: SparkSession, data: Location) -> DataFrame:
    """List the 15 most frequent templates as an overview of the logs."""
    return mining.get_top_signatures(_read_nonblank_lines(spark, data))


def template_match(spark: SparkSession, data: Location) -> DataFrame:
    """Match every message against the frozen model, without updating it, and flag novel ones."""
    return _read_matched_lines(spark, data).select(
        "ingest_seq", "template_id", "is_novel"
    )


def novel_message_patterns(spark: SparkSession, data: Location) -> DataFrame:
    """Group novel lines into patterns, to identify new formats and decide whether to retrain."""
    return mining.summarize_novel_patterns(_read_matched_lines(spark, data))


def template_mode_profile(spark: SparkSession, data: Location) -> DataFrame:
    """Identify the templates that are typical of each failure mode."""
    return mining.profile_failure_modes(_read_matched_lines(spark, data))


def template_store_audit(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Save and reload the model, reconcile it with its known ids, and find unused templates."""
    store = TemplateStore(
        spark, f"{resolve_output_folder(spark, out_dir, 'audit')}/{STORE_NAME}"
    )
    store.save(load_model(spark, data))
    model = store.load()
    usage = (
        TemplateMatcher(*model)
        .match(_read_nonblank_lines(spark, data))
        .groupBy("template_id")
        .agg(
            count("*").alias("matched_lines"),
            F.max("ingest_seq").alias("last_ingest_seq"),
        )
        .filter(col("template_id") != NO_TEMPLATE_ID)
    )
    known_ids = model.known_ids.withColumn("listed", lit(True))
    templates = model.templates.select("template_id", "template", "trained_lines")
    return (
        templates.join(known_ids, "template_id", "full")
        .join(usage, "template_id", "left")
        .select(
            "template_id",
            col("template").isNotNull().alias("in_model"),
            col("listed").isNotNull().alias("is_known"),
            "template",
            "trained_lines",
            coalesce("matched_lines", lit(0)).alias("matched_lines"),
            "last_ingest_seq",
        )
    )


def template_catalog_upsert(
    spark: SparkSession, data: Location, out_dir: str | None = None
) -> DataFrame:
    """Upsert templates into a stored copy of the model, keeping the existing ids stable.

    Reruns with the same folder are incremental: they read only new and changed files, and skip
    lines already counted in ``template_model``. Lines are deduplicated by content and
    ``ingest_seq`` or, in files without that column, by file, content and occurrence number.
    """
    store = TemplateStore(
        spark, f"{resolve_output_folder(spark, out_dir, 'catalog')}/{STORE_NAME}"
    )
    model = store.load() if store.version_count() else load_model(spark, data)
    templates, known_ids, masks = model
    # A batch staged in these two tables is committed together with the model that includes it.
    batch_id = store.counted_batches()
    processed_files = BatchTable(
        spark, f"{store.path}/counted_files", FILE_VERSION_SCHEMA
    )
    processed_lines = BatchTable(spark, f"{store.path}/counted_lines", _LINE_KEY_SCHEMA)

    catalog = mining.as_catalog(templates)
    if pending_files := PendingFiles(
        spark, data, "log_lines", processed_files.read(before=batch_id)
    ):
        lines = _with_line_key(pending_files.rows())
        if batch_id:
            processed_keys = processed_lines.read(before=batch_id)
            lines = materialize(
                keep_first_unseen(
                    lines, processed_keys, _LINE_KEY_SCHEMA.fieldNames(), "ingest_seq"
                )
            )
        processed_files.stage(batch_id, pending_files.files)
        processed_lines.stage(batch_id, lines)

        existing_ids = catalog.select("template_id").union(known_ids)
        (max_id,) = existing_ids.agg(coalesce(F.max("template_id"), lit(0))).first()
        lines = lines.withColumn("log_message", apply_masks(col("log_message"), masks))
        catalog = mining.extend_catalog(
            catalog, TemplateMatcher(catalog).match(lines), max_id
        )
        new_ids = catalog.select("template_id").filter(col("template_id") > max_id)
        store.save(
            TemplateModel(catalog, known_ids.union(new_ids), masks), None, batch_id + 1
        )
    return catalog.select(
        "template_id",
        "template",
        "is_new",
        "added_lines",
        col("trained_lines").alias("size"),
    )


def _with_line_key(raw_df: DataFrame) -> DataFrame:
    """Return the non-blank log lines with a deduplication key that is stable across reads."""
    lines = get_non_blank_lines(raw_df)
    if "file_name" in raw_df.columns:
        lines = with_occurrence(lines, ["file_name", *LOG_COLUMNS], "ingest_seq")
    else:
        key_columns = {
            "digest": digest(["ingest_seq", "log_message"]),
            "occurrence": expr("1L"),
        }
        lines = lines.withColumns(key_columns)
    return lines.select("ingest_seq", "log_message", *_LINE_KEY_SCHEMA.fieldNames())

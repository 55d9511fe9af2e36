"""Save and load template models together with their lists of known ids."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from faultsift.session import run_concurrently
from faultsift.settings import Masks
from faultsift.sources import files
from faultsift.sources.exports import write_table
from faultsift.sources.tables import Location, find_table, read_table
from faultsift.templates.matching import TemplateMatcher

STORE_NAME = "template_model"

log = logging.getLogger(__name__)


class TemplateModel(NamedTuple):
    """Templates, the known template ids (None means all), and the masks used in training."""

    templates: DataFrame
    known_ids: DataFrame | None
    masks: Masks = ()


class TemplateStore:
    """Versioned model store in which the latest committed version is the current one.

    The manifest is written last and commits its version, so a model and its id list are replaced
    atomically and jobs still reading the previous version are unaffected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def version_count(self) -> int:
        """Return the number of committed versions."""
        return files.count_numbered_paths(
            self.spark, f"{self.path}/version-", "/manifest.json"
        )

    def save(
        self,
        model: TemplateModel,
        trained_on: DataFrame | None = None,
        counted_batches: int = 0,
    ) -> None:
        """Commit a new version, writing the templates as a table and ids as a sorted JSON array.

        The version also records its training episodes (``trained_on``), or the number of later
        batches of log lines included in its counts.
        """
        version_dir = f"{self.path}/version-{self.version_count()}"

        def write_model() -> None:
            templates_df = write_table(
                model.templates, f"{version_dir}/log_templates.parquet"
            )
            known_ids_df = (
                templates_df if model.known_ids is None else model.known_ids
            ).select("template_id")
            ids = (
                template_id
                for (template_id,) in known_ids_df.orderBy(
                    "template_id"
                ).toLocalIterator()
            )
            files.write_json_array(
                self.spark, f"{version_dir}/known_templates.json", ids
            )

        def write_episodes() -> None:
            if trained_on is not None:
                write_table(
                    trained_on.select("episode_id"), f"{version_dir}/trained_on.parquet"
                )

        run_concurrently(self.spark, write_model, write_episodes)
        manifest = {"masks": model.masks, "counted_batches": counted_batches}
        files.write_json(self.spark, f"{version_dir}/manifest.json", manifest)

    def load(self) -> TemplateModel:
        """Load the current version."""
        version_dir = self._in_force()
        return TemplateModel(
            self.spark.read.parquet(f"{version_dir}/log_templates.parquet"),
            read_table(self.spark, version_dir, "known_templates"),
            tuple(map(tuple, self._manifest().get("masks", ()))),
        )

    def counted_batches(self) -> int:
        """Return the number of batches added to the current version's counts since training."""
        return self._manifest().get("counted_batches", 0) if self.version_count() else 0

    def trained_on(self) -> DataFrame | None:
        """Return the current version's training episodes, or None if they were not recorded."""
        path = f"{self.path}/version-{self.version_count() - 1}/trained_on.parquet"
        return self.spark.read.parquet(path) if files.exists(self.spark, path) else None

    def _in_force(self) -> str:
        num_versions = self.version_count()
        if not num_versions:
            raise FileNotFoundError(
                f"There is no complete template model in {self.path}"
            )
        return f"{self.path}/version-{num_versions - 1}"

    def _manifest(self) -> dict:
        return files.read_json(self.spark, f"{self._in_force()}/manifest.json")


def load_model(spark: SparkSession, data: Location) -> TemplateModel:
    """Load the input's ``template_model`` store, falling back to the two template tables."""
    if store_path := find_table(spark, data, STORE_NAME):
        return TemplateStore(spark, store_path).load()
    templates_df = read_table(spark, data, "log_templates")
    if find_table(spark, data, "known_templates"):
        return TemplateModel(templates_df, read_table(spark, data, "known_templates"))
    log.warning(
        "There is no list of known template ids; every stored template counts as known."
    )
    return TemplateModel(templates_df, templates_df.select("template_id"))


def load_matcher(spark: SparkSession, data: Location) -> TemplateMatcher:
    """Return a read-only matcher for the model at the input location."""
    return TemplateMatcher(*load_model(spark, data))


def load_optional_matcher(
    spark: SparkSession, data: Location
) -> TemplateMatcher | None:
    """Like ``load_matcher``, but log a warning and return None if there is no model."""
    try:
        return load_matcher(spark, data)
    except FileNotFoundError as error:
        log.warning("%s; log_has_novel_template will be 0.", error)
        return None

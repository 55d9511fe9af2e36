"""A CSV dataset built by appending each failure mode exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, left, lit, regexp_replace, xxhash64

from faultsift.functions.text import fill_missing_text
from faultsift.schemas import TEXT, schema_of
from faultsift.sources import exports, files


class LabelArchive:
    """CSV files with headers, partitioned by label as ``labels/label=<name>``.

    A run stages all labels in a single scan and then commits them one at a time. A label is part
    of the dataset once its partition contains an ``_APPENDED`` marker. ``_progress.json`` records
    that staging is complete so that a resumed run can skip it.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self.spark = spark
        self.columns = list(columns)
        self._labels = f"{path}/labels"
        self._progress_file = f"{path}/_progress.json"

    def fill(self, df: DataFrame) -> None:
        """Append the remaining labels of an unfinished run, or start a new run."""
        if not self._is_staged():
            label = _safe_folder_name(fill_missing_text("failure_mode")).alias("label")
            exports.write_csv(df.select(*self.columns, label), self._labels, ["label"])
            files.write_json(self.spark, self._progress_file, {"staged": True})
        for folder in self._folders(appended=False):
            files.touch(self.spark, f"{folder}/_APPENDED")

    def finish(self) -> None:
        """Mark the run as complete so that the next ``fill`` replaces the dataset."""
        files.write_json(self.spark, self._progress_file, {"staged": False})

    def read(self) -> DataFrame:
        """Read the rows appended by the current run, with all columns as strings."""
        schema = schema_of(**dict.fromkeys(self.columns, TEXT))
        return exports.read_csv(self.spark, self._folders(appended=True), schema)

    def _is_staged(self) -> bool:
        has_progress = files.exists(self.spark, self._progress_file)
        return has_progress and files.read_json(self.spark, self._progress_file).get(
            "staged", False
        )

    def _folders(self, appended: bool) -> list[str]:
        paths = (
            f"{self._labels}/{name}"
            for name in files.list_folder_names(self.spark, self._labels)
        )
        return [
            path
            for path in paths
            if files.exists(self.spark, f"{path}/_APPENDED") == appended
        ]


def _safe_folder_name(label: Column) -> Column:
    """Build a file-system-safe name, with a hash suffix to distinguish similar labels."""
    sanitized = left(regexp_replace(label, r"\W", "_"), lit(60))
    return concat_ws("-", sanitized, F.hex(xxhash64(label)))

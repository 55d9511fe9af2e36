"""Command-line interface: ``python -m faultsift NAME --data FOLDER [--out FOLDER]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Observation, SparkSession

from faultsift.catalog import QUERIES
from faultsift.plans.diagnosis import CYCLE_CLASSIFIER, EPISODE_CLASSIFIER
from faultsift.plans.matrices import STORED_MATRIX
from faultsift.plans.quality import DataQualityError
from faultsift.plans.templates import TUNING_SIMILARITIES
from faultsift.schemas import TABLE_SCHEMAS
from faultsift.session import build_session, materialize
from faultsift.settings import DEFAULTS, Settings
from faultsift.sources.exports import write_table
from faultsift.sources.tables import LANDING_FOLDER, SINGLE_LINE_CSV, find_table
from faultsift.streaming.runner import AVAILABLE_NOW, TriggerConfig
from faultsift.templates.store import STORE_NAME

_SAVED_ARTIFACTS = (STORE_NAME, STORED_MATRIX, EPISODE_CLASSIFIER, CYCLE_CLASSIFIER)
_INPUTS = (*TABLE_SCHEMAS, LANDING_FOLDER, *_SAVED_ARTIFACTS)

_SETTINGS = {
    "test_share": (Fraction, "share of the episodes to hold out"),
    "seed": (int, "seed of the split and of the forest"),
    "similarity": (float, "share of positions at which a template's messages agree"),
    "max_templates": (int, "how many of the largest templates stay"),
    "trees": (int, "trees in a forest"),
    "forest_depth": (int, "greatest depth of those trees"),
    "boosting_rounds": (int, "rounds of boosting"),
    "boosting_depth": (int, "greatest depth of boosted trees"),
    "learning_rate": (float, "step size of boosting"),
    "bins": (int, "quantiles of a feature between which trees split"),
    "rows_per_label": (int, "most train rows of each label to fit on"),
    "max_labels": (int, "most labels that a classifier accepts"),
}


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in _INPUTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, NAME being one of {_INPUTS}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="faultsift",
        description="Run a named query or job over incident telemetry.",
        epilog="names:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    parser.add_argument(
        "--data", help="folder that holds the input tables under their names"
    )
    parser.add_argument(
        "--table",
        type=_parse_named_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="where one input lies, in addition to or instead of --data",
    )
    parser.add_argument("--out", help="folder for the job's files and for results/NAME")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--live", action="store_true", help="keep a stream running")
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=AVAILABLE_NOW.files_per_batch,
        help="most input files in one micro-batch of a stream",
    )
    parser.add_argument(
        "--single-line-csv",
        action="store_true",
        help="promise that no CSV log record spans lines, so that large files can be split",
    )
    _add_settings(parser)
    return parser


def _add_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings of the jobs that split, mine or fit")
    for name, (type_, help_text) in _SETTINGS.items():
        default = getattr(DEFAULTS, name)
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(
            flag, type=type_, default=default, help=f"{help_text} (default: {default})"
        )
    group.add_argument(
        "--mask",
        nargs=2,
        action="append",
        default=[],
        metavar=("PATTERN", "TEXT"),
        help="replace matches in messages before learning and matching; may be repeated",
    )
    group.add_argument(
        "--similarities",
        type=float,
        nargs="+",
        default=TUNING_SIMILARITIES,
        help="the similarities that template_tuning_job compares",
    )


def _resolve_inputs(spark: SparkSession, options: argparse.Namespace) -> dict[str, str]:
    paths = {
        name: options.data and find_table(spark, options.data, name) for name in _INPUTS
    }
    return {name: path for name, path in paths.items() if path} | dict(options.table)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its result if ``--out`` is set, and show the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("faultsift").setLevel(logging.INFO)
    spark = build_session(f"faultsift {options.name}", options.master)
    if options.single_line_csv:
        spark.conf.set(SINGLE_LINE_CSV, "true")

    job = QUERIES[options.name]
    setting_values = {name: getattr(options, name) for name in _SETTINGS}
    available_kwargs = {
        "out_dir": options.out,
        "pace": TriggerConfig(options.live, options.files_per_batch),
        "strict": True,
        "settings": Settings(**setting_values, masks=tuple(map(tuple, options.mask))),
        "similarities": options.similarities,
        "observation": Observation(),
    }
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in available_kwargs.items() if name in job_params
    }
    try:
        result = job(spark, _resolve_inputs(spark, options), **job_kwargs)
        if options.out:
            result = write_table(result, f"{options.out}/results/{options.name}")
        if "observation" in job_kwargs:
            result = result if options.out else materialize(result)
            logging.getLogger("faultsift").info(
                "Counted %s.", job_kwargs["observation"].get
            )
    except (DataQualityError, FileExistsError, FileNotFoundError) as exc:
        logging.error("%s", exc)
        return 1
    result.show()
    return 0


if __name__ == "__main__":
    sys.exit(main())

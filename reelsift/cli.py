"""Command-line interface to run the full study, run a single job, or profile CSV files."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelsift import plans, streaming
from reelsift.plans.exports import inspect_csv
from reelsift.plans.settings import StudySettings, apply_overrides
from reelsift.plans.study import STAGES, Study
from reelsift.session import get_session
from reelsift.sources.files import write_table
from reelsift.sources.unknown_csv import UnknownCsv


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions taking `(spark, data_dir, ...)`, excluding loaders."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, func in members:
                parameters = list(inspect.signature(func).parameters)
                if (
                    parameters[:2] == ["spark", "data_dir"]
                    and func.__module__ == module.name
                ):
                    jobs[name] = func
    return {
        name: jobs[name] for name in sorted(jobs) if not name.startswith(("_", "load_"))
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsift", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    study_parser = subparsers.add_parser(
        "study", help="run or resume the stages of the study"
    )
    study_parser.add_argument(
        "catalogue", help="a Parquet table, or header CSV if it ends in .csv"
    )
    study_parser.add_argument("output_dir")
    study_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    study_parser.add_argument(
        "--settings", type=Path, help="a JSON file of settings to change"
    )
    study_parser.add_argument("--segments", type=int, help="number of clusters")
    study_parser.add_argument(
        "--force", action="store_true", help="redo finished stages"
    )
    study_parser.add_argument(
        "--column",
        action="append",
        default=[],
        metavar="NAME=SOURCE_NAME",
        help="a catalogue column that has another name in the source",
    )

    inspect_parser = subparsers.add_parser(
        "inspect", help="profile header CSV files of any shape"
    )
    inspect_parser.add_argument("path")
    inspect_parser.add_argument("output_dir")
    for subparser in (study_parser, inspect_parser):
        subparser.add_argument(
            "--one-line-records",
            dest="quoted_line_breaks",
            action="store_false",
            help="no CSV field holds a line break, so many tasks may share a file",
        )

    job_parser = subparsers.add_parser(
        "job", help="run one job and write its result as Parquet"
    )
    job_parser.add_argument("name", choices=get_available_jobs(), metavar="name")
    job_parser.add_argument("data_dir", help="the folder that holds the input tables")
    job_parser.add_argument("output_dir")
    return parser


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    column_mapping = dict(entry.split("=", 1) for entry in options.column)
    overrides = json.loads(options.settings.read_bytes()) if options.settings else {}
    if options.segments:
        overrides.setdefault("segment", {})["k"] = options.segments
    settings = apply_overrides(StudySettings(), overrides)
    paths = options.catalogue, options.output_dir
    study = Study(spark, *paths, column_mapping, settings, options.quoted_line_breaks)
    print("Stages run:", ", ".join(study.run(options.stages, options.force)) or "none")
    if all(map(study.is_finished, STAGES)):
        study.findings().orderBy("segment_id").drop("centre").show(truncate=False)


def _run_inspection(spark: SparkSession, options: argparse.Namespace) -> None:
    csv = UnknownCsv(spark, options.path, quoted_line_breaks=options.quoted_line_breaks)
    inspect_csv(csv, options.output_dir).show(len(csv.names), truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_available_jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(spark, options.data_dir, *[options.output_dir] * accepts_output_dir)
    write_table(result_df, f"{options.output_dir}/result").show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_available_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    else:
        handlers = {"study": _run_study, "inspect": _run_inspection, "job": _run_job}
        handlers[options.command](get_session(options.master), options)

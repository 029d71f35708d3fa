"""Run one corpus job and write its report as Parquet to `<output_dir>/result`."""

import argparse
import inspect
from collections.abc import Sequence

from reelsift.llm import jobs
from reelsift.session import get_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m reelsift.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "output_dir", help="a new folder; the job's own files go to files/"
        )
    options = parser.parse_args(argv)

    spark = get_session(options.master)
    job = JOBS[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = (
        {"output_dir": f"{options.output_dir}/files"} if accepts_output_dir else {}
    )
    job(spark, options.data_dir, **job_kwargs).write.parquet(
        f"{options.output_dir}/result"
    )
    spark.read.parquet(f"{options.output_dir}/result").show()


if __name__ == "__main__":
    main()

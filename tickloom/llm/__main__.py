"""Run one of the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm.queries import JOBS
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )
    job_kwargs = {"output": options.output} if "output" in options else {}
    result_df = options.job(spark, options.data, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    job_parsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = job_parsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        job_parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        if "output" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output", required=True, help="new folder for the shards"
            )
    return parser


if __name__ == "__main__":
    main()

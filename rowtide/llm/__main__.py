"""Run one corpus operator on a directory of tables and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowtide.llm import queries
from rowtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job in the active Spark session, creating one if needed."""
    parser = ArgumentParser(prog="python -m rowtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            summary = job.__doc__.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(name, help=summary)
            subparser.add_argument(
                "--data", required=True, help="the folder of the tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a new Parquet folder"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job.__name__)
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

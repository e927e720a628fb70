"""Command-line interface: ``python -m sensorlake <job> --help``.

Each job is a function in ``jobs``. Its parameters after the Spark session map to CLI options defined in ``options``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sensorlake.cli.jobs import JOBS
from sensorlake.cli.options import OPTIONS
from sensorlake.queries import named_queries
from sensorlake.rules import STANDARD_RULES
from sensorlake.session import build_session
from sensorlake.sources.catalog import Catalog


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    if job_name == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sensorlake").setLevel(logging.INFO)
    spark = spark or build_session(f"sensorlake {job_name}")
    if "rules" in options:
        options["rules"] = (
            Catalog(spark, options["rules"]).read_rules()
            if options["rules"]
            else STANDARD_RULES
        )
    JOBS[job_name](spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorlake", description="Air-quality and sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in list(inspect.signature(job).parameters)[1:]:
            settings = OPTIONS[option]
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required="default" not in settings,
                **settings,
            )
    return parser

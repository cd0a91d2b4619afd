"""Command-line interface: ``python -m mutuals <command>``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mutuals.jobs import files
from mutuals.jobs.calculations import CalculationStore
from mutuals.plans.catalog import all_queries
from mutuals.reading import Reading
from mutuals.sources.dataset import SCHEMAS
from mutuals.sources.text import MalformedLineError
from mutuals.sources.uploads import read_upload_folder


def _run_recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    results = files.recommend_from_files(
        spark,
        options.friends,
        options.output,
        profiles_path=options.profiles,
        score=options.score,
        n=options.n,
        reading=options.reading,
        strict=options.strict,
    )
    print(*results.live_folders())


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = (
        files.read_numbered_lines(spark, path)
        for path in (options.friends, options.profiles)
    )
    findings = files.validate_files(*lines, options.output)
    findings.groupBy("file_name", "finding").count().sort("file_name", "finding").show()


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    requests = spark.read.schema(SCHEMAS["calc_requests"]).parquet(options.requests)
    if options.text_files:
        uploads = read_upload_folder(spark, options.uploads)
    else:
        uploads = spark.read.schema(SCHEMAS["upload_lines"]).parquet(options.uploads)
    served_count = CalculationStore(spark, options.output, options.reading).serve(
        requests, uploads
    )
    print(f"Served {served_count} calculations")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parse_list_length(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "mutuals", description="Friend-of-friend suggestions on Spark"
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    reading_kwargs = {
        "choices": [choice.value for choice in Reading],
        "default": Reading.DOCUMENTED,
    }

    recommend_parser = subparsers.add_parser(
        "recommend", help="turn a friend file into a result file"
    )
    recommend_parser.add_argument(
        "friends", help="the friend file, or a folder of them"
    )
    recommend_parser.add_argument(
        "output", help="the folder for results and rejected lines"
    )
    recommend_parser.add_argument(
        "-n", type=_parse_list_length, default=1, help="suggestions per user, or all"
    )
    recommend_parser.add_argument("--profiles", help="the profile file")
    recommend_parser.add_argument(
        "--score", action="store_true", help="score pairs from --profiles"
    )
    recommend_parser.add_argument("--reading", **reading_kwargs)
    recommend_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    recommend_parser.set_defaults(run=_run_recommend)

    validate_parser = subparsers.add_parser(
        "validate", help="list the doubtful lines of both files"
    )
    validate_parser.add_argument("friends", help="the friend file")
    validate_parser.add_argument("profiles", help="the profile file")
    validate_parser.add_argument("output", help="the folder for the findings")
    validate_parser.set_defaults(run=_run_validate)

    calculate_parser = subparsers.add_parser(
        "calculate", help="run the submitted calculations not yet finished"
    )
    calculate_parser.add_argument("requests", help="a Parquet table of requests")
    calculate_parser.add_argument(
        "uploads", help="a Parquet table of their files' lines"
    )
    calculate_parser.add_argument(
        "output", help="the folder for results and the ledger"
    )
    calculate_parser.add_argument(
        "--text-files", action="store_true", help="uploads is a folder of files"
    )
    calculate_parser.add_argument("--reading", **reading_kwargs)
    calculate_parser.set_defaults(run=_serve)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data set"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data", help="the folder of the data set")
    query_parser.add_argument(
        "--output", help="a new Parquet folder; without it some rows are shown"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, creating one if needed, and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{query.__doc__}" for name, query in all_queries().items()
            )
        )
        return 0
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("mutuals")
        .config("spark.ui.enabled", options.ui)
        .getOrCreate()
    )
    try:
        options.run(spark, options)
    except MalformedLineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0

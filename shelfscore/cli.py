"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfscore.jobs import deliveries, dump, learning, live, search
from shelfscore.operators.search import RejectedRequest
from shelfscore.plans.scratch import scratch_scope
from shelfscore.queries.index import REPORTS, report
from shelfscore.session import get_session
from shelfscore.sources.versions import find_common_version_folder
from shelfscore.streaming import ratings, searches

EXIT_FAULTY_INPUT = 3
EXIT_REJECTED_SEARCH = 4

JOBS: tuple[Callable, ...] = (
    dump.build_catalog,
    dump.build_catalog_strict,
    dump.search_books,
    dump.books_by_rating,
    dump.books_by_author,
    dump.books_by_year,
    dump.list_authors,
    dump.export_catalog_json,
    live.catalog_from_tables,
    search.search_catalog,
    search.list_catalog_authors,
    search.request_outcomes,
    search.batch_search,
    search.compare_catalogs,
    search.author_autocomplete,
    deliveries.merge_rating_totals,
    deliveries.upsert_book_records,
    live.approx_reader_reach,
    live.resolve_author_identities,
    live.detect_rating_fraud,
    learning.predict_ratings,
    learning.score_reader_books,
    learning.recommend_books,
    learning.predict_new_book_rating,
    learning.score_unrated_books,
    learning.reader_segments,
    ratings.stream_rating_summary,
    ratings.stream_catalog,
    ratings.stream_daily_ratings,
    searches.stream_request_answers,
    searches.stream_search_sessions,
    searches.stream_search_to_rating,
    report,
)


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    prog: str = "shelfscore",
    description: str = "Book-rating analytics and catalog search.",
) -> argparse.ArgumentParser:
    """Build a parser whose parsed namespace holds the ``job`` to run and its keyword arguments."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                choices=(
                    sorted(REPORTS)
                    if job is report and parameter.name == "name"
                    else None
                ),
                required=required,
                default=None if required else parameter.default,
                help="required" if required else f"default: {parameter.default}",
            )
    return parser


def _report_result(
    result: DataFrame | dump.StrictBuild | search.SearchResult, output: str
) -> int:
    """Print the job's outcome and return the exit code."""
    if isinstance(result, search.SearchResult):
        print(f"{result.status}: {result.folder}")
    elif isinstance(result, dump.StrictBuild) and not result.succeeded:
        print(
            f"no catalog published: {result.faults.count()} faults, listed in {output}/faults",
            file=sys.stderr,
        )
        return EXIT_FAULTY_INPUT
    else:
        print(f"published under {output}")
        table = result.catalog if isinstance(result, dump.StrictBuild) else result
        if version_dir := find_common_version_folder(table.inputFiles()):
            print(f"current version: {version_dir}")
    return 0


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job, clean up its scratch directories and return the exit code."""
    args = vars((parser or build_parser()).parse_args(argv))
    job = args.pop("job")
    spark = get_session()
    try:
        with scratch_scope(spark):
            return _report_result(job(spark, **args), args["output"])
    except RejectedRequest as error:
        print(error, file=sys.stderr)
        return EXIT_REJECTED_SEARCH

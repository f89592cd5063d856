"""Run the text-file jobs or any predefined query from the command line."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from inspect import signature
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pairsift.domain.exams import SCORE_FILTER, STUDENT_FILTER
from pairsift.jobs import catalogue, honour_roll, sheet_archive, title_match
from pairsift.jobs.loading import read_numbered_lines
from pairsift.jobs.manifest import build_folder_manifest
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG, Nearness
from pairsift.operators.prime_filter import PRIME_LISTS, Primes
from pairsift.operators.screening import DEFAULT_PRIMES, Screening
from pairsift.plans.history import read_roll_as_of
from pairsift.session import build_session
from pairsift.sources.publish import publish_table
from pairsift.sources.scratch import scratch_scope
from pairsift.sources.tables import SCHEMAS, create_small_df

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 if the input or output directory is rejected."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"pairsift: {error}", file=sys.stderr)
        return 1
    return 0


def _run_honour_roll_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join a directory's student.csv and score.csv, and write the honour roll as sorted text."""
    if args.primes and not args.screen:
        raise ValueError("--primes needs --screen")
    screening = Screening(args.screen, args.primes) if args.screen else None
    report = honour_roll.run_paired_roll(
        spark, args.input, args.output, screening, **_get_roll_options(args)
    )
    print(json.dumps(asdict(report)))


def _run_lookup_roll_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join student lines to the last score line for each id, and write the honour roll."""
    report = honour_roll.run_lookup_roll(
        spark, args.students, args.scores, args.output, **_get_roll_options(args)
    )
    print(json.dumps(asdict(report)))


def _run_title_match_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the fuzzy title matches between s2.txt and the other files in a directory."""
    title_match.run_title_match(
        spark, args.input, args.output, Nearness(args.gram_length, args.max_distance)
    )


def _run_title_stages_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match titles in checkpointed stages; rerun to resume an interrupted run."""
    title_match.run_staged_title_match(spark, args.input, args.output)


def _run_title_grams_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run only the first stage of title matching: write each title's n-grams."""
    title_match.run_ngram_stage(spark, args.input, args.output)


def _run_title_postings_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run only the second stage of title matching: write each n-gram's chunked posting lists."""
    title_match.run_posting_stage(spark, args.output)


def _run_title_catalogue_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a directory's title lists and remove near duplicates; a Parquet table of reviews overrides the distance."""
    reviews_df = spark.read.schema(SCHEMAS["title_reviews"]).parquet(args.reviews)
    catalogue.run_title_catalogue(spark, args.input, reviews_df, args.output)


def _run_archive_add_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a Parquet table of exam sheets to an archive partitioned by day, skipping sheets already archived."""
    sheet_archive.archive_sheets(
        spark.read.schema(SCHEMAS["score_sheets"]).parquet(args.sheets), args.archive
    )


def _run_archive_fetch_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the archived sheets for the given student ids, reading only the days that may contain them."""
    ids_df = create_small_df(
        spark, [(student_id,) for student_id in args.ids], "id BIGINT"
    )
    _write_or_show_result(
        sheet_archive.open_sheet_archive(spark, args.archive).fetch(ids_df), args
    )


def _run_roll_at_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the honour roll from a stored history as of a timestamp such as 2025-03-01T12:00."""
    _write_or_show_result(
        read_roll_as_of(spark, args.history, datetime.fromisoformat(args.moment)), args
    )


def _run_import_lines_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a text folder as a table of numbered lines, such as tables/title_lines.parquet."""
    publish_table(read_numbered_lines(spark, args.input), args.table)


def _run_manifest_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files in the two input directories with the join side of each."""
    _write_or_show_result(build_folder_manifest(spark, args.roster, args.titles), args)


def _run_reconcile_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the outputs of honour-roll and lookup-roll."""
    _write_or_show_result(
        honour_roll.reconcile_rolls(spark, args.paired, args.lookup), args
    )


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, such as plans.titles.title_clusters, on a directory of Parquet tables."""
    try:
        query = resolve_name(f"pairsift.{args.name}")
    except AttributeError:
        raise ValueError(f"there is no query {args.name}") from None
    if args.state and "output" not in signature(query).parameters:
        raise ValueError(f"{args.name} stores nothing, so --state does not apply")
    _write_or_show_result(
        query(spark, args.tables, **({"output": args.state} if args.state else {})),
        args,
    )


def _write_or_show_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        publish_table(result_df, args.result)
    else:
        result_df.show(args.show, truncate=80)


def _get_roll_options(args: argparse.Namespace) -> dict:
    return {
        "student_where": args.student_where,
        "score_where": args.score_where,
        "strict": args.strict,
    }


def _parse_primes(text: str) -> Primes:
    return PRIME_LISTS.get(text) or tuple(int(prime) for prime in text.split(","))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pairsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    paired_parser = add_command(
        "honour-roll", _run_honour_roll_command, "input", "output"
    )
    paired_parser.add_argument(
        "--screen",
        choices=DEFAULT_PRIMES,
        help="drop partnerless lines before the shuffle",
    )
    paired_parser.add_argument(
        "--primes",
        type=_parse_primes,
        help=f"{', '.join(PRIME_LISTS)}, or a list like 4787,7919",
    )
    for roll_parser in paired_parser, add_command(
        "lookup-roll", _run_lookup_roll_command, "students", "scores", "output"
    ):
        roll_parser.add_argument(
            "--student-where",
            default=STUDENT_FILTER,
            help="SQL condition; default: %(default)s",
        )
        roll_parser.add_argument(
            "--score-where",
            default=SCORE_FILTER,
            help="SQL condition; default: %(default)s",
        )
        roll_parser.add_argument(
            "--strict", action="store_true", help="fail instead of quarantining"
        )

    match_parser = add_command(
        "title-match", _run_title_match_command, "input", "output"
    )
    match_parser.add_argument(
        "--gram-length",
        type=int,
        default=DEFAULT_SIMILARITY_CONFIG.q,
        help="default: %(default)s",
    )
    match_parser.add_argument(
        "--max-distance",
        default=DEFAULT_SIMILARITY_CONFIG.max_distance,
        help="default: %(default)s",
    )
    add_command("title-stages", _run_title_stages_command, "input", "output")
    add_command("title-grams", _run_title_grams_command, "input", "output")
    add_command("title-postings", _run_title_postings_command, "output")
    add_command(
        "title-catalogue", _run_title_catalogue_command, "input", "reviews", "output"
    )
    add_command("archive-add", _run_archive_add_command, "sheets", "archive")
    add_command("import-lines", _run_import_lines_command, "input", "table")

    query_parser = add_command("query", _run_query_command, "name", "tables")
    query_parser.add_argument(
        "--state", help="folder for the tables, filters or models that the query stores"
    )
    report_parsers = add_command(
        "manifest", _run_manifest_command, "roster", "titles"
    ), add_command("reconcile", _run_reconcile_command, "paired", "lookup")
    fetch_parser = add_command("archive-fetch", _run_archive_fetch_command, "archive")
    fetch_parser.add_argument("ids", type=int, nargs="+")
    for report_parser in (
        query_parser,
        fetch_parser,
        add_command("roll-at", _run_roll_at_command, "history", "moment"),
        *report_parsers,
    ):
        report_parser.add_argument(
            "--result", help="new folder for the whole result, as Parquet"
        )
        report_parser.add_argument(
            "--show", type=int, default=20, help="without --result, the rows to print"
        )
    return parser

"""Forecast the final totals of cricket innings from ball-by-ball data."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from inningscast.models.features import NoTrainingRowsError
from inningscast.models.forest import FOREST_DEPTH
from inningscast.models.store import load_models
from inningscast.operators.cleaning import temporal_split
from inningscast.operators.columns import MissingColumnsError
from inningscast.plans.forecasting import answer_requests, train_and_compare
from inningscast.plans.ingestion import Archive, ingest_csv
from inningscast.plans.preparation import clean_archive
from inningscast.plans.workflow import run_from_csv
from inningscast.queries.catalog import all_queries
from inningscast.rules import Rules
from inningscast.session import build_session
from inningscast.sources.csv_files import scan_csv
from inningscast.sources.sinks import ValidationResult, read_accepted, write_table
from inningscast.sources.tables import allowed_teams
from inningscast.streaming.exports import ExportLoader

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Spark error conditions caused by invalid arguments or data, reported without a stack trace.
_USER_ERRORS = {
    "PATH_ALREADY_EXISTS": "{outputPath} exists already. Results go to a new folder.",
    "PATH_NOT_FOUND": "{path} does not exist.",
    "USER_RAISED_EXCEPTION": "{errorMessage}",
}

_PATH_HELP = {
    "csv": "a CSV export, or a folder of them",
    "deliveries": "a Parquet table of deliveries",
    "requests": "forecast requests, as Parquet or as a .csv file",
    "models": "a folder of saved models",
    "archive": "the folder of the versioned archive",
    "data": "a folder of Parquet tables",
    "output": "the folder for the results",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("inningscast").setLevel(logging.INFO)
    try:
        arguments.command(build_session(), arguments).show(arguments.show, truncate=40)
    except (MissingColumnsError, NoTrainingRowsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except PySparkException as error:
        if error.getCondition() not in _USER_ERRORS:
            raise
        message = _USER_ERRORS[error.getCondition()].format_map(
            error.getMessageParameters()
        )
        parser.exit(1, f"{parser.prog}: {message}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="inningscast", description=__doc__)
    subparsers = parser.add_subparsers(title="commands", required=True)

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg in path_args:
            subparser.add_argument(
                f"--{arg}", required=True, metavar="PATH", help=_PATH_HELP[arg]
            )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return subparser

    _add_depth_option(
        _add_rule_options(add_command("run", _run, "csv", "requests", "output"))
    )
    add_command("ingest", _ingest, "csv", "output")
    add_command("merge", _merge, "csv", "deliveries", "archive")

    watch_parser = _add_rule_options(add_command("watch", _watch, "csv", "output"))
    watch_parser.add_argument(
        "--interval", help="keep running, and look this often, as in '30 seconds'"
    )

    clean_parser = _add_rule_options(
        add_command("clean", _clean, "deliveries", "output")
    )
    clean_parser.add_argument(
        "--strict", action="store_true", help="fail on an unusable date"
    )

    _add_depth_option(
        _add_rule_options(add_command("train", _train, "deliveries", "output"))
    )

    score_parser = add_command("score", _score, "models", "requests", "output")
    score_parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid request"
    )

    query_parser = _add_depth_option(
        add_command("query", _query, "data"), default=argparse.SUPPRESS
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list below"
    )
    query_parser.add_argument(
        "--save", metavar="PATH", help="store the result as a new Parquet table"
    )
    query_parser.add_argument(
        "--output",
        default=argparse.SUPPRESS,
        metavar="PATH",
        help="where a job writes, and a stream resumes",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in all_queries().items()
    ).replace("%", "%%")
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    team_group = parser.add_mutually_exclusive_group(required=True)
    team_group.add_argument("--teams", nargs="+", metavar="NAME", help="the allow-list")
    team_group.add_argument(
        "--register", metavar="PATH", help="a Parquet table of (team, allowed)"
    )
    parser.add_argument(
        "--warmup-overs",
        type=float,
        default=Rules.warmup_overs,
        metavar="OVERS",
        help="leave out earlier deliveries (default: %(default)s)",
    )
    parser.add_argument(
        "--last-training-season",
        type=int,
        default=Rules.last_training_season,
        metavar="YEAR",
        help="test on later seasons (default: %(default)s)",
    )
    return parser


def _add_depth_option(
    parser: argparse.ArgumentParser, default: int | str = FOREST_DEPTH
) -> argparse.ArgumentParser:
    def depth(text: str) -> int | None:
        return None if text == "full" else int(text)

    parser.add_argument(
        "--forest-depth",
        type=depth,
        default=default,
        metavar="LEVELS",
        help=f"the depth of the forest's trees, or 'full' (default: {FOREST_DEPTH})",
    )
    return parser


def _build_rules(spark: SparkSession, arguments: argparse.Namespace) -> Rules:
    teams = arguments.teams or allowed_teams(spark.read.parquet(arguments.register))
    return Rules(tuple(teams), arguments.warmup_overs, arguments.last_training_season)


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    # Disable type inference so that request ids such as 01 and 1 stay distinct.
    return scan_csv(spark, path, infer_types=False)


def _get_accepted_rows(result: ValidationResult) -> DataFrame:
    logger.info("%d rows are in the quarantine", result.quarantined.count())
    return result.accepted


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the end-to-end pipeline, from CSV exports to model comparison and forecasts."""
    requests = _read_requests(spark, arguments.requests)
    rules = _build_rules(spark, arguments)
    depth = arguments.forest_depth
    return run_from_csv(
        arguments.csv, requests, rules, arguments.output, forest_depth=depth
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table, and quarantine the malformed lines."""
    return _get_accepted_rows(ingest_csv(spark, arguments.csv, arguments.output))


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Merge CSV exports into an archive initialised from the given deliveries."""
    archive = Archive(arguments.archive, read_accepted(spark, arguments.deliveries))
    return archive.merge_folder(arguments.csv)


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Incrementally load new CSV exports into a cleaned table."""
    loader = ExportLoader(spark, arguments.output, interval=arguments.interval)
    loader.start(arguments.csv, _build_rules(spark, arguments)).awaitTermination()
    return _get_accepted_rows(loader.deliveries())


def _clean(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Clean a table of deliveries."""
    deliveries = read_accepted(spark, arguments.deliveries)
    rules = _build_rules(spark, arguments)
    return _get_accepted_rows(
        clean_archive(deliveries, rules, arguments.output, arguments.strict)
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Fit, compare and save the four models."""
    deliveries = read_accepted(spark, arguments.deliveries)
    rules = _build_rules(spark, arguments)
    split = temporal_split(deliveries, rules)
    return train_and_compare(split, rules, arguments.output, arguments.forest_depth)


def _score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Score forecast requests with the saved linear model."""
    model = load_models(spark, arguments.models, ["linear"])["linear"]
    requests = _read_requests(spark, arguments.requests)
    rules = Rules(model.space.teams)
    return answer_requests(requests, model, rules, arguments.output, arguments.strict)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a named report or job on a folder of tables."""
    query_fn = all_queries()[arguments.name]
    cli_args = vars(arguments)
    options = {
        name: cli_args[name] for name in ("output", "forest_depth") if name in cli_args
    }
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(
            f"{arguments.name} takes no --{min(unsupported).replace('_', '-')}"
        )
    result_df = query_fn(spark, arguments.data, **options)
    return write_table(result_df, arguments.save) if arguments.save else result_df

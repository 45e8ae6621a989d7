"""CLI for running the main jobs on arbitrary paths and predefined queries on a data directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfit.jobs.analysis import (
    analyse_deliveries,
    analyse_splits,
    verify_winning_model,
)
from reelfit.jobs.ingest import load_movies, load_ratings, unpack_deliveries
from reelfit.jobs.prepare import prepare_deliveries
from reelfit.jobs.serving import score_requests
from reelfit.operators.splitting import DEFAULT_SEED
from reelfit.plans import all_queries
from reelfit.session import RECOMMENDED_SETTINGS
from reelfit.sources.archives import read_zip_files
from reelfit.sources.csv_splits import load_splits, read_split_files
from reelfit.sources.folders import IncompleteOutputError
from reelfit.sources.origins import ChangedInputError
from reelfit.sources.retention import find_superseded_outputs
from reelfit.sources.scratch import removing_staged_tables
from reelfit.sources.store import Store
from reelfit.sources.tables import LINES_SCHEMA, SCHEMAS
from reelfit.sources.text_files import read_text_files

Options = argparse.Namespace

_ARCHIVES_HELP = "a folder of zip files, or a .parquet table of archives"
_TEXT_LINES_HELP = "a folder of text files, or a .parquet table of lines"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the active or a new Spark session and print the result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    builder = SparkSession.builder.appName(f"reelfit {options.command}")
    spark = builder.config(map=RECOMMENDED_SETTINGS).getOrCreate()
    try:
        with removing_staged_tables(spark):
            options.run(spark, options).show(options.rows, truncate=False)
    except (ChangedInputError, FileNotFoundError, IncompleteOutputError) as error:
        parser.exit(1, f"reelfit: {error}\n")


def _unpack(spark: SparkSession, options: Options) -> DataFrame:
    """Unpack zipped deliveries into a table of lines."""
    return unpack_deliveries(_read_archives(spark, options.input), options.output)


def _load_ratings(spark: SparkSession, options: Options) -> DataFrame:
    """Load new rating files into a typed table and quarantine their bad lines."""
    return (
        load_ratings(_read_lines(spark, options.input), options.output)
        .groupBy("status")
        .count()
    )


def _load_movies(spark: SparkSession, options: Options) -> DataFrame:
    """Load new movie files into a typed table and quarantine their bad lines."""
    return (
        load_movies(_read_lines(spark, options.input), options.output)
        .groupBy("status")
        .count()
    )


def _prepare(spark: SparkSession, options: Options) -> DataFrame:
    """Turn zipped deliveries into train, test, validation and dev CSV files."""
    df = prepare_deliveries(
        _read_archives(spark, options.input), options.output, options.seed
    )
    return df.groupBy("split").count()


def _leaderboard(spark: SparkSession, options: Options) -> DataFrame:
    """Fit, tune and rank all twelve models on saved splits."""
    read_splits = read_split_files if options.plain_files else load_splits
    return analyse_splits(read_splits(spark, options.input), options.output)


def _study(spark: SparkSession, options: Options) -> DataFrame:
    """Run prepare and leaderboard in one go."""
    return analyse_deliveries(
        _read_archives(spark, options.input), options.output, options.seed
    )


def _verify(spark: SparkSession, options: Options) -> DataFrame:
    """Reproduce the winning model's summary from raw rating lines."""
    return verify_winning_model(
        _read_lines(spark, options.input), options.output, options.seed
    )


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Predict scoring requests with a published model."""
    requests = spark.read.schema(SCHEMAS["score_requests"]).parquet(options.input)
    return score_requests(requests, options.model, options.output)


def _superseded(spark: SparkSession, options: Options) -> DataFrame:
    """List what an output folder no longer needs. Nothing is removed."""
    return find_superseded_outputs(spark, options.output)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query on a data folder."""
    query = all_queries()[options.name]
    if options.output is None:
        return query(spark, options.input)
    if "output" in inspect.signature(query).parameters:
        return query(spark, options.input, options.output)
    store = Store(spark, options.output)
    store.commit(replace={options.name: query(spark, options.input)})
    return store.read(options.name)


def _read_archives(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_or_files(spark, path, SCHEMAS["rating_archives"], read_zip_files)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_or_files(spark, path, LINES_SCHEMA, read_text_files)


def _read_table_or_files(
    spark: SparkSession, path: str, schema: str, read_files: Callable[..., DataFrame]
) -> DataFrame:
    is_table = path.rstrip("/").endswith(".parquet")
    df = (
        spark.read.schema(schema).parquet(path) if is_table else read_files(spark, path)
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"{path} holds no input files.")
    return df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelfit", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        command.set_defaults(run=handler)
        return command

    def add_job(
        name: str, handler: Callable[..., DataFrame], input_help: str
    ) -> argparse.ArgumentParser:
        job = add_command(name, handler)
        job.add_argument("input", help=input_help)
        job.add_argument("output", help="the folder to write to")
        return job

    add_job("unpack", _unpack, _ARCHIVES_HELP)
    add_job("load-ratings", _load_ratings, _TEXT_LINES_HELP)
    add_job("load-movies", _load_movies, _TEXT_LINES_HELP)
    for job in (
        add_job("prepare", _prepare, _ARCHIVES_HELP),
        add_job("study", _study, _ARCHIVES_HELP),
        add_job("verify", _verify, _TEXT_LINES_HELP),
    ):
        job.add_argument(
            "--seed", type=int, default=DEFAULT_SEED, help="decides the split"
        )
    add_job("leaderboard", _leaderboard, "a folder of saved splits").add_argument(
        "--plain-files",
        action="store_true",
        help="read sets that another tool has written, as folders or as train.csv and so on",
    )
    add_job("score", _score, "a Parquet table of requests").add_argument(
        "--model", required=True, help="the folder of a published model"
    )
    add_command("superseded", _superseded).add_argument(
        "output", help="the folder of any job"
    )
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="see 'list'"
    )
    query.add_argument("input", help="a data folder")
    query.add_argument("output", nargs="?", help="the folder to write to, if any")
    return parser

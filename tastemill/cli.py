"""Command-line interface for batch jobs, streaming jobs and predefined queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill import queries, schemas
from tastemill.plans import (
    deliveries,
    evaluate,
    experiment,
    ingest,
    prepare,
    register,
    retrain,
    train,
    versioning,
)
from tastemill.plans import inspect as inspection
from tastemill.session import build_session
from tastemill.sources.formats import scan_parquet, sink_parquet
from tastemill.sources.lines import scan_lines
from tastemill.sources.rating_logs import read_ratings
from tastemill.sources.records import LOG, scan_runs
from tastemill.sources.tables import table, table_path
from tastemill.streaming import activity, intake, modelling
from tastemill.streaming.replay import read_parquet_stream

# Maps each streaming job name to its class and the schemas of its input directories.
STREAM_JOBS = {
    "ingest": (intake.IngestRatings, [schemas.RATINGS_SCHEMA]),
    "dedup": (intake.DedupRatings, [schemas.RATINGS_SCHEMA]),
    "encode": (intake.EncodeIds, [schemas.RATINGS_SCHEMA]),
    "match-reviews": (
        intake.MatchReviews,
        [schemas.LINES_SCHEMA, schemas.RATINGS_SCHEMA],
    ),
    "daily-activity": (activity.DailyActivity, [schemas.RATINGS_SCHEMA]),
    "trending": (activity.TrendingItems, [schemas.RATINGS_SCHEMA]),
    "item-ratings": (activity.CurrentItemRatings, [schemas.RATINGS_SCHEMA]),
    "sessions": (activity.UserSessions, [schemas.RATINGS_SCHEMA]),
    "rolling-split": (modelling.RollingSplit, [schemas.INTERACTIONS_SCHEMA]),
    "live-evaluation": (modelling.LiveEvaluation, [schemas.INTERACTIONS_SCHEMA]),
    "live-lists": (modelling.RefreshRecommendations, [schemas.INTERACTIONS_SCHEMA]),
}


def inspect_csv(spark: SparkSession, exports_path: str) -> DataFrame:
    """Profile a raw CSV file or directory: its first records, and each column's type and value categories."""
    return inspection.inspect_csv_lines(scan_lines(spark, exports_path))


def ingest_ratings(spark: SparkSession, exports_path: str, output: str) -> DataFrame:
    """Load CSV exports with differing headers into a typed table, quarantining invalid records."""
    return ingest.ingest_rating_lines(scan_lines(spark, exports_path), output)


def ingest_reviews(spark: SparkSession, dump_path: str, output: str) -> DataFrame:
    """Load a JSON Lines review dump into a typed table, quarantining invalid records."""
    return ingest.ingest_review_lines(scan_lines(spark, dump_path), output)


def reviews_to_ratings(spark: SparkSession, dump_path: str, csv_path: str) -> DataFrame:
    """Convert a JSON Lines review dump to a gzipped CSV rating log."""
    return ingest.reviews_to_ratings(scan_lines(spark, dump_path), csv_path)


def _read_delivery(spark: SparkSession, delivery_path: str, store: str) -> DataFrame:
    """Return a delivery's parsed rows and append its malformed lines to the store's quarantine table."""
    rating_log = read_ratings(spark, delivery_path)
    if not rating_log.unreadable.isEmpty():
        rating_log.unreadable.write.parquet(
            table_path(store, "quarantine"), mode="append"
        )
    return rating_log.rows


def append(spark: SparkSession, delivery_path: str, store: str) -> DataFrame:
    """Merge a delivery's new user-item pairs into an encoded table, extending its id mappings."""
    interactions = deliveries.InteractionStore(spark, store)
    interactions.merge(_read_delivery(spark, delivery_path, store))
    return interactions.table.read()


def upsert(spark: SparkSession, delivery_path: str, store: str) -> DataFrame:
    """Upsert a delivery into the table of each user's current rating per item."""
    current_ratings = deliveries.CurrentRatings(spark, store)
    version = current_ratings.upsert(_read_delivery(spark, delivery_path, store))
    return current_ratings.compared_with(version)


def backfill(spark: SparkSession, delivery_path: str, store: str) -> DataFrame:
    """Backfill a month-partitioned log from a Parquet delivery, skipping rows whose seq already exists."""
    return deliveries.MonthlyLog(spark, store).add(scan_parquet(spark, delivery_path))


def version(spark: SparkSession, data_dir: str, store: str, *tables: str) -> DataFrame:
    """Commit the named tables in a directory as a new version, storing only those that changed."""
    artifacts = versioning.ArtifactStore(spark, store)
    artifacts.commit({name: table(spark, data_dir, name) for name in tables})
    return artifacts.history()


def stream(
    spark: SparkSession,
    job: str,
    folder: str,
    *inboxes: str,
    static_path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in its input directories.

    The job stops after processing all available data, unless --every sets a trigger interval such as "1 minute".
    Use --static-path to pass the recommendation lists to live-evaluation or the item factors to live-lists.
    """
    job_class, input_schemas = STREAM_JOBS[job]
    static_tables = [scan_parquet(spark, static_path)] if static_path else []
    stream_job = job_class(spark, folder, *static_tables)
    streams = [
        read_parquet_stream(spark, *source)
        for source in zip(inboxes, input_schemas, strict=True)
    ]
    stream_job.start(
        *streams, **({"processingTime": every} if every else {})
    ).awaitTermination()
    return stream_job.result()


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    return queries.catalog()[name](spark, data_dir)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "profile": inspection.profile_ratings,
    "inspect-csv": inspect_csv,
    "inspect-reviews": inspection.inspect_reviews,
    "ingest-ratings": ingest_ratings,
    "ingest-reviews": ingest_reviews,
    "reviews-to-ratings": reviews_to_ratings,
    "filter-core": prepare.filter_core,
    "prepare": prepare.prepare_interactions,
    "split-last": prepare.split_last,
    "split-by-time": prepare.split_by_time,
    "fit": train.fit_factors,
    "train": train.train_recommender,
    "recommend": train.recommend,
    "tune": train.tune_factors,
    "train-popularity": train.train_popularity,
    "train-interest": train.train_interest_model,
    "train-stars": train.train_star_model,
    "train-reranker": train.train_reranker,
    "train-embeddings": train.train_embeddings,
    "segment": train.segment_users,
    "refresh": train.refresh_model,
    "evaluate": evaluate.evaluate_lists,
    "start-register": register.start_register,
    "leaderboard": register.leaderboard,
    "publish": evaluate.publish_lists,
    "experiment": experiment.run_experiment,
    "shop-lists": experiment.shop_lists,
    "runs": scan_runs,
    "append": append,
    "retrain": retrain.retrain_after_delivery,
    "upsert": upsert,
    "backfill": backfill,
    "version": version,
    "stream": stream,
    "query": query,
}

# Allowed values for arguments with a fixed set of choices.
ARGUMENT_CHOICES = {"job": list(STREAM_JOBS), "name": sorted(queries.catalog())}


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if parameter.kind is parameter.VAR_POSITIONAL:
        parser.add_argument(name, nargs="+")
    elif name in ARGUMENT_CHOICES:
        parser.add_argument(
            name,
            choices=ARGUMENT_CHOICES[name],
            metavar=name,
            help=", ".join(ARGUMENT_CHOICES[name]),
        )
    elif default is parameter.empty:
        parser.add_argument(name)
    elif default is False:
        parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
    elif default is None:
        parser.add_argument(f"--{name.replace('_', '-')}")
    else:
        kwargs = (
            {"type": type(default[0]), "nargs": "+"}
            if isinstance(default, tuple)
            else {"type": type(default)}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures: required parameters are positional, the rest are options."""
    parser = argparse.ArgumentParser(prog="tastemill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="result rows to print (default: 50)",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="also write the command's result as a Parquet table",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = inspect.getdoc(command).replace("``", "")
        command_parser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in _get_command_parameters(command):
            _add_argument(command_parser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    LOG.setLevel(logging.INFO)
    command = COMMANDS[options.command]
    args = []
    kwargs = {}
    for parameter in _get_command_parameters(command):
        value = getattr(options, parameter.name)
        if parameter.kind is parameter.KEYWORD_ONLY:
            kwargs[parameter.name] = value
        else:
            args += value if parameter.kind is parameter.VAR_POSITIONAL else [value]
    spark = build_session(f"tastemill {options.command}", options.master)
    result_df = command(spark, *args, **kwargs)
    if options.save:
        result_df = sink_parquet(result_df, options.save)
    result_df.show(options.show, truncate=False)

"""Run the jobs and predefined queries from a shell or with ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haunts.jobs import erasure, etl, refresh, serving, training
from haunts.models.recommendations import CANDIDATES
from haunts.models.splits import SEED
from haunts.operators.cohorts import COHORT_SIZE
from haunts.operators.interactions import select_rated_pairs
from haunts.queries import (
    checkins,
    friends,
    graph,
    models,
    next_venue,
    profiles,
    publishing,
    streams,
    travel,
    venues,
)
from haunts.queries import serving as serving_queries
from haunts.session import build_session
from haunts.sources.database import Database
from haunts.sources.tables import read_parquet_sources
from haunts.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and write or show its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("haunts").setLevel(logging.INFO)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result is not None and options.output:
        result.write.orc(options.output)
    elif result is not None:
        result.show()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``haunts.queries`` that take a session and a source folder, keyed by name."""
    modules = (
        checkins,
        friends,
        graph,
        models,
        next_venue,
        profiles,
        publishing,
        streams,
        travel,
        venues,
    )
    return {
        name: function
        for module in (*modules, serving_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "folder" in inspect.signature(function).parameters
    }


def _etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the source tables and publish every dataset."""
    if options.source.startswith("jdbc:"):
        sources = Database(options.source, options.jdbc_driver).sources(spark)
    else:
        sources = read_parquet_sources(spark, options.source)
    etl.run_etl(sources, Warehouse(spark, options.root))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of new check-ins into the published matrix and profiles."""
    warehouse = Warehouse(spark, options.root)
    batch_sources = warehouse.raw_sources().with_checkins(
        read_parquet_sources(spark, options.batch).checkins
    )
    refresh.merge_interactions(batch_sources, warehouse)
    refresh.refresh_profiles(batch_sources, warehouse)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and save the rating model, and report its error."""
    warehouse = Warehouse(spark, options.root)
    model_folder = options.model or warehouse.model_folder
    if options.tune:
        return training.run_tuning(
            select_rated_pairs(warehouse.interactions.read()),
            model_folder,
            seed=options.seed,
        )
    return training.run_training(warehouse, model_folder, options.seed)


def _recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve the saved model's top-ranked venues within each user's home geohash cell."""
    warehouse = Warehouse(spark, options.root)
    model_folder = options.model or warehouse.model_folder
    return serving.serve_local_recommendations(
        warehouse, model_folder, options.candidates, options.size
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve friends' venues, next venues and closest friends for the most active users."""
    return serving.cohort_report(
        Warehouse(spark, options.root), options.as_of, options.size
    )


def _serve(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve local venues, friends' venues, next venues and closest friends for the selected users."""
    warehouse = Warehouse(spark, options.root)
    model_folder = options.model or warehouse.model_folder
    return serving.serve_users(
        warehouse, model_folder, _get_selected_users(spark, options), options.as_of
    )


def _maps(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve travel maps for the selected users, defaulting to the most connected users."""
    return serving.serve_travel_maps(
        Warehouse(spark, options.root),
        _get_selected_users(spark, options),
        options.size,
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Permanently erase the selected users from the datasets and the model, and report any remaining data."""
    warehouse = Warehouse(spark, options.root)
    selected_users = _get_selected_users(spark, options)
    model_folder = options.model or warehouse.model_folder
    erasure.erase_users(warehouse, model_folder, selected_users)
    return erasure.audit_users(warehouse, model_folder, selected_users)


def _get_selected_users(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return options.users and spark.createDataFrame(
        [(user,) for user in set(options.users)], "user_id bigint"
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of source tables."""
    return discover_queries()[options.name](spark, options.source)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haunts", description="Check-in analytics and venue recommendations."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, has_result: bool = True) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if has_result:
            subparser.add_argument(
                "--output",
                help="a new folder for the result as ORC; otherwise a few rows show",
            )
        return subparser.add_argument

    root_help = "the warehouse folder"
    model_help = "the model folder, by default <root>/rating_model"

    add_arg = add_command("etl", _etl, has_result=False)
    add_arg("source", help="a folder of <table>.parquet, or a jdbc: address")
    add_arg("root", help=root_help)
    add_arg(
        "--jdbc-driver", help="the JDBC class, if the address alone does not tell it"
    )

    add_arg = add_command("refresh", _refresh, has_result=False)
    add_arg("batch", help="a folder with the new checkins.parquet")
    add_arg("root", help=root_help)

    add_arg = add_command("train", _train)
    add_arg("root", help=root_help)
    add_arg("--model", help=model_help)
    add_arg("--seed", type=int, default=SEED)
    add_arg(
        "--tune", action="store_true", help="choose the settings by cross-validation"
    )

    add_arg = add_command("recommend", _recommend)
    add_arg("root", help=root_help)
    add_arg("--model", help=model_help)
    add_arg(
        "--candidates",
        type=int,
        default=CANDIDATES,
        help="the length of the list before the cell filter",
    )
    add_arg("--size", type=int, help="serve only this many of the most active users")

    add_arg = add_command("report", _report)
    add_arg("root", help=root_help)
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="the time that visits are aged against",
    )
    add_arg("--size", type=int, default=COHORT_SIZE, help="the number of users")

    add_arg = add_command("serve", _serve)
    add_arg("root", help=root_help)
    add_arg("--model", help=model_help)
    add_arg("--users", type=int, nargs="+", required=True, help="the ids to serve")
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="the time that visits are aged against",
    )

    add_arg = add_command("maps", _maps)
    add_arg("root", help=root_help)
    add_arg("--users", type=int, nargs="+", help="the ids to serve")
    add_arg(
        "--size",
        type=int,
        default=COHORT_SIZE,
        help="the number of users, if none are chosen",
    )

    add_arg = add_command("erase", _erase)
    add_arg("root", help=root_help)
    add_arg("--model", help=model_help)
    add_arg("--users", type=int, nargs="+", required=True, help="the ids to erase")

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("source", help="a folder of <table>.parquet")
    return parser

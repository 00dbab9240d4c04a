"""Command-line interface. Spark configuration comes from `spark-submit` or `spark-defaults.conf`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from podiumflow.catalog import discover_dataset_jobs
from podiumflow.domain import BIO_TABLE, RESULTS_TABLE
from podiumflow.plans.athlete_history import RECORD_COLUMNS
from podiumflow.plans.lake import LAYERS, refresh_lake
from podiumflow.plans.transfers import SCAN_KEYS, copy_to_bronze, table_to_topic
from podiumflow.session import build_session
from podiumflow.sources.connections import Connections
from podiumflow.sources.database import KeyRanges
from podiumflow.sources.lake import Lake
from podiumflow.streaming.features import PlainFeatureTable, feature_service
from podiumflow.streaming.readers import print_features
from podiumflow.workspace import materialize

# Keys of the two source tables in the connections file.
_ROLES = {BIO_TABLE: "bio", RESULTS_TABLE: "results"}


def _lake(arguments: argparse.Namespace) -> None:
    """Rebuild the lake, or selected layers, from the CSV files in the landing zone."""
    refresh_lake(
        Lake(build_session(), arguments.lake), arguments.landing, arguments.layers
    )


def _build_key_ranges(arguments: argparse.Namespace, table: str) -> KeyRanges:
    bounds = getattr(arguments, f"{_ROLES[table]}_bounds")
    return KeyRanges(SCAN_KEYS[table], arguments.ranges, bounds and tuple(bounds))


def _copy_database(arguments: argparse.Namespace) -> None:
    """Overwrite the lake's bronze layer with the two database tables."""
    spark = build_session()
    connections = Connections.from_file(spark, arguments.connections)
    sources = {
        table: (connections.table(role), _build_key_ranges(arguments, table))
        for table, role in _ROLES.items()
    }
    copy_to_bronze(Lake(spark, arguments.lake), sources)


def _features(arguments: argparse.Namespace) -> None:
    """Compute running means over the results stream and publish to a topic and a database table."""
    connections = Connections.from_file(build_session(), arguments.connections)
    bio = (
        _build_key_ranges(arguments, BIO_TABLE)
        .scan(connections.table("bio"))
        .select(*RECORD_COLUMNS)
    )
    results_topic = connections.topic("results")
    feature_table = connections.table("features")
    if arguments.seed:
        table_to_topic(
            connections.table("results"),
            results_topic,
            _build_key_ranges(arguments, RESULTS_TABLE),
        )
    service = feature_service(
        results_topic,
        materialize(bio, "athletes") if arguments.fixed_athletes else bio,
        connections.topic("features"),
        PlainFeatureTable(feature_table) if arguments.plain_table else feature_table,
        arguments.checkpoint,
        plain_messages=arguments.plain_messages,
    )
    if arguments.once:
        service.drain()
    else:
        service.start(arguments.interval).awaitTermination()


def _print_features(arguments: argparse.Namespace) -> None:
    """Print the contents of the feature topic and exit."""
    print_features(
        Connections.from_file(build_session(), arguments.connections).topic("features")
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available dataset jobs."""
    for name, job in sorted(discover_dataset_jobs().items()):
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job on a dataset, and show or save its result."""
    result = discover_dataset_jobs()[arguments.job](
        build_session(arguments.job), arguments.data
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="podiumflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    lake_parser = add_command("lake", _lake)
    lake_parser.add_argument(
        "--landing", required=True, help="folder with the CSV files of each table"
    )
    lake_parser.add_argument("--lake", required=True, help="folder of the three layers")
    lake_parser.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    copy_parser = add_command("copy-database", _copy_database)
    copy_parser.add_argument("--lake", required=True, help="folder of the three layers")

    features_parser = add_command("features", _features)
    for db_parser in (copy_parser, features_parser):
        db_parser.add_argument(
            "--connections", required=True, help="TOML file of tables and topics"
        )
        db_parser.add_argument(
            "--ranges", type=int, default=10, help="parallel reads of a table"
        )
        for table, role in _ROLES.items():
            db_parser.add_argument(
                f"--{role}-bounds",
                type=int,
                nargs=2,
                metavar=("LOW", "HIGH"),
                help=f"usual span of {SCAN_KEYS[table]}; without it, the keys are counted first",
            )
    features_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for saved progress"
    )
    features_parser.add_argument(
        "--seed", action="store_true", help="first publish the results table"
    )
    features_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    features_parser.add_argument(
        "--interval", default="1 second", help="time between micro-batches"
    )
    features_parser.add_argument(
        "--fixed-athletes",
        action="store_true",
        help="read the athlete table once at launch instead of for every micro-batch",
    )
    features_parser.add_argument(
        "--plain-table",
        action="store_true",
        help="write only the seven feature columns to the table, at least once",
    )
    features_parser.add_argument(
        "--plain-messages",
        action="store_true",
        help="publish only the seven feature fields",
    )

    print_parser = add_command("print-features", _print_features)
    print_parser.add_argument(
        "--connections", required=True, help="TOML file of tables and topics"
    )

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=sorted(discover_dataset_jobs()), metavar="job"
    )
    run_parser.add_argument("--data", required=True, help="folder of the dataset")
    run_parser.add_argument(
        "--output", help="new folder to store the result in as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)

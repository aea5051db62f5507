"""The command line: one subcommand per job. Run it directly or through spark-submit."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from channelmill.entities import ENTITIES_BY_NOUN
from channelmill.operators.documents import document_sizes, explode_section
from channelmill.operators.frames import create_literal_df
from channelmill.operators.requests import get_names_to_migrate
from channelmill.plans import export, harvest, ingest, load, maintenance, menu, migrate
from channelmill.plans.top_up import top_up
from channelmill.plans.views import register_views
from channelmill.registry import all_queries
from channelmill.session import build_session
from channelmill.sources.catalog import DOCUMENTS, REQUESTS, SCHEMAS, Catalog
from channelmill.sources.database import Database
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    ENDPOINT_BY_ENTITY,
    VIDEO_ENDPOINT,
)
from channelmill.streaming import loads, monitors
from channelmill.streaming.runtime import drain

SUMMARIES = {
    "hourly-errors": monitors.HOURLY_ERRORS,
    "listing-progress": monitors.LISTING_PROGRESS,
    "video-pairs": monitors.VIDEO_PAIRS,
}
MONITOR_TABLES = {
    "channel-stats": monitors.channel_stats_table,
    **{name: summary.table for name, summary in SUMMARIES.items()},
}
STREAMING_JOBS = ["queue", "migrate", "comments", *MONITOR_TABLES]


@dataclass(frozen=True)
class Places:
    """Where the requests and responses, the document store and the warehouse are."""

    data: Catalog
    store: Catalog
    warehouse: Catalog

    @property
    def spark(self) -> SparkSession:
        return self.data.spark


def _ingest(places: Places, args: Namespace) -> DataFrame:
    """Take landed JSON Lines responses into the response tables."""
    return ingest.ingest_responses(args.landing, places.data)


def _import_documents(places: Places, args: Namespace) -> None:
    """Take a JSON Lines export of channel documents into the store."""
    lines = ingest.read_export_lines(places.spark, args.files, args.batch)
    ingest.import_documents(lines, places.store)


def _harvest(places: Places, args: Namespace) -> DataFrame:
    """Store a document for each requested channel that is not stored yet."""
    if args.channel and args.batch is None:
        channel_ids = create_literal_df(
            places.spark, zip(args.channel), "channel_id string"
        )
        return harvest.harvest_ids(channel_ids, places.data.responses(), places.store)
    if args.channel:
        asked = [(args.batch, "harvest", channel_id) for channel_id in args.channel]
        schema = "batch_id bigint, kind string, channel_id string"
        requests = create_literal_df(places.spark, asked, schema)
    else:
        requests = places.data.read(REQUESTS)
        if args.batch is not None:
            requests = requests.where(requests["batch_id"] == args.batch)
    return harvest.harvest(requests, places.data.responses(), places.store)


def _top_up(places: Places, _args: Namespace) -> DataFrame:
    """Store the playlists, videos and comments that later fetches of known channels add."""
    return document_sizes(top_up(places.data.responses(), places.store))


def _migrate(places: Places, args: Namespace) -> DataFrame:
    """Load stored documents into the four typed tables."""
    names = None
    if args.name:
        names = create_literal_df(places.spark, zip(args.name), "channel_name string")
    elif args.requested:
        names = get_names_to_migrate(places.data.read(REQUESTS))
    reports = migrate.migrate(places.store, places.warehouse, names, args.from_batch)
    return load.reports_to_df(places.spark, reports)


def _load(places: Places, _args: Namespace) -> DataFrame:
    """Load the responses straight into the four typed tables, without documents."""
    responses = places.data.responses(ENDPOINT_BY_ENTITY.values())
    return load.reports_to_df(
        places.spark, load.load_responses(responses, places.warehouse)
    )


def _browse(places: Places, args: Namespace) -> DataFrame:
    """List the stored records of one kind, untyped."""
    return explode_section(places.store.read(DOCUMENTS), ENTITIES_BY_NOUN[args.kind])


def _ask(places: Places, args: Namespace) -> DataFrame:
    """Answer one of the ten questions, or show the menu."""
    if args.number is None:
        titles = [(number, question.title) for number, question in menu.MENU.items()]
        return create_literal_df(places.spark, titles, "number int, question string")
    return menu.ask(places.warehouse, args.number)


def _report(places: Places, args: Namespace) -> None:
    """Write the answers to some or all of the ten questions."""
    menu.write_reports(places.warehouse, args.location, args.question or menu.MENU)


def _export_documents(places: Places, args: Namespace) -> None:
    """Write the stored documents as JSON Lines."""
    export.export_documents(places.store, args.location)


def _export_database(places: Places, args: Namespace) -> None:
    """Copy the warehouse into a relational database."""
    export.export_warehouse(
        places.warehouse, _create_database_client(places, args), places.warehouse
    )


def _migrate_database(places: Places, args: Namespace) -> DataFrame:
    """Load the stored documents straight into a relational database, and count the outcomes."""
    outcomes = export.migrate_to_database(
        places.store, _create_database_client(places, args), places.warehouse
    )
    return outcomes.groupBy("section", "outcome").count()


def _import_database(places: Places, args: Namespace) -> None:
    """Take the four tables of a relational database into the warehouse."""
    ingest.import_database(_create_database_client(places, args), places.warehouse)


def _create_database_client(places: Places, args: Namespace) -> Database:
    return Database(places.spark, **json.loads(args.connection.read_text()))


def _refresh(places: Places, _args: Namespace) -> None:
    """Bring the videos' counters up to date from the newest responses."""
    maintenance.refresh_counters(
        places.data.read(VIDEO_ENDPOINT.table), places.warehouse
    )


def _purge(places: Places, _args: Namespace) -> DataFrame:
    """Delete the videos that the service no longer returns, with their comments."""
    return maintenance.purge_deleted_videos(
        places.data.read(VIDEO_ENDPOINT.table), places.warehouse
    )


def _compact(places: Places, _args: Namespace) -> None:
    """Merge each channel's documents into one."""
    maintenance.compact_documents(places.store, places.store)


def _copy(places: Places, args: Namespace) -> None:
    """Copy tables, such as read-only plain Parquet, to a location where jobs can write to them."""
    places.data.copy_to(Catalog(places.spark, args.target), *args.tables)


def _tidy(places: Places, args: Namespace) -> None:
    """Merge the many writes of tables under --data, and print the folders no longer needed."""
    for name in args.tables:
        table = places.data.table(name)
        table.consolidate()
        print(*table.obsolete_folders(), sep="\n")


def _tidy_monitor(places: Places, args: Namespace) -> None:
    """Merge the many small writes of a stopped monitor's tables."""
    if args.job in SUMMARIES:
        SUMMARIES[args.job].compact(places.spark, args.state)
    else:
        MONITOR_TABLES[args.job](places.spark, args.state).compact()


def _query(places: Places, args: Namespace) -> DataFrame:
    """Run a named query over the tables under --data, or list the queries."""
    queries = all_queries()
    if args.name is None:
        summaries = [
            (name, query.__doc__.splitlines()[0]) for name, query in queries.items()
        ]
        return create_literal_df(places.spark, summaries, "name string, summary string")
    return queries[args.name](places.spark, places.data.location)


def _sql(places: Places, args: Namespace) -> DataFrame:
    """Run Spark SQL with every table as a view."""
    for catalog in (places.data, places.store, places.warehouse):
        register_views(catalog)
    return places.spark.sql(args.statement)


def _stream(places: Places, args: Namespace) -> DataFrame | None:
    """Run a streaming job for good, or until it has caught up. A monitor shows its table."""
    job = _build_streaming_job(places, args.job, args.state)
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        drain(job)
    if args.job in MONITOR_TABLES:
        return MONITOR_TABLES[args.job](places.spark, args.state).read()
    return None


def _build_streaming_job(places: Places, name: str, state: str) -> DataStreamWriter:
    table = places.data.table
    match name:
        case "queue":
            return loads.queue_new_channels(
                table(REQUESTS), places.store, places.store, state
            )
        case "migrate":
            return loads.migrate_documents(
                places.store.table(DOCUMENTS), places.warehouse, state
            )
        case "comments":
            return loads.load_comments(
                table(COMMENT_ENDPOINT.table), places.warehouse, state
            )
        case "channel-stats":
            return monitors.latest_channel_stats(table(CHANNEL_ENDPOINT.table), state)
    summary = SUMMARIES[name]
    return summary.job([table(endpoint.table) for endpoint in summary.endpoints], state)


def build_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument(
        "--data", required=True, help="location of the requests and responses"
    )
    shared.add_argument(
        "--store", help="location of the document store (default: --data)"
    )
    shared.add_argument(
        "--warehouse", help="location of the four tables (default: --data)"
    )
    shared.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    shared.add_argument(
        "--show", type=int, default=100, help="otherwise print this many rows"
    )

    parser = ArgumentParser(prog="channelmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Places, Namespace], DataFrame | None]) -> ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        own = commands.add_parser(
            name, parents=[shared], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        return own

    command(_ingest).add_argument(
        "landing", help="folder with one subfolder per response table"
    )

    importing = command(_import_documents)
    importing.add_argument("files", help="JSON Lines file, folder or glob")
    importing.add_argument(
        "--batch", type=int, required=True, help="the export's own batch"
    )

    harvesting = command(_harvest)
    harvesting.add_argument(
        "--channel", action="append", help="instead of the stored requests"
    )
    harvesting.add_argument(
        "--batch", type=int, help="only this batch, not the newest whole one"
    )
    command(_top_up)

    migrating = command(_migrate)
    selection = migrating.add_mutually_exclusive_group()
    selection.add_argument(
        "--name", action="append", help="only the channels of this name"
    )
    selection.add_argument(
        "--requested", action="store_true", help="only the requested names"
    )
    migrating.add_argument(
        "--from-batch", type=int, help="skip the documents of earlier batches"
    )

    command(_load)
    command(_browse).add_argument("kind", choices=ENTITIES_BY_NOUN)
    command(_ask).add_argument("number", type=int, nargs="?", choices=menu.MENU)

    reporting = command(_report)
    reporting.add_argument("location")
    reporting.add_argument("--question", type=int, action="append", choices=menu.MENU)

    command(_export_documents).add_argument("location", help="a new folder")
    for transfer in (_export_database, _migrate_database, _import_database):
        described = (
            "JSON file with the JDBC url, and optionally properties and table_names"
        )
        command(transfer).add_argument("connection", type=Path, help=described)

    command(_refresh)
    command(_purge)
    command(_compact)

    copying = command(_copy)
    copying.add_argument("target")
    copying.add_argument("tables", nargs="+", choices=SCHEMAS, metavar="TABLE")

    command(_tidy).add_argument("tables", nargs="+", choices=SCHEMAS, metavar="TABLE")
    command(_query).add_argument(
        "name", nargs="?", choices=all_queries(), metavar="NAME"
    )
    command(_sql).add_argument("statement")

    streaming = command(_stream)
    streaming.add_argument("job", choices=STREAMING_JOBS)
    streaming.add_argument(
        "--state", required=True, help="folder for its progress and summary"
    )
    streaming.add_argument(
        "--every", help="keep running with this trigger, such as '1 minute'"
    )

    tidying = command(_tidy_monitor)
    tidying.add_argument("job", choices=MONITOR_TABLES)
    tidying.add_argument(
        "--state", required=True, help="the folder given to its stream"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    locations = (args.data, args.store or args.data, args.warehouse or args.data)
    result = args.run(
        Places(*(Catalog(spark, location) for location in locations)), args
    )
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)

"""Command-line interface for ingestion, publishing, streaming, maintenance and reporting."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import (
    CUSTOMER,
    ENTITIES,
    ORDER_LINE,
    PRODUCT,
    SHIPMENT,
    TOPIC_PREFIX,
)
from changelake.functions.times import utc
from changelake.jobs import Job, all_jobs
from changelake.operators.layers import LAYER_TABLES
from changelake.plans.clustering import cluster_table
from changelake.plans.compaction import compact_bronze, compact_layers
from changelake.plans.feed import FEED_PARTITIONS, FEED_PREFIX, publish_feed
from changelake.plans.ingest import FILES_PER_EXPORT, load_csv_folder
from changelake.plans.publish import (
    publish_changes,
    publish_corrections,
    publish_snapshot,
)
from changelake.plans.replay import replay, restore_gaps
from changelake.plans.retention import apply_retention, purge_deleted
from changelake.plans.state import backfill_entity
from changelake.scratch import scratch_scope
from changelake.session import build_session
from changelake.settings import SOURCE_PREFIX, source_prefix
from changelake.sinks.database import Database, FolderDatabase, JdbcDatabase
from changelake.sinks.lake import Lake
from changelake.sinks.versions import find_expired_folders
from changelake.streaming.base import StreamJob
from changelake.streaming.category_sales import CategorySales
from changelake.streaming.change_rate import ChangeRate
from changelake.streaming.dedup import DistinctRecords
from changelake.streaming.deployment import deploy, deploy_all_tables
from changelake.streaming.late_changes import LateChanges
from changelake.streaming.medallion import Medallion
from changelake.streaming.product_history import ProductHistory
from changelake.streaming.rejects import RejectedRecords
from changelake.streaming.schema_evolution import WideningTable
from changelake.streaming.sessions import OrderSessions
from changelake.streaming.signup_orders import SignupOrders
from changelake.streaming.upsert import LiveTable

STREAMS: dict[str, Callable[[Lake], StreamJob]] = {
    "medallion": Medallion,
    "medallion-keep-going": partial(Medallion, keep_going=True),
    "distinct-records": DistinctRecords,
    "rejected-records": RejectedRecords,
    "live-customers": partial(LiveTable, entity=CUSTOMER),
    "live-products": partial(LiveTable, entity=PRODUCT),
    "live-order-lines": partial(LiveTable, entity=ORDER_LINE),
    "product-history": ProductHistory,
    "category-sales": CategorySales,
    "order-sessions": OrderSessions,
    "signup-orders": SignupOrders,
    "wide-customers": WideningTable,
    "change-rate": ChangeRate,
    "late-changes": LateChanges,
}

ENTITIES_BY_NAME = {entity.name: entity for entity in (*ENTITIES, SHIPMENT)}
LAYER_TABLES_BY_NAME = {table.name: table for table in LAYER_TABLES}

Command = Callable[[SparkSession, Namespace], None]


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.format, subscription=args.subscription)


def _require_bronze_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Open and recover the lake, raising if Bronze is missing so a mistyped path is not read as an empty log."""
    lake = _lake(spark, args)
    lake.recover()
    if not lake.bronze.exists():
        raise FileNotFoundError(f"{args.lake} holds no Bronze table")
    return lake


def _database(spark: SparkSession, location: str, args: Namespace) -> Database:
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, location, dict(args.jdbc_option))
    return FolderDatabase(spark, location)


def _read_source_tables(database: Database) -> dict[str, DataFrame]:
    table_names = database.table_names()
    if not table_names:
        raise FileNotFoundError("The database has no tables")
    return {name: database.read(name) for name in table_names}


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of CSV exports into the source database."""
    database = _database(spark, args.database, args)
    entities = ENTITIES if args.declared_types else ()
    load_csv_folder(
        spark, args.folder, database, args.rejects, args.files, entities
    ).show(args.files, truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish all source tables as CDC events: a full snapshot, or the changes since a previous one."""
    tables = _read_source_tables(_database(spark, args.database, args))
    captured_at = args.at or datetime.now(UTC)
    if args.since:
        previous_tables = _read_source_tables(_database(spark, args.since, args))
        publish_changes(
            previous_tables,
            tables,
            args.target,
            captured_at,
            source_prefix(spark),
            list(ENTITIES_BY_NAME.values()),
        )
    else:
        publish_snapshot(tables, args.target, captured_at, source_prefix(spark))


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Publish the changes needed to reconcile the lake with a snapshot of the source tables."""
    snapshot = _read_source_tables(_database(spark, args.database, args))
    lake = _require_bronze_lake(spark, args)
    corrections_df = publish_corrections(
        lake.records(), snapshot, args.target, args.at, prefix=lake.topic_prefix
    )
    print(f"Published {corrections_df.count()} corrections")


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Republish Bronze changes as keyed messages, ordered per key and including tombstones."""
    lake = _require_bronze_lake(spark, args)
    publish_feed(
        lake.records(), args.target, args.feed_prefix, args.partitions, lake.entities
    )


def _deploy(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of CSV exports into the source database and stream the data into the lake."""
    lake = _lake(spark, args)
    deploy_fn = deploy_all_tables if args.all_tables else deploy
    deploy_fn(args.folder, _database(spark, args.database, args), lake)
    lake.batches.read().where(f"batch_id = {lake.batches.last_finished()}").show(
        truncate=False
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it is stopped or, with --once, until all available data is processed."""
    stream = STREAMS[args.name](_lake(spark, args))
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    stream.start(
        args.source, args.checkpoint, dict(args.option), **trigger
    ).awaitTermination()


def _take_over(spark: SparkSession, args: Namespace) -> None:
    """Replace the medallion stream's lost checkpoint without duplicating records already in the lake."""
    Medallion(_require_bronze_lake(spark, args)).take_over(args.checkpoint)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and Gold from Bronze."""
    replay(_require_bronze_lake(spark, args))


def _restore_gaps(spark: SparkSession, args: Namespace) -> None:
    """Backfill the Silver and Gold writes that failed or were skipped while the stream continued on error."""
    print(f"Restored {len(restore_gaps(_require_bronze_lake(spark, args)))} batches")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill an entity's current state from Bronze."""
    print(
        f"Wrote {backfill_entity(_require_bronze_lake(spark, args), ENTITIES_BY_NAME[args.entity]).count()} rows"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in Bronze, Silver and Gold."""
    lake = _require_bronze_lake(spark, args)
    compact_bronze(lake)
    compact_layers(lake)


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster a Silver or Gold table by the given columns to improve data skipping."""
    cluster_table(
        _require_bronze_lake(spark, args),
        LAYER_TABLES_BY_NAME[args.table],
        args.by,
        args.files,
    )


def _retain(spark: SparkSession, args: Namespace) -> None:
    """Keep only the latest change per key in Bronze history before the cutoff. This cannot be undone."""
    apply_retention(_require_bronze_lake(spark, args), args.cutoff)


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Purge deleted customers from Bronze, Silver and Gold. This cannot be undone."""
    for result in purge_deleted(_require_bronze_lake(spark, args)):
        print(
            f"{result.table_name}: removed {result.rows_removed} rows of {result.ids_removed} customers"
        )


def _expired(spark: SparkSession, args: Namespace) -> None:
    """List the directories of expired table versions left by previous streaming runs."""
    for folder in find_expired_folders(spark, args.lake):
        print(folder)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a dataset or on a lake's Bronze table."""
    result_df = all_jobs()[args.job](spark, args.data, **args.parameters)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def parse_job_parameters(job: Job, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse a job's optional parameters from strings according to their type annotations."""
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    type_parsers = {
        "datetime": utc,
        "date": date.fromisoformat,
        "int": int,
        "float": float,
    }
    parsers = {
        param.name: type_parsers.get(param.annotation.removesuffix(" | None"), str)
        for param in optional_params
    }
    unknown = sorted(set(raw_params) - set(parsers))
    if unknown:
        raise ValueError(
            f"{job.__name__} has no parameter {', '.join(unknown)}; it takes {sorted(parsers) or 'none'}"
        )
    return {name: parsers[name](text) for name, text in raw_params.items()}


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return key, value


def _build_parser() -> ArgumentParser:
    kv_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    session = ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    session.add_argument("--conf", help="a Spark setting", **kv_kwargs)
    session.add_argument(
        "--topic-prefix",
        help=f"what the source's topics start with (default: {TOPIC_PREFIX})",
    )
    lake = ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root of the lake")
    lake.add_argument(
        "--format",
        default="parquet",
        help="format of Bronze, Silver and Gold (default: parquet)",
    )
    lake.add_argument(
        "--subscription",
        help="regular expression for its topics (default: all under the prefix)",
    )
    database = ArgumentParser(add_help=False)
    database.add_argument(
        "--database", required=True, help="JDBC URL, or a folder of Parquet tables"
    )
    database.add_argument(
        "--jdbc-option", help="an option of Spark's JDBC source", **kv_kwargs
    )

    parser = ArgumentParser(prog="changelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Lists the ready-made jobs.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[*parents, session], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    load = add_command("load-csv", _load_csv, database)
    load.add_argument("folder")
    load.add_argument(
        "--rejects", required=True, help="folder for the records that cannot be loaded"
    )
    load.add_argument(
        "--files",
        type=int,
        default=FILES_PER_EXPORT,
        help="how many files make a complete export",
    )
    load.add_argument(
        "--declared-types",
        action="store_true",
        help="use the entities' types instead of inferred ones",
    )

    publish = add_command("publish", _publish, database)
    publish.add_argument(
        "--target",
        required=True,
        help="kafka://host:port, or a folder that the stream reads",
    )
    publish.add_argument("--since", help="an earlier dump of the database")
    publish.add_argument("--at", type=utc, help="time of the changes (default: now)")

    correct = add_command("correct", _correct, database, lake)
    correct.add_argument(
        "--target",
        required=True,
        help="kafka://host:port, or a folder that the stream reads",
    )
    correct.add_argument(
        "--at", type=utc, required=True, help="when the dump was taken"
    )

    feed = add_command("feed", _feed, lake)
    feed.add_argument(
        "--target",
        required=True,
        help="kafka://host:port, or a folder that a stream reads",
    )
    feed.add_argument(
        "--feed-prefix",
        default=FEED_PREFIX,
        help="what its topics start with (default: %(default)s)",
    )
    feed.add_argument(
        "--partitions",
        type=int,
        default=FEED_PARTITIONS,
        help="of each topic (default: %(default)s)",
    )

    deployment = add_command("deploy", _deploy, database, lake)
    deployment.add_argument("folder")
    deployment.add_argument(
        "--all-tables",
        action="store_true",
        help="take every export, under inferred types",
    )

    stream = add_command("stream", _stream, lake)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="kafka://host:port, or a folder of record files"
    )
    stream.add_argument(
        "--option",
        help="an option of the source, such as maxOffsetsPerTrigger",
        **kv_kwargs,
    )
    stream.add_argument("--checkpoint", help="checkpoint folder (default: in the lake)")
    stream.add_argument(
        "--every",
        default="10 seconds",
        help="time between batches (default: 10 seconds)",
    )
    stream.add_argument(
        "--once", action="store_true", help="stop after what has arrived so far"
    )

    add_command("take-over", _take_over, lake).add_argument(
        "--checkpoint", help="the new checkpoint (default: in the lake)"
    )
    add_command("replay", _replay, lake)
    add_command("restore-gaps", _restore_gaps, lake)
    add_command("backfill", _backfill, lake).add_argument(
        "entity", choices=ENTITIES_BY_NAME
    )
    add_command("compact", _compact, lake)
    add_command("retain", _retain, lake).add_argument(
        "--cutoff", type=utc, required=True, help="keep all records from here on"
    )
    add_command("purge", _purge, lake)
    add_command("expired", _expired, lake)

    cluster = add_command("cluster", _cluster, lake)
    cluster.add_argument("table", choices=LAYER_TABLES_BY_NAME)
    cluster.add_argument(
        "--by",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="the columns that lookups use",
    )
    cluster.add_argument(
        "--files",
        type=int,
        required=True,
        help="the most files to write; aim for about 1 GB each",
    )

    run = add_command("run", _run)
    run.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="dataset folder, or root of a lake")
    run.add_argument(
        "--set",
        help="a parameter of the job, such as lake_dir to keep the tables it writes",
        **kv_kwargs,
    )
    run.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: print the first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in sorted(all_jobs().items()):
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return
    if args.command is _run:
        try:
            args.parameters = parse_job_parameters(all_jobs()[args.job], dict(args.set))
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changelake").setLevel(logging.INFO)
    prefix_conf = {SOURCE_PREFIX: args.topic_prefix} if args.topic_prefix else {}
    spark = build_session(args.master, dict(args.conf) | prefix_conf)
    with scratch_scope(spark):
        args.command(spark, args)

"""Command-line interface: import pending events, stream events, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.importers import IMPORTERS, Importer
from quayside.jobs import JOBS
from quayside.plans.scheduled import import_from_folders, get_pending_events
from quayside.session import build_session
from quayside.sources.events import EVENT_FILE_SCHEMA, to_deliveries
from quayside.sources.warehouse import Warehouse
from quayside.streaming.running import Inbox, Schedule

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "run":
        # Keep tables created by ad hoc runs out of the metastore.
        catalog_conf = {"spark.sql.catalogImplementation": "in-memory"}
        _run_job(spark or build_session(f"quayside {args.job}", catalog_conf), args)
    else:
        _import_events(spark or build_session(f"quayside {args.command}"), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = JOBS[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _import_events(spark: SparkSession, args: argparse.Namespace) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "There is no metastore, so the catalog will forget these tables after this run"
        )
    warehouse = Warehouse(spark, args.warehouse, args.database_prefix)
    importers = (*IMPORTERS, *args.importer)

    def import_batch(events: DataFrame) -> None:
        import_from_folders(events, args.specs, args.base_uri, warehouse, importers)

    inbox = Inbox(spark, args.events, EVENT_FILE_SCHEMA, args.format)
    if args.command == "import":
        import_batch(
            get_pending_events(to_deliveries(inbox.records()), warehouse, args.retry)
        )
    else:
        schedule = Schedule(args.checkpoint, args.every)
        schedule.for_each_batch(
            to_deliveries(inbox.stream()), import_batch
        ).awaitTermination()


def _resolve_importer(name: str) -> Importer:
    try:
        importer = pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name}: {error}") from error
    if not isinstance(importer, Importer):
        raise argparse.ArgumentTypeError(f"{name} is not an Importer")
    return importer


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--events", required=True, help="the folder in which event files arrive"
    )
    common.add_argument(
        "--format", default="json", choices=["json", "parquet"], help="of events"
    )
    common.add_argument(
        "--specs", required=True, help="the folder of YAML importer specs"
    )
    common.add_argument(
        "--base-uri", default="s3a://", help="put before the manifests' paths"
    )
    common.add_argument("--warehouse", help="the folder for the tables' files")
    common.add_argument(
        "--database-prefix", default="", help="put before every database"
    )
    common.add_argument(
        "--importer",
        type=_resolve_importer,
        action="append",
        default=[],
        metavar="MODULE:NAME",
        help="an importer of your own",
    )

    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    import_cmd = commands.add_parser(
        "import", parents=[common], help="import the unlogged events"
    )
    import_cmd.add_argument(
        "--retry",
        action="append",
        default=[],
        metavar="FAULT",
        help="also take up the deliveries that failed this way, such as missing_file",
    )
    stream_cmd = commands.add_parser(
        "stream", parents=[common], help="import events as they arrive"
    )
    stream_cmd.add_argument(
        "--checkpoint", required=True, help="the folder for the stream's progress"
    )
    stream_cmd.add_argument(
        "--every", help="such as '5 minutes'; without it, end once caught up"
    )
    run_cmd = commands.add_parser(
        "run", help="run a ready-made job on a folder of input tables"
    )
    run_cmd.add_argument("job", choices=JOBS, metavar="JOB")
    run_cmd.add_argument("data", help="the folder of input tables")
    run_cmd.add_argument(
        "--output", help="a new folder for the result; without it, show a preview"
    )
    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser

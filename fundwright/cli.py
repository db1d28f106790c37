"""The command line: the scheduled jobs with their own parameters, and the ready-made queries."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from fundwright import catalog, defaults
from fundwright.operators.loading import Lineage
from fundwright.plans.channels.transfers import transfer_report
from fundwright.plans.events.outbox import Outbox
from fundwright.plans.events.reconciliation import ReconciliationReports
from fundwright.plans.events.routing import RoutingRules
from fundwright.plans.events.telemetry import TelemetryLog
from fundwright.plans.funds.expenses import ExpenseLedger
from fundwright.plans.funds.loader import (
    FundLoader,
    LoadFailed,
    LoadRequest,
    filter_by_batch,
)
from fundwright.plans.reporting.tables import ReportingTables
from fundwright.plans.runs.export import RunLogArchive
from fundwright.plans.switches.fact import (
    FactSettings,
    stage_switch_fact,
    staging_table,
)
from fundwright.plans.transactions.summary import merge_late_legs, summary_table
from fundwright.plans.users.store import ServiceLoader
from fundwright.session import build_session
from fundwright.sources.files import read_landed_files
from fundwright.sources.retries import Retries
from fundwright.sources.warehouse import Warehouse, filter_by_kind
from fundwright.streaming.landing import (
    FolderListener,
    FundFileListener,
    ServiceExtractListener,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status, which is 1 for a refused load."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog.queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        args.job(
            Warehouse(build_session(f"fundwright {args.command}"), args.warehouse), args
        )
    except LoadFailed as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Write the result of a ready-made query to a new Parquet folder."""
    catalog.queries()[args.name](warehouse.spark, warehouse.folder).write.parquet(
        args.output
    )


def _transfer_report(warehouse: Warehouse, args: Namespace) -> None:
    """Write the channel transfer report to a new Parquet folder."""
    transfer_report(warehouse, args.end_date, args.channel).write.parquet(args.output)


def _load_funds(warehouse: Warehouse, args: Namespace) -> None:
    """Load one staged batch into the fund dimension."""
    loader = FundLoader(warehouse.spark, args.output, warehouse.table("fund_attrs"))
    loader.stage(filter_by_batch(warehouse.table("fund_stage"), args.batch_id))
    request = LoadRequest(
        batch_id=args.batch_id,
        atomic=args.atomic,
        file_name=args.file_name,
        provider=args.provider,
        data_source=args.data_source,
        archive_file_name=args.archive_file_name,
    )
    print(f"{args.batch_id}: {loader.load(request).name}")


def _stage_switches(warehouse: Warehouse, args: Namespace) -> None:
    """Append one month of the switch fact to its staging table."""
    stage_switch_fact(
        warehouse,
        Warehouse(warehouse.spark, args.mart or args.warehouse).entities("mart"),
        {args.month_end: args.batch_id},
        FactSettings(args.manager, args.asset_manager, args.provider, args.data_source),
        staging_table(warehouse.spark, args.output),
    )


def _update_summary(warehouse: Warehouse, args: Namespace) -> None:
    """Merge newly loaded legs into the monthly summary."""
    table = summary_table(warehouse.spark, args.output)
    legs = warehouse.table("fund_tx")
    types = warehouse.lookups("tx_type")
    Retries().run(lambda: merge_late_legs(legs, types, table))


def _route_events(warehouse: Warehouse, args: Namespace) -> None:
    """Route the waiting queue messages to the outbox."""
    spark = warehouse.spark
    routes = warehouse.lookups("route")
    Outbox(spark, args.output, routes, RoutingRules(args.topic)).drain(
        warehouse.table("queue_messages"),
        warehouse.table("workspace_logs"),
        TelemetryLog(spark, f"{args.output}/telemetry", args.zone),
        args.run_limit,
        args.as_of,
    )


def _reconcile_events(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the day's report of which events started a run."""
    ReconciliationReports(warehouse.spark, args.output).publish(
        warehouse.table("workspace_logs"),
        warehouse.lookups("trigger"),
        args.as_of,
        args.zone,
    )


def _export_runs(warehouse: Warehouse, args: Namespace) -> None:
    """Export some days of run logs and load them into the reporting table."""
    archive = RunLogArchive(warehouse.spark, args.output)
    archive.refresh(warehouse.table("workspace_logs"), (args.first_day, args.last_day))


def _ingest_users(warehouse: Warehouse, args: Namespace) -> None:
    """Load a folder of service-user JSON files."""
    ServiceLoader(warehouse.spark, args.output).load(
        read_landed_files(warehouse.spark, args.files),
        filter_by_kind(warehouse.entities(), "product"),
        args.as_of,
        Lineage(args.batch_id, args.provider, args.data_source),
    )


def _take_landed(warehouse: Warehouse, args: Namespace) -> None:
    """Archive, load and audit the files of a landing folder that have not been taken yet."""
    products = filter_by_kind(warehouse.entities(), "product")
    quiet_for = timedelta(seconds=args.quiet)
    listener = ServiceExtractListener(
        warehouse.spark,
        args.files,
        args.output,
        products,
        args.as_of,
        args.provider,
        quiet_for,
    )
    _run_listener(listener, args)


def _stage_fund_files(warehouse: Warehouse, args: Namespace) -> None:
    """Archive, check and stage a landing folder's new CSV files of fund changes for load-funds."""
    loader = FundLoader(warehouse.spark, args.output, warehouse.table("fund_attrs"))
    root = f"{args.output}/files"
    quiet_for = timedelta(seconds=args.quiet)
    _run_listener(
        FundFileListener(warehouse.spark, args.files, root, loader, quiet_for), args
    )


def _run_listener(listener: FolderListener, args: Namespace) -> None:
    if args.corrected:
        listener.take_corrected()
    if args.every:
        listener.start(args.every).awaitTermination()
    else:
        listener.poll()


def _accrue_expenses(warehouse: Warehouse, args: Namespace) -> None:
    """Work out some months of fund expenses again, and publish the table as a SQL view."""
    legs = warehouse.table("fund_tx")
    versions = warehouse.table("fund_attrs")
    ledger = ExpenseLedger(warehouse.spark, args.output, args.view)
    ledger.accrue(legs, versions, args.first_day, args.last_day)


def _refresh_reporting(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the summary, the run logs and the fund dimension behind their SQL views."""
    funds = warehouse.table("fund_attrs")
    tables = ReportingTables(warehouse.spark, args.output, funds, args.database)
    tables.refresh(warehouse, map(LoadRequest.from_registry, args.fund_batches))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fundwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        job: Callable[[Warehouse, Namespace], None], *texts: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__
        )
        options.set_defaults(job=job)
        options.add_argument(
            "--warehouse", required=True, help="folder of the source tables"
        )
        options.add_argument(
            "--output", required=True, help="folder that the job writes to"
        )
        for text in texts:
            options.add_argument(text, required=True)
        return options

    def listening(options: ArgumentParser) -> ArgumentParser:
        options.add_argument(
            "--every", help="keep listening at this interval, such as '1 minute'"
        )
        options.add_argument(
            "--quiet",
            type=float,
            default=0,
            metavar="SECONDS",
            help="leave a file until it has not changed for so long",
        )
        options.add_argument(
            "--corrected",
            action="store_true",
            help="first take failed files that were replaced",
        )
        return options

    lineage = ("--batch-id", "--provider", "--data-source")
    a_day = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
    an_instant = {
        "type": datetime.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DDThh:mmZ",
    }

    options = command(_query)
    options.add_argument("name", choices=sorted(catalog.queries()), metavar="NAME")

    options = command(_transfer_report)
    options.add_argument("--end-date", **a_day)
    options.add_argument("--channel", default=defaults.EXITED_CHANNEL)

    options = command(_load_funds, *lineage, "--file-name", "--archive-file-name")
    options.add_argument(
        "--atomic", action="store_true", help="refuse a batch with invalid rows"
    )

    options = command(_stage_switches, *lineage)
    options.add_argument("--month-end", **a_day)
    options.add_argument(
        "--mart", help="folder of the mart's entities, if not the warehouse's"
    )
    options.add_argument("--manager", default=defaults.HOUSE_MANAGER)
    options.add_argument("--asset-manager", default=defaults.HOUSE_ASSET_MANAGER)

    command(_update_summary)

    options = command(_route_events)
    options.add_argument("--as-of", **an_instant)
    options.add_argument("--zone", default=defaults.TIME_ZONE)
    options.add_argument("--topic", default=defaults.EVENT_TOPIC)
    options.add_argument("--run-limit", type=int, default=defaults.RUN_LIMIT)

    options = command(_reconcile_events)
    options.add_argument("--as-of", **an_instant)
    options.add_argument("--zone", default=defaults.TIME_ZONE)

    options = command(_export_runs)
    options.add_argument("--first-day", **a_day)
    options.add_argument("--last-day", **a_day)

    options = command(_ingest_users, *lineage, "--files")
    options.add_argument("--as-of", **a_day)

    options = listening(command(_take_landed, "--files", "--provider"))
    options.add_argument("--as-of", **a_day)

    listening(command(_stage_fund_files, "--files"))

    options = command(_accrue_expenses, "--view")
    options.add_argument("--first-day", **a_day)
    options.add_argument("--last-day", **a_day)

    options = command(_refresh_reporting, "--database")
    options.add_argument("--fund-batches", nargs="*", default=(), metavar="BATCH_ID")
    return parser

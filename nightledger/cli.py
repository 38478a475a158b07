"""The command line, for a scheduler or an operator: ``python -m nightledger --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import chain

from nightledger.fraud import alerts
from nightledger.plans import (
    catalog,
    fact_upkeep,
    nightly,
    reconciling,
    reporting,
    warehouse,
)
from nightledger.plans.loading import scheduled_run_time
from nightledger.schemas import DATA_TABLES, FACTS, WAREHOUSE_TABLES
from nightledger.session import build_session
from nightledger.sources.exports import Export
from nightledger.sources.landing import LANDING_FORMATS, LandingFolder
from nightledger.sources.store import Store, Write
from nightledger.streaming.ingest import watch_landing

log = logging.getLogger(__name__)

Command = Callable[[Store, argparse.Namespace], None]


def create(store: Store, options: argparse.Namespace) -> None:
    """Drop and create the tables, empty or with the rows of an export."""
    source = Export(store.spark, options.export) if options.export else None
    if source and options.in_place:
        warehouse.create_from_external(store, source, options.last_loaded)
    else:
        contents = (
            {table: source.read(table) for table in DATA_TABLES} if source else {}
        )
        warehouse.create(store, contents, options.last_loaded)


def copy_in(store: Store, _options: argparse.Namespace) -> None:
    """Copy an export that was used in place into the warehouse's own partitions."""
    warehouse.copy_in(store)


def run_day(store: Store, options: argparse.Namespace) -> None:
    """Load the waiting files of one date, merge the histories and store its report."""
    landing = _get_landing_folder(store, options)
    nightly.run_day(
        store,
        landing,
        options.date,
        _resolve_run_time(options),
        options.allow_empty,
        options.own_day,
    )


def catch_up(store: Store, options: argparse.Namespace) -> None:
    """Finish stopped runs, then run every waiting drop in date order."""
    nightly.catch_up(store, _get_landing_folder(store, options), options.own_day)


def watch(store: Store, options: argparse.Namespace) -> None:
    """Run the drops that have arrived since the last call, found by a file stream."""
    watch_landing(store, _get_landing_folder(store, options), options.own_day)


def reconcile(store: Store, options: argparse.Namespace) -> None:
    """Load a whole landing folder into staging and facts, and print what became of each file and its rows."""
    accounts = reconciling.reconcile(store, _get_landing_folder(store, options))
    for line in chain(
        [accounts.columns], accounts.orderBy("file_name").toLocalIterator()
    ):
        print(*line, sep="\t")


def finish_day(store: Store, options: argparse.Namespace) -> None:
    """Merge and report for a day whose drop is loaded already."""
    nightly.finish_day(
        store,
        _require_loaded_date(store, options),
        _resolve_run_time(options),
        options.own_day,
    )


def report(store: Store, options: argparse.Namespace) -> None:
    """Store or replace a day's report, from the tables as they are."""
    reporting.write_report(
        store,
        _require_loaded_date(store, options),
        _resolve_run_time(options),
        options.own_day,
    )


def reissue(store: Store, options: argparse.Namespace) -> None:
    """Replace the stored reports whose facts have changed since, and print their days."""
    for day in reporting.reissue(store, options.run_time or datetime.now()):
        print(day)


def backfill(store: Store, _options: argparse.Namespace) -> None:
    """Apply the rules to all stored days and replace the alerts table."""
    flagged = alerts.flag_transactions(
        store.read(FACTS), warehouse.read_open_histories(store)
    )
    store.replace(Write(alerts.ALERTS, alerts.alerts(flagged)))


def upsert_late(store: Store, options: argparse.Namespace) -> None:
    """Merge the transactions of drops that came too late for their run into the facts."""
    fact_upkeep.upsert_late_drops(
        store, _get_landing_folder(store, options), nightly.last_loaded(store)
    )


def deduplicate(store: Store, _options: argparse.Namespace) -> None:
    """Store each distinct fact row once."""
    fact_upkeep.deduplicate(store)


def drop_days(store: Store, options: argparse.Namespace) -> None:
    """Take the oldest days out of the fact table."""
    fact_upkeep.drop_oldest_partitions(store, options.days)


def export(store: Store, options: argparse.Namespace) -> None:
    """Write the ten tables to a new folder, as plain Parquet for queries and other tools."""
    target = Export(store.spark, options.folder)
    for table in WAREHOUSE_TABLES:
        store.read(table).write.parquet(target.path(table))


def status(store: Store, _options: argparse.Namespace) -> None:
    """Print the finished runs and how many rows each added."""
    for line in [nightly.RunRecord._fields, *nightly.get_run_log(store)]:
        print(*line, sep="\t")


def unused(store: Store, _options: argparse.Namespace) -> None:
    """Print the folders that no table uses. They can be deleted while no job is running."""
    for folder in store.unused_folders():
        print(folder)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    store = Store(build_session(), options.warehouse)
    try:
        options.command(store, options)
    except nightly.DropRefused as refusal:
        log.error("Refused: %s", refusal)
        return 1
    if options.publish:
        catalog.publish(store, options.publish)
    store.update_catalog()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightledger",
        description="Run and look after a card-transaction warehouse.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *, landing: bool = False, dated: bool = False
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        own.add_argument("warehouse", help="the warehouse's root folder")
        own.add_argument(
            "--publish",
            metavar="DATABASE",
            help="from now on, show the tables in this catalog database",
        )
        if landing:
            own.add_argument("landing", help="the folder in which drops arrive")
            own.add_argument(
                "--format",
                choices=LANDING_FORMATS,
                default="xlsx",
                help="the format of the drops",
            )
        if dated:
            own.add_argument(
                "date", type=date.fromisoformat, help="the drop date, as YYYY-MM-DD"
            )
            own.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                help="by default 03:00 on the day after",
            )
        if command in (run_day, catch_up, watch, finish_day, report):
            own.add_argument(
                "--own-day",
                action="store_true",
                help="leave findings of other days out of a report",
            )
        return own

    creating = add(create)
    creating.add_argument(
        "--export", help="a folder of <table>.parquet files to start with"
    )
    creating.add_argument(
        "--in-place",
        action="store_true",
        help="use the export where it lies instead of copying it",
    )
    creating.add_argument(
        "--last-loaded",
        type=date.fromisoformat,
        help="the last drop date that the export includes",
    )
    add(copy_in)
    running = add(run_day, landing=True, dated=True)
    running.add_argument(
        "--allow-empty", action="store_true", help="run even if the date has no files"
    )
    add(catch_up, landing=True)
    add(watch, landing=True)
    add(finish_day, dated=True)
    add(report, dated=True)
    add(reissue).add_argument(
        "--run-time", type=datetime.fromisoformat, help="by default the present time"
    )
    add(reconcile, landing=True)
    add(backfill)
    add(upsert_late, landing=True)
    add(deduplicate)
    add(drop_days).add_argument("days", type=int, help="how many days to drop")
    add(export).add_argument("folder", help="where to write the tables")
    add(status)
    add(unused)
    return parser


def _get_landing_folder(store: Store, options: argparse.Namespace) -> LandingFolder:
    return LANDING_FORMATS[options.format](store.spark, options.landing)


def _require_loaded_date(store: Store, options: argparse.Namespace) -> date:
    # A report counts as its day's run, so one that is ahead would shut the drops before it out.
    if options.date > nightly.last_loaded(store):
        raise nightly.DropRefused(f"the drop of {options.date} is not loaded yet")
    return options.date


def _resolve_run_time(options: argparse.Namespace) -> datetime:
    return options.run_time or scheduled_run_time(options.date)

"""Run the warehouse jobs, streams, reports and queries from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldaisle.catalog import QUERIES
from coldaisle.plans import deployment, revision
from coldaisle.plans.stock import summarize_tables
from coldaisle.plans.warehouse import Warehouse
from coldaisle.quality.audit import audit_gold
from coldaisle.reports import pages
from coldaisle.reports.selection import DateRange
from coldaisle.schemas import FEEDS, Profile
from coldaisle.session import build_session
from coldaisle.sources.batches import with_redeliveries
from coldaisle.sources.compaction import TARGET_FILE_BYTES
from coldaisle.sources.inbox import Inbox
from coldaisle.sources.inputs import Inputs
from coldaisle.sources.tables import save
from coldaisle.streaming.freshness import compute_refresh_lag
from coldaisle.streaming.monitors import FAULT_SESSIONS, SENSOR_STATE, SLIDING_POWER
from coldaisle.streaming.warehouse import (
    stream_batches,
    stream_feeds,
    stream_rack_updates,
)

Options = argparse.Namespace

_MONITORS = {
    monitor.name: monitor for monitor in (SENSOR_STATE, FAULT_SESSIONS, SLIDING_POWER)
}
_POSITIONAL_HELP = {
    "inputs": "folder with a <table>.parquet for each input table",
    "warehouse": "root folder of the warehouse",
    "inbox": "folder into which Parquet files of raw payloads arrive",
    "out": "folder for the results",
    "statement": "Spark SQL over names such as gold.rack_performance",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.run(spark or build_session(options.master), options)
    except (FileExistsError, FileNotFoundError) as wrong_folder:
        raise SystemExit(str(wrong_folder)) from wrong_folder
    if result is not None:
        result.show(options.rows, truncate=60)


def _deploy(spark: SparkSession, options: Options) -> DataFrame:
    """Append a load to bronze, replace the dimensions and rebuild silver and gold."""
    warehouse = deployment.deploy(
        spark,
        options.inputs,
        options.warehouse,
        _read_inputs(spark, options),
        profile=options.profile,
        load_id=options.load_id,
    )
    return summarize_tables(warehouse)


def _reset(spark: SparkSession, options: Options) -> DataFrame:
    """Discard all readings and start over with a new load, keeping the dimensions."""
    load = _read_inputs(spark, options)
    warehouse = deployment.reset_and_reload(
        spark, options.warehouse, load, options.profile
    )
    return summarize_tables(warehouse)


def _merge(spark: SparkSession, options: Options) -> None:
    """Add a load and revise only the rows that it touches."""
    warehouse = Warehouse.open(spark, options.warehouse)
    revision.merge_load(warehouse, _read_inputs(spark, options), options.load_id)


def _update_racks(spark: SparkSession, options: Options) -> None:
    """Apply rack inventory edits and restate gold."""
    updates = Inputs(spark, options.inputs).table("rack_updates")
    revision.update_racks(Warehouse.open(spark, options.warehouse), updates)


def _load_dimensions(spark: SparkSession, options: Options) -> None:
    """Replace the dimensions and restate gold."""
    dimensions = Inputs(spark, options.inputs).dimensions()
    deployment.load_dimensions(Warehouse.open(spark, options.warehouse), dimensions)


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge small files, without changing a row."""
    deployment.compact_warehouse(
        Warehouse.open(spark, options.warehouse), options.target_bytes
    )


def _unused(spark: SparkSession, options: Options) -> None:
    """Print the folders that no table lists, for a cleanup to remove once they are old enough."""
    for table in Warehouse.open(spark, options.warehouse).all_tables():
        for path in table.unused_folders():
            print(path)


def _publish(spark: SparkSession, options: Options) -> None:
    """Give the tables lasting names in Spark's catalog, such as gold.rack_performance."""
    Warehouse.open(spark, options.warehouse).publish()


def _audit(spark: SparkSession, options: Options) -> DataFrame:
    """Write the gold rows that disagree with silver and the dimensions."""
    return audit_gold(Warehouse.open(spark, options.warehouse), options.out)


def _deliveries(spark: SparkSession, options: Options) -> DataFrame:
    """Show what each delivered batch loaded, or why it was refused, newest first."""
    ledger = with_redeliveries(
        Warehouse.open(spark, options.warehouse).deliveries().read()
    )
    return ledger.orderBy("loaded_at", ascending=False)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a warehouse current from an inbox of batches, or from inboxes of raw feeds."""
    paths = {feed: getattr(options, feed.name) for feed in FEEDS}
    inboxes = {feed: Inbox(path) for feed, path in paths.items() if path}
    if bool(inboxes) == bool(options.batches):
        raise SystemExit("Give either --batches or at least one feed's inbox")
    warehouse = Warehouse.open(spark, options.warehouse)
    continuous = not options.once
    if inboxes:
        streams = [stream_feeds(warehouse, inboxes, continuous)]
    else:
        streams = [stream_batches(warehouse, Inbox(options.batches), continuous)]
    if options.rack_updates:
        streams.append(
            stream_rack_updates(warehouse, Inbox(options.rack_updates), continuous)
        )
    # Waiting in turns raises the failure of either stream.
    while streams:
        streams = [
            stream for stream in streams if not stream.awaitTermination(timeout=1)
        ]


def _monitor(spark: SparkSession, options: Options) -> DataFrame:
    """Keep a table of sensor states, fault incidents or rolling power current."""
    monitor = _MONITORS[options.kind]
    monitor.start(
        spark, Inbox(options.inbox), options.out, not options.once
    ).awaitTermination()
    return monitor.table(spark, options.out).read()


def _datacenter_report(spark: SparkSession, options: Options) -> DataFrame:
    """Write the executive report."""
    warehouse = Warehouse.open(spark, options.warehouse)
    report = pages.datacenter_report(
        warehouse, options.datacenters, _get_date_range(options)
    )
    return pages.publish(report, options.out)["headline"]


def _facility_report(spark: SparkSession, options: Options) -> DataFrame:
    """Write the facility operations report."""
    warehouse = Warehouse.open(spark, options.warehouse)
    dates = _get_date_range(options)
    report = pages.facility_report(
        warehouse, options.datacenter, options.facilities, dates
    )
    return pages.publish(report, options.out)["performance"]


def _rack_report(spark: SparkSession, options: Options) -> DataFrame:
    """Write the rack health report."""
    warehouse = Warehouse.open(spark, options.warehouse)
    report = pages.rack_health_report(
        warehouse, _get_date_range(options), options.facilities
    )
    return pages.publish(report, options.out)["alert_counts"]


def _inventory(spark: SparkSession, options: Options) -> DataFrame:
    """Show what each stored table holds."""
    return summarize_tables(Warehouse.open(spark, options.warehouse))


def _lag(spark: SparkSession, options: Options) -> DataFrame:
    """Show how far the streamed tables trail their inputs."""
    return compute_refresh_lag(Warehouse.open(spark, options.warehouse))


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL over a warehouse."""
    Warehouse.open(spark, options.warehouse).publish()
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one named query over an input folder."""
    rows = QUERIES[options.name](spark, options.inputs)
    return save(rows, options.out) if options.out else rows


def _read_inputs(spark: SparkSession, options: Options) -> deployment.LoadData:
    inputs = Inputs(spark, options.inputs)
    return inputs.batches() if options.from_batches else inputs.raw_feeds()


def _get_date_range(options: Options) -> DateRange:
    return DateRange(options.start, options.end, options.whole_end_day)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark settings"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name, help=_POSITIONAL_HELP[name])
        return added

    _add_warehouse_commands(command)
    _add_streaming_commands(command)
    _add_query_commands(command)
    return parser


def _add_warehouse_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    jobs = (_deploy, _reset, _merge)
    deploy, reset, merge = (command(run, "inputs", "warehouse") for run in jobs)
    for loading in (deploy, reset, merge):
        loading.add_argument(
            "--from-batches",
            action="store_true",
            help="load payload_batches, not the raw feeds",
        )
    for defining, default in ((deploy, Profile.INITIAL), (reset, Profile.REFRESH)):
        defining.add_argument(
            "--profile", type=Profile, choices=list(Profile), default=default
        )
    for naming in (deploy, merge):
        naming.add_argument(
            "--load-id",
            required=naming is merge,
            help="a name under which a rerun counts once",
        )
    command(_update_racks, "inputs", "warehouse")
    command(_load_dimensions, "inputs", "warehouse")
    compacting = command(_compact, "warehouse")
    compacting.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    command(_unused, "warehouse")
    command(_publish, "warehouse")


def _add_streaming_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    stream = command(_stream, "warehouse")
    for name in ("batches", "rack-updates", *(feed.name for feed in FEEDS)):
        stream.add_argument(f"--{name}", metavar="INBOX")
    monitor = command(_monitor, "inbox", "out")
    monitor.add_argument("kind", choices=_MONITORS)
    for streaming in (stream, monitor):
        streaming.add_argument(
            "--once", action="store_true", help="stop when caught up"
        )
    command(_lag, "warehouse")


def _add_query_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    reports = (_datacenter_report, _facility_report, _rack_report)
    datacenter, facility, rack = (command(run, "warehouse", "out") for run in reports)
    datacenter.add_argument("--datacenters", nargs="*")
    scope = facility.add_mutually_exclusive_group()
    scope.add_argument("--datacenter")
    scope.add_argument("--facilities", nargs="*")
    rack.add_argument("--facilities", nargs="*")
    for report in (datacenter, facility, rack):
        report.add_argument("--start", type=date.fromisoformat)
        report.add_argument("--end", type=date.fromisoformat)
        report.add_argument(
            "--whole-end-day", action="store_true", help="not just its first hour"
        )
    command(_inventory, "warehouse")
    command(_deliveries, "warehouse")
    command(_audit, "warehouse", "out")
    command(_sql, "warehouse", "statement")
    query = command(_query, "inputs")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("--out", help="new folder to write the result to")
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )

"""Command-line interface: ``python -m chaintally <command>``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from chaintally.catalog import discover_queries
from chaintally.plans import derived_tables, loads, scam_list, transaction_merge
from chaintally.plans.jobs import JOBS
from chaintally.plans.recipient_rollup import RecipientRollup
from chaintally.plans.report_run import describe_results, run_reports
from chaintally.session import build_session
from chaintally.sources.exports import Exports, read_lines
from chaintally.sources.feeds import read_feeds
from chaintally.sources.ledger import SCHEMAS
from chaintally.sources.object_store import ObjectStore
from chaintally.storage.scratch import scratch_scope
from chaintally.storage.tables import VersionedFolder, read_table
from chaintally.streaming.alerts import ScamAlerts
from chaintally.streaming.block_completion import BlockCompletion
from chaintally.streaming.ingest import TransactionIngest
from chaintally.streaming.sessions import SenderSessions
from chaintally.streaming.sources import stream_lines, stream_table
from chaintally.streaming.totals import (
    GasPriceWindows,
    MinerTotals,
    MonthlyAvgValue,
    TopContracts,
)

INPUT_ENV_VAR = "CHAINTALLY_INPUT"
OUTPUT_ENV_VAR = "CHAINTALLY_OUTPUT"

_EXPORTS = [export.name for export in fields(Exports)]
_LOADS = {
    "blocks": loads.load_blocks,
    "transactions": loads.load_transactions,
    "contracts": loads.load_contracts,
    "scams": loads.load_scams,
}
# Stream name -> (table class, CLI option for its static lookup table, if any).
_STREAMS = {
    "transaction-ingest": (TransactionIngest, None),
    "monthly-avg-value": (MonthlyAvgValue, None),
    "top-contracts": (TopContracts, "contracts"),
    "miner-totals": (MinerTotals, None),
    "scam-alerts": (ScamAlerts, "scams"),
    "gas-price-windows": (GasPriceWindows, None),
    "block-completion": (BlockCompletion, None),
    "sender-sessions": (SenderSessions, None),
}
_SOURCE_OPTIONS = {
    "txn_lines": "lines",
    "ledger_txns": "txns",
    "ledger_blocks": "blocks",
}
_FORMAT_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": "false"}}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chaintally").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:38}{query.__doc__}")
        return
    spark = spark or build_session()
    options.store = ObjectStore.from_environment()
    if options.store:
        options.store.connect(spark)
    options.run(spark, options)


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all or selected report jobs on the raw exports, or resume an interrupted run."""
    if options.input:
        exports = Exports.in_folder(spark, options.input)
    else:
        exports = options.store.exports() if options.store else Exports()
    exports = replace(
        exports,
        **{name: getattr(options, name) for name in _EXPORTS if getattr(options, name)},
    )
    output = options.output or (options.store and options.store.output())
    if not output:
        raise SystemExit(f"name an output folder with --output or {OUTPUT_ENV_VAR}")
    describe_results(
        spark, output, run_reports(spark, exports, output, options.jobs)
    ).show(truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a raw export into a typed table, quarantining malformed lines."""
    loaded = _LOADS[options.export](read_lines(spark, options.input), options.output)
    print(
        f"loaded {loaded.rows.count()} lines and set {loaded.quarantine.count()} aside"
    )


def _convert_scams(spark: SparkSession, options: argparse.Namespace) -> None:
    """Flatten downloaded scam reports into the scam CSV."""
    scam_list.convert_feeds(read_feeds(spark, options.input), options.output)


def _merge_scams(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge downloaded scam reports into a stored scam list."""
    scam_list.merge_feeds(
        read_feeds(spark, options.input), options.output, _table(spark, options.initial)
    )


def _merge_transactions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a raw transaction export into a stored table."""
    lines = read_lines(spark, options.input, numbered=False)
    transaction_merge.upsert_transactions(
        lines, options.output, _table(spark, options.initial)
    )


def _roll_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the totals per recipient and month from new raw transaction export files."""
    RecipientRollup(spark, options.output).catch_up(options.input)


def _status_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export each scam's status history from downloaded reports."""
    derived_tables.export_status_history(
        read_feeds(spark, options.input), options.output
    )


def _slim_blocks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export typed blocks without their hex columns and show the storage savings."""
    savings = derived_tables.export_slim_blocks(
        _table(spark, options.input), options.output
    )
    savings.groupBy("column_name").sum("total_bits").show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table_cls, lookup_option = _STREAMS[options.stream]
    streaming_table = table_cls(
        _table(spark, getattr(options, lookup_option)) if lookup_option else spark,
        options.output,
    )
    streams = [
        (
            stream_lines(spark, options.lines, options.files_per_batch)
            if source == "txn_lines"
            else stream_table(
                spark,
                getattr(options, _SOURCE_OPTIONS[source]),
                SCHEMAS[source],
                options.files_per_batch,
            )
        )
        for source in table_cls.sources
    ]
    streaming_table.start(*streams, every=options.every).awaitTermination()


@scratch_scope()
def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a folder of ledger tables, and show its first rows or write the full result."""
    result = discover_queries()[options.name](spark, options.input)
    if options.output:
        writer = result.write.format(options.format).options(
            **_FORMAT_OPTIONS[options.format]
        )
        VersionedFolder(spark, options.output).publish(writer)
    else:
        result.show(truncate=False)


def _table(spark: SparkSession, location: str | None) -> DataFrame | None:
    return read_table(spark, location) if location else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chaintally", description="Analytics over blockchain ledger exports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: Sequence[str] = ("--input", "--output")
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in required:
            command_parser.add_argument(option, required=True, metavar="LOCATION")
        return command_parser

    reports_parser = add_command("reports", _run_reports, required=())
    reports_parser.add_argument(
        "--jobs", nargs="+", choices=JOBS, help="by default all"
    )
    reports_parser.add_argument(
        "--input",
        default=os.environ.get(INPUT_ENV_VAR),
        help="a folder with the exports",
    )
    reports_parser.add_argument(
        "--output",
        default=os.environ.get(OUTPUT_ENV_VAR),
        help="the folder for the results",
    )
    for export in _EXPORTS:
        reports_parser.add_argument(
            f"--{export}", metavar="LOCATION", help="if this export lies elsewhere"
        )

    add_command("load", _load).add_argument("export", choices=_LOADS)
    add_command("convert-scams", _convert_scams)
    add_command("merge-scams", _merge_scams).add_argument(
        "--initial", help="Parquet listings to start a new list from"
    )
    add_command("merge-transactions", _merge_transactions).add_argument(
        "--initial", help="Parquet rows to start from"
    )
    add_command("roll-up", _roll_up)
    add_command("status-history", _status_history)
    add_command("slim-blocks", _slim_blocks)

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current while files arrive."
    )
    stream_parser.set_defaults(run=_run_stream)
    table_subparsers = stream_parser.add_subparsers(
        dest="stream", required=True, metavar="table"
    )
    for name, (table_cls, lookup_option) in _STREAMS.items():
        table_parser = table_subparsers.add_parser(
            name, help=table_cls.__doc__.splitlines()[0]
        )
        for option in filter(
            None,
            [*map(_SOURCE_OPTIONS.get, table_cls.sources), lookup_option, "output"],
        ):
            table_parser.add_argument(f"--{option}", required=True, metavar="LOCATION")
        table_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; by default stop when caught up",
        )
        table_parser.add_argument("--files-per-batch", type=int, metavar="N")

    query_parser = add_command("query", _run_query, required=["--input"])
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("--output", metavar="LOCATION")
    query_parser.add_argument("--format", choices=_FORMAT_OPTIONS, default="parquet")
    subparsers.add_parser("list", help="List the queries.")
    return parser

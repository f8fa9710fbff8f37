"""The command line: run a job, follow a stream, run a named query, or query what a job has published."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.auctions.rules import RULE_SETS
from ledgerfold.auctions.sql_functions import query_release
from ledgerfold.contacts.intake import COMPARISONS
from ledgerfold.jobs import (
    audit,
    bid_log,
    bidding,
    bookings,
    contacts,
    fuel,
    reconcile,
    setup,
)
from ledgerfold.models import auction_price, bid_win, fuel_use, segments
from ledgerfold.plans.catalog import named_queries
from ledgerfold.session import build_session
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.store import Store
from ledgerfold.streaming.followers import STREAMING_JOBS
from ledgerfold.streaming.replay import replay

JOBS = {
    "set-up-auctions": setup.set_up_auction_store,
    "submit-calls": bid_log.submit_calls,
    "load-bid-log": bid_log.load_bid_log,
    "resolve-bids": bidding.resolve_all,
    "run-bids": bookings.run_bids,
    "run-calls": bookings.run_calls,
    "correct-late-bids": bidding.correct_late_bids,
    "set-up-fuel": setup.set_up_fuel_store,
    "load-fillups": fuel.load_fillups,
    "update-cars": fuel.update_cars,
    "merge-changes": audit.merge_changes,
    "undo-login": audit.undo_login,
    "write-versions": audit.write_versions,
    "restore-employees": audit.restore_employees,
    "export-audit-log": audit.export_log,
    "take-in-contacts": contacts.take_in_contacts,
    "merge-duplicates": contacts.merge_duplicates,
    "renumber-contacts": contacts.renumber_contacts,
    "summarize-contacts": contacts.summarize_contacts,
    "run-all": reconcile.run_all,
    "train-price-model": auction_price.train_price_model,
    "train-win-model": bid_win.train_win_model,
    "train-fuel-model": fuel_use.train_fuel_model,
    "segment-bidders": segments.segment_bidders,
}
# Each job exposes only the options that match a parameter of its function.
_JOB_OPTIONS = {
    "rules": {"choices": list(RULE_SETS), "help": "the set of bidding rules"},
    "tables": {
        "choices": bidding.TABLES,
        "nargs": "+",
        "help": "the tables to publish",
    },
    "comparison": {"choices": list(COMPARISONS), "help": "how names are compared"},
    "login": {"help": "the login whose changes are taken back"},
    "user": {"help": "the login under which the repair is audited"},
    "at": {
        "type": datetime.fromisoformat,
        "help": "the moment, such as 2025-07-01T00:00",
    },
    "start": {"type": int, "help": "the first id"},
    "step": {"type": int, "help": "the distance between ids"},
    "segments": {"type": int, "help": "the number of segments"},
}
_SHOWN_ROWS = 20


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: value for name, value in vars(arguments).items() if name in _JOB_OPTIONS
    }
    JOBS[arguments.job](
        Inputs(spark, arguments.input, strict=True),
        Store(spark, arguments.output),
        **options,
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    streaming_job = STREAMING_JOBS[arguments.name]
    store = Store(spark, arguments.output)
    inputs = Inputs(spark, arguments.input, strict=True)
    if arguments.backfill:
        replay(streaming_job, inputs, store, arguments.backfill, arguments.inbox)
    streaming_job.start(
        inputs, arguments.inbox, store, arguments.interval, arguments.max_files
    ).awaitTermination()


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(_SHOWN_ROWS, truncate=False)


def _run_named_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        named_queries()[arguments.name](spark, arguments.input), arguments.output
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        query_release(Store(spark, arguments.store).current(), arguments.statement),
        arguments.output,
    )


def _print_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in Store(spark, arguments.store).current().unused_folders():
        print(folder)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for option, parameter in inspect.signature(job).parameters.items():
        if option in _JOB_OPTIONS:
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{option}",
                required=is_required,
                default=parameter.default,
                **_JOB_OPTIONS[option],
            )


def _build_parser() -> argparse.ArgumentParser:
    input_parser, output_parser, result_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    input_parser.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    output_parser.add_argument(
        "--output", required=True, help="the folder to publish to"
    )
    result_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    parser = argparse.ArgumentParser(prog="ledgerfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.set_defaults(act=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(
                name, parents=[input_parser, output_parser], help=_get_doc_summary(job)
            ),
            job,
        )

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[input_parser, output_parser],
        help="follow a folder of arriving files",
    )
    stream_parser.set_defaults(act=_run_stream)
    stream_parser.add_argument("name", choices=list(STREAMING_JOBS))
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which the feed's files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    stream_parser.add_argument(
        "--backfill",
        type=int,
        metavar="BATCHES",
        help="first deliver the input folder's own feed",
    )

    query_parser = subparsers.add_parser("query", help="run a named query")
    query_parser.set_defaults(act=_run_named_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", metavar="QUERY", required=True
    )
    for name, function in named_queries().items():
        query_subparsers.add_parser(
            name, parents=[input_parser, result_parser], help=_get_doc_summary(function)
        )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[result_parser],
        help="run Spark SQL, with the auction lookups, on a store",
    )
    sql_parser.set_defaults(act=_run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--store", required=True, help="the job's output folder")

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders that a store's latest release does not need"
    )
    unused_parser.set_defaults(act=_print_unused_folders)
    unused_parser.add_argument("--store", required=True, help="the job's output folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and cluster settings come from spark-submit or Spark's defaults."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ledgerfold").setLevel(logging.INFO)
    arguments.act(SparkSession.getActiveSession() or build_session(), arguments)

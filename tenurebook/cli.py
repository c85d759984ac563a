"""Monthly sales and tenure analytics for an estate agency."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenurebook.catalog import JOBS
from tenurebook.functions.months import MonthRange
from tenurebook.functions.rules import CommissionRule
from tenurebook.plans.monthly import reports
from tenurebook.plans.monthly.close import close_month
from tenurebook.plans.monthly.extracts import (
    export_deals,
    export_deposits,
    export_roster,
)
from tenurebook.plans.monthly.reporting_schema import publish_schema
from tenurebook.plans.monthly.routines import register_routines
from tenurebook.plans.periods import business_date
from tenurebook.session import build_session
from tenurebook.sources.footers import SourceError
from tenurebook.sources.tables import read_table, stream_table
from tenurebook.sources.workspace import discard_intermediates, save_table
from tenurebook.stores.agent_slices import (
    MissingStoreError,
    backfill_store,
    create_store,
    refresh_store,
)
from tenurebook.stores.current_deals import merge_deal_loads
from tenurebook.stores.month_copies import copy_incremental_load, describe_copies
from tenurebook.streaming.ingest import land_deals
from tenurebook.streaming.matching import match_deposits
from tenurebook.streaming.reports import (
    follow_agent_slices,
    follow_daily_counts,
    follow_deal_detail,
)

MONTH_REPORTS = {
    "detail": reports.month_detail,
    "summary": reports.month_summary,
    "slice": reports.month_slice,
    "roster": reports.month_roster,
    "count": reports.month_deal_count,
}
EXTRACTS = {"roster": export_roster, "deals": export_deals, "deposits": export_deposits}

# STREAMS maps each name to (job, streaming input tables, static input tables).
DEAL_FEEDS = ("deals", "interregional_commissions")
STREAMS = {
    "slices": (follow_agent_slices, DEAL_FEEDS, ("employees",)),
    "detail": (follow_deal_detail, DEAL_FEEDS, ("employees",)),
    "counts": (follow_daily_counts, DEAL_FEEDS, ()),
    "ingest": (land_deals, ("deals",), ()),
    "matches": (match_deposits, ("deposits", "deals"), ()),
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = _parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    try:
        args.run(build_session(), args).show()
    except (SourceError, MissingStoreError) as error:
        print(f"tenurebook: {error}", file=sys.stderr)
        return 1
    finally:
        discard_intermediates()
    return 0


def _close_month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the store and write all reports for a month."""
    return close_month(spark, args.data, args.out, args.as_of)


def _compute_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute one monthly report."""
    options = {"rule": args.rule} if args.rule else {}
    result = MONTH_REPORTS[args.name](spark, args.data, args.as_of, **options)
    return save_table(result, args.out, args.name) if args.out else result


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one monthly CSV extract by city and tenure band."""
    return EXTRACTS[args.name](spark, args.data, args.out, args.as_of)


def _create_store(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the agent slice store with its first month if it does not exist."""
    return create_store(spark, args.data, args.out, args.as_of)


def _refresh_store(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite one month in the store."""
    return refresh_store(spark, args.data, args.out, args.as_of)


def _backfill_store(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recompute a range of months in the store."""
    return backfill_store(spark, args.data, args.out, args.months)


def _merge_corrections(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert deals loaded in the given months (default: all) into the current deals table."""
    return merge_deal_loads(spark, args.data, args.out, args.months)


def _copy_sources(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load rows that arrived in a date range into month-partitioned copies of the sources."""
    copy_incremental_load(spark, args.data, args.out, args.since, args.before)
    return describe_copies(spark, args.out, args.since)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the routines and the store to a catalog schema for all SQL users."""
    return publish_schema(spark, args.schema, args.data, args.out, args.as_of)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process the feed files that have arrived since the last run."""
    job, feeds, static_tables = STREAMS[args.name]
    streams = [
        stream_table(spark, args.data, name, args.files_per_batch) for name in feeds
    ]
    return job(
        *streams,
        *(read_table(spark, args.data, name) for name in static_tables),
        args.out,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query over the table functions deal_detail, experience_summary and agent_slice."""
    register_routines(spark, args.data)
    result = spark.sql(args.query)
    return save_table(result, args.out, "query") if args.out else result


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the jobs shown by the list command."""
    job = JOBS[args.name]
    options = {"out_dir": args.out, "as_of": args.as_of, "months": args.months}
    result = job(
        spark,
        args.data,
        **{name: options[name] for name in options if _accepts_parameter(job, name)},
    )
    return save_table(result, args.out, f"results/{args.name}") if args.out else result


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tenurebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the jobs that the run command offers.")

    def add_command(
        name: str,
        handler: Command,
        *,
        has_as_of: bool = False,
        requires_out: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--out", required=requires_out, help="folder to write into"
        )
        if has_as_of:
            subparser.add_argument(
                "--as-of", type=date.fromisoformat, help="default: today"
            )
        return subparser

    add_command("close", _close_month, has_as_of=True)
    report_parser = add_command(
        "report", _compute_report, has_as_of=True, requires_out=False
    )
    report_parser.add_argument("name", choices=MONTH_REPORTS)
    report_parser.add_argument(
        "--rule", type=CommissionRule, choices=list(CommissionRule)
    )
    add_command("extract", _extract, has_as_of=True).add_argument(
        "name", choices=EXTRACTS
    )
    add_command("create", _create_store, has_as_of=True)
    add_command("refresh", _refresh_store, has_as_of=True)
    months_opts = {"type": _parse_month_range, "metavar": "YYYY-MM[..YYYY-MM]"}
    add_command("backfill", _backfill_store).add_argument(
        "--months", required=True, **months_opts
    )
    add_command("corrections", _merge_corrections).add_argument(
        "--months", **months_opts
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    add_command("sql", _run_sql, requires_out=False).add_argument("query")
    add_command("publish", _publish, has_as_of=True).add_argument("schema")
    copy_parser = add_command("copy", _copy_sources)
    copy_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of arrival"
    )
    copy_parser.add_argument(
        "--before", type=date.fromisoformat, help="the day after the last"
    )
    run_parser = add_command("run", _run_job, has_as_of=True, requires_out=False)
    run_parser.add_argument("name", choices=JOBS, metavar="NAME")
    run_parser.add_argument("--months", **months_opts)

    args = parser.parse_args(argv)
    if (
        args.command == "report"
        and args.rule
        and not _accepts_parameter(MONTH_REPORTS[args.name], "rule")
    ):
        report_parser.error(f"--rule does not apply to the {args.name} report")
    for option in ("as_of", "months") if args.command == "run" else ():
        if getattr(args, option) and not _accepts_parameter(JOBS[args.name], option):
            run_parser.error(
                f"--{option.replace('_', '-')} does not apply to {args.name}"
            )
    if "as_of" in args:
        args.as_of = business_date(args.as_of)
    return args


def _parse_month_range(text: str) -> MonthRange:
    first, _, last = text.partition("..")
    try:
        bounds = [
            datetime.strptime(bound, "%Y-%m").date() for bound in (first, last or first)
        ]
        return MonthRange(*bounds)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _accepts_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters

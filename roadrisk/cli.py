"""The command line: build an analysis folder, keep it current and query it."""

import argparse
import json
import logging
import re
import signal
import threading
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import StreamingQueryException

from roadrisk.dashboard.filters import LIST_COLUMNS, AccidentFilter, labelled_accidents
from roadrisk.plans.analysis import ALL_STEPS, Analysis, AnalysisStopped
from roadrisk.plans.exports import export_detail, read_risk_factors
from roadrisk.register.warehouse import OutOfOrderLoadError
from roadrisk.reports.catalog import REPORTS, build_json_records
from roadrisk.reports.reconciliation import reconcile as reconcile_totals
from roadrisk.reports.standard import summary_totals
from roadrisk.search import rules
from roadrisk.search.single import Search, page
from roadrisk.session import create_session
from roadrisk.sources.files import Folder
from roadrisk.streaming.ingest import IngestCsvJob


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("roadrisk").setLevel(logging.INFO)
    spark = create_session()
    spark.sparkContext.setLogLevel(options.spark_log_level)
    try:
        options.command(Analysis(spark, options.folder), options)
    except (ValueError, FileNotFoundError, AnalysisStopped) as problem:
        parser.exit(1, f"{parser.prog}: {problem}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadrisk", description="Road-accident analytics on Spark."
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=["ERROR", "WARN", "INFO"]
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        arguments.add_argument("folder", help="the analysis folder")
        arguments.set_defaults(command=command)
        return arguments

    arguments = add(run)
    arguments.add_argument(
        "--raw", help="the party CSV file, or a folder of them; needed by the db step"
    )
    arguments.add_argument(
        "--steps", default=ALL_STEPS, help="comma-separated; default: %(default)s"
    )
    arguments.add_argument(
        "--strict", action="store_true", help="fail on any unreadable record"
    )
    arguments.add_argument(
        "--multiline", action="store_true", help="let a quoted field span lines"
    )

    arguments = add(ingest)
    arguments.add_argument(
        "--raw", required=True, help="the folder in which party CSV files land"
    )
    arguments.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    arguments.add_argument(
        "--multiline", action="store_true", help="let a quoted field span lines"
    )
    arguments.add_argument(
        "--files-per-load",
        help="work through a backlog in loads of at most so many files",
    )

    add(compact)
    add(summary)
    add(risks)
    add(report).add_argument("name", choices=REPORTS)

    arguments = add(reconcile)
    arguments.add_argument(
        "--published",
        required=True,
        help="a CSV file with the columns year, item and amount",
    )
    arguments.add_argument("--tolerance-pct", type=float, default=0.0)

    arguments = add(search)
    for name in rules.CRITERIA:
        arguments.add_argument(f"--{name}", type=int if name in rules.BOUNDS else str)
    arguments.add_argument("--limit", type=int, default=rules.DEFAULT_LIMIT)
    arguments.add_argument("--offset", type=int, default=0)

    arguments = add(detail)
    arguments.add_argument("--to", required=True, help="the folder to export into")
    arguments.add_argument("--month-from", type=int, default=AccidentFilter.month_from)
    arguments.add_argument("--month-to", type=int, default=AccidentFilter.month_to)
    for name in LIST_COLUMNS:
        arguments.add_argument(f"--{name.replace('_', '-')}", nargs="+")
    return parser


def run(analysis: Analysis, options: argparse.Namespace) -> None:
    """Build the tables and write the reports, chart data and model results."""
    terminated = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: terminated.set())
    reading = {"strict": options.strict, "multiline": options.multiline}
    analysis.run(
        options.steps, options.raw, should_stop=lambda _: terminated.is_set(), **reading
    )


def ingest(analysis: Analysis, options: argparse.Namespace) -> None:
    """Append newly landed files to the tables."""
    job = IngestCsvJob(
        analysis.spark,
        analysis.folder / "ingest",
        analysis.warehouse,
        options.multiline,
    )
    cap = (
        {"maxFilesPerTrigger": options.files_per_load} if options.files_per_load else {}
    )
    try:
        job.start(options.raw, options.every, **cap).awaitTermination()
    except StreamingQueryException as failure:
        # An error raised in a batch comes back only as part of the JVM's message.
        if refusal := re.search(f"{OutOfOrderLoadError.__name__}: (.*)", str(failure)):
            raise OutOfOrderLoadError(refusal[1]) from failure
        raise


def compact(analysis: Analysis, _options: argparse.Namespace) -> None:
    """Merge the loads of the stored tables."""
    analysis.warehouse.compact()


def summary(analysis: Analysis, _options: argparse.Namespace) -> None:
    """Print the overall totals as JSON."""
    _print_json(summary_totals(analysis.warehouse.table("accidents")).first().asDict())


def risks(analysis: Analysis, _options: argparse.Namespace) -> None:
    """Print the forest-plot data of the stored odds ratios as JSON."""
    _print_json(
        [
            row.asDict()
            for row in read_risk_factors(analysis.exports["models"]).collect()
        ]
    )


def reconcile(analysis: Analysis, options: argparse.Namespace) -> None:
    """Print each year's totals beside the published ones as JSON."""
    lines = analysis.spark.read.csv(options.published, header=True)
    published = lines.selectExpr(
        "int(year) AS year", "item", "bigint(amount) AS amount"
    )
    compared = reconcile_totals(
        analysis.warehouse.table("accidents"), published, options.tolerance_pct
    )
    _print_json([row.asDict() for row in compared.orderBy("year", "item").collect()])


def report(analysis: Analysis, options: argparse.Namespace) -> None:
    """Print one of the ten reports as JSON."""
    _print_json(
        [
            json.loads(row.record)
            for row in build_json_records(
                analysis.warehouse.open(), options.name
            ).collect()
        ]
    )


def search(analysis: Analysis, options: argparse.Namespace) -> None:
    """Print one page of matching accidents as JSON."""
    found = page(
        analysis.warehouse.table("accidents"),
        _dataclass_from_options(Search, options),
        options.limit,
        options.offset,
    )
    _print_json(
        found._asdict() | {"items": [item.asDict() for item in found.items.collect()]}
    )


def detail(analysis: Analysis, options: argparse.Namespace) -> None:
    """Export the accidents that pass a filter as CSV."""
    tables = analysis.warehouse.open()
    labelled = labelled_accidents(
        tables.accidents, tables.cause_codes, tables.vehicle_codes
    )
    export_detail(
        labelled,
        _dataclass_from_options(AccidentFilter, options),
        Folder(analysis.spark, options.to),
    )


def _dataclass_from_options(kind: type, options: argparse.Namespace):
    return kind(**{field.name: getattr(options, field.name) for field in fields(kind)})


def _print_json(document: object) -> None:
    print(json.dumps(document, ensure_ascii=False, indent=1, default=str))

"""The whole analysis: from raw party files to stored tables, reports, chart data and model results.

The steps share nothing but the stored tables, and every output is replaced in one move. A run that stops can
therefore be continued by running the remaining steps, without the raw files.
"""

import logging
import threading
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from roadrisk.functions.lookups import literal
from roadrisk.functions.measures import total
from roadrisk.plans import exports
from roadrisk.register import code_lists
from roadrisk.register.tables import Tables
from roadrisk.register.warehouse import Warehouse
from roadrisk.reports.catalog import REPORTS
from roadrisk.session import run_concurrently
from roadrisk.sources.files import Folder

log = logging.getLogger(__name__)

STEPS = ("db", "stats", "charts", "models")
ALL_STEPS = ",".join(STEPS)
JOURNAL_FILE = "journal.json"

# Export specs for each step downstream of "db", keyed by output name.
_EXPORT_SPECS = {
    "stats": {name: report.sheet for name, report in REPORTS.items()},
    "charts": {"rain_chart": exports.RAIN_CHART_SPEC},
    "models": exports.MODEL_EXPORT_SPECS,
}


class AnalysisStopped(RuntimeError):
    """Raised when a run is cancelled. Outputs already started are complete, and the rest are unchanged."""


def parse_steps(steps: str) -> list[str]:
    """Parse a comma-separated list of steps and return them deduplicated, in execution order."""
    requested = {name.strip() for name in steps.split(",")} - {""}
    if unknown := sorted(requested.difference(STEPS)):
        raise ValueError(
            f"Unknown steps {', '.join(unknown)}; the steps are {', '.join(STEPS)}"
        )
    return sorted(requested, key=STEPS.index)


class Analysis:
    """Pipeline runner that writes to an output directory, with one subdirectory per step."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.warehouse = Warehouse(spark, self.folder / "db")
        self.exports = {
            step: Folder(spark, self.folder / step) for step in _EXPORT_SPECS
        }

    def run(
        self,
        steps: str = ALL_STEPS,
        raw_files: str | None = None,
        cause_codes: DataFrame | None = None,
        vehicle_codes: DataFrame | None = None,
        strict: bool = False,
        should_stop: Callable[[str], bool] = lambda output: False,
        multiline: bool = False,
    ) -> None:
        """Run the given steps.

        Only ``db`` needs ``raw_files`` and the dimension tables, which default to the official code lists.
        ``should_stop`` is called before each output is started; if it returns True, ``AnalysisStopped`` is raised.
        ``multiline`` allows quoted fields in the raw files to span multiple lines.
        """
        selected_steps = parse_steps(steps)
        journal = _RunJournal(self.folder, should_stop)
        if "db" in selected_steps:
            journal.produce(
                Tables._fields,
                partial(
                    self._build,
                    raw_files,
                    cause_codes,
                    vehicle_codes,
                    strict,
                    multiline,
                ),
            )
        if export_steps := [step for step in selected_steps if step != "db"]:
            tables = self.warehouse.open()
            for step in export_steps:
                run_concurrently(
                    self.spark,
                    (
                        partial(journal.produce, *job)
                        for job in self._jobs(step, tables)
                    ),
                )

    def outputs(self) -> DataFrame:
        """Read back the existing outputs and return one summary row for each.

        ``counted`` is the sum of its accidents or parties column, if any. ``last_run`` is the number of the run that
        last wrote it.
        """
        output_dfs = {
            ("db", name): table
            for name, table in self.warehouse.open()._asdict().items()
        }
        for step, specs in _EXPORT_SPECS.items():
            folder = self.exports[step]
            output_dfs |= {
                (step, name): spec.read(folder)
                for name, spec in specs.items()
                if spec.exists(folder)
            }
        last_run_by_output = _read_journal(self.folder)

        def summarise_output(step: str, name: str) -> DataFrame:
            df = output_dfs[step, name]
            count_cols = [
                column for column in df.columns if column in ("accidents", "parties")
            ]
            return df.selectExpr(
                f"'{step}' AS step",
                f"'{name}' AS output_name",
                "count(1) AS row_count",
                f"bigint({total(*count_cols) or 'NULL'}) AS counted",
                f"int({literal(last_run_by_output.get(name))}) AS last_run",
            )

        return reduce(
            DataFrame.union,
            (summarise_output(*output_key) for output_key in output_dfs),
        )

    def _build(
        self,
        raw_files: str | None,
        cause_codes: DataFrame | None,
        vehicle_codes: DataFrame | None,
        strict: bool,
        multiline: bool,
    ) -> None:
        if raw_files is None:
            raise FileNotFoundError(
                "The db step needs the raw party files; give their folder or leave the step out"
            )
        self.warehouse.build(
            raw_files,
            strict,
            multiline,
            cause_codes=(
                code_lists.official_causes(self.spark)
                if cause_codes is None
                else cause_codes
            ),
            vehicle_codes=(
                code_lists.official_vehicles(self.spark)
                if vehicle_codes is None
                else vehicle_codes
            ),
        )

    def _jobs(
        self, step: str, tables: Tables
    ) -> list[tuple[Iterable[str], Callable[[], None]]]:
        """Return an export step's independent jobs as (output names, write function) pairs."""
        folder = self.exports[step]
        if step == "stats":
            return [
                ([name], partial(exports.export_report, tables, name, folder))
                for name in REPORTS
            ]
        if step == "charts":
            return [
                (
                    _EXPORT_SPECS[step],
                    partial(exports.export_rain_chart, tables.accidents, folder),
                )
            ]
        return [
            (
                _EXPORT_SPECS[step],
                partial(
                    exports.export_model_results,
                    tables.accidents,
                    tables.parties,
                    folder,
                ),
            )
        ]


class _RunJournal:
    """Records a run's outputs in the journal, which maps each output to the number of the run that last wrote it."""

    def __init__(self, folder: Folder, should_stop: Callable[[str], bool]):
        self._folder = folder
        self._should_stop = should_stop
        self._journal = _read_journal(folder)
        self._number = max(self._journal.values(), default=0) + 1
        self._lock = threading.Lock()

    def produce(self, outputs: Iterable[str], write_fn: Callable[[], None]) -> None:
        if any(map(self._should_stop, outputs)):
            raise AnalysisStopped(f"Stopped before {', '.join(outputs)}")
        write_fn()
        with self._lock:
            self._journal |= dict.fromkeys(outputs, self._number)
            self._folder.write_json(JOURNAL_FILE, self._journal)
        log.info("Wrote %s", ", ".join(outputs))


def _read_journal(folder: Folder) -> dict[str, int]:
    return folder.read_json(JOURNAL_FILE) or {}

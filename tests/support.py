"""Test helpers for reading tables without Spark, comparing results and injecting failures."""

import math
import os
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadrisk.plain_sql import plain_sql
from roadrisk.schema import SOURCE_SCHEMAS

Row = dict[str, object]


class Stop(Exception):
    """Raised to simulate a crash."""


def inject_failure(
    target: type, method_name: str, after: bool = False
) -> AbstractContextManager:
    """Return a context manager that patches a method to raise ``Stop``, either before or ``after`` it runs."""
    original = getattr(target, method_name)

    def raise_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stop

    return patch.object(target, method_name, raise_failure)


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_source_rows(data_dir: str, table: str) -> list[Row]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of rows it reads from files, based on stage input metrics."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_input_records_by_stage() -> dict[int, int]:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        recent_stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(120)
        )
        return {
            (stage := recent_stages.apply(n)).stageId(): stage.inputRecords()
            for n in range(recent_stages.size())
        }

    previous_stage_id = max(get_input_records_by_stage(), default=-1)
    job()
    return sum(
        n_rows
        for stage_id, n_rows in get_input_records_by_stage().items()
        if stage_id > previous_stage_id
    )


def run_duckdb_query(data_dir: str, sql: str, *extra_tables: str) -> list[Row]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*SOURCE_SCHEMAS, *extra_tables):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_reference_sql(data_dir: str, name: str) -> list[Row]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    return run_duckdb_query(data_dir, plain_sql(name))


def assert_same_rows(
    actual: Iterable[Row],
    expected: Iterable[Row],
    ordered: bool = False,
    tolerance: float = 1e-12,
) -> None:
    """Assert that columns (in order) and rows (including duplicates) match, comparing floats within ``tolerance``."""
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Row) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row.values()
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected

"""Helpers for comparing Spark results with DuckDB, and for building small inputs."""

import contextlib
import csv
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from winledger.definitions import build_sql_statement
from winledger.operators.frames import create_literal_df
from winledger.sources.schemas import SCHEMAS
from winledger.storage.tables import Table, TableVersion


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def records(
    definition: str, input_dir: str, columns: str = "*"
) -> list[dict[str, Any]]:
    """Run a SQL definition in DuckDB and return the selected columns as one dictionary per row."""
    return run_sql(
        f"SELECT {columns} FROM ({build_sql_statement(definition)})", input_dir
    ).to_pylist()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, using floating-point columns as the last sort keys."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = list(zip(*[column.to_pylist() for column in table.columns]))
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    left, right = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert (
        left.column_names == right.column_names
    ), f"{left.column_names} != {right.column_names}"
    assert (
        left.schema.types == right.schema.types
    ), f"{left.schema.types} != {right.schema.types}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows != {right.num_rows} rows"
    for actual_row, expected_row in zip(to_sorted_rows(left), to_sorted_rows(right)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-12)
    return ours == theirs


def run_in_background(
    request: pytest.FixtureRequest, compute: Callable[..., Any]
) -> Iterator[Callable[..., Any]]:
    """Submit `compute` with the parameters of each selected test that uses the calling module-scoped fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently makes the suite
    several times faster.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        test.callspec.params
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            frozenset(case.items()): pool.submit(compute, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)


def create_source_df(
    spark: SparkSession, source: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a source DataFrame from dictionaries, filling missing columns with null."""
    schema = SCHEMAS[source]
    return create_literal_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def write_source(path: Path, source: str, records: Sequence[Mapping[str, Any]]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[source])), path
    )


def write_sources(output_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write every source table as Parquet and return the directory. Sources not in `tables` are empty."""
    for source in SCHEMAS:
        write_source(output_dir / f"{source}.parquet", source, tables.get(source, []))
    return str(output_dir)


def write_export(
    output_dir: Path, export: str, file_name: str, lines: Iterable[str]
) -> None:
    (output_dir / export).mkdir(parents=True, exist_ok=True)
    (output_dir / export / file_name).write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )


def csv_lines(export: str, records: Iterable[Mapping[str, Any]]) -> list[str]:
    """Serialize records to CSV lines, starting with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, SCHEMAS[export].names, lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().split("\n")[:-1]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextlib.contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Simulate a crash in the enclosed block after the named table is written but before it is published."""
    original_publish = Table.publish

    def crash_or_publish(table: Table, version: TableVersion) -> None:
        if (
            table.path.endswith(f"/{table_name}")
            and version.parts != table.current().parts
        ):
            raise SimulatedCrash(table_name)
        original_publish(table, version)

    with mock.patch.object(Table, "publish", crash_or_publish), pytest.raises(
        Exception, match=table_name
    ):
        yield

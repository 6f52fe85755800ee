"""Test helpers for comparing Spark results with DuckDB and building small databases from Python rows."""

import inspect
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomledger.sources.schemas import INPUT_SCHEMAS


def write_rows(path: Path, table: str, records: list[dict]) -> None:
    """Write records to one Parquet file, with missing fields set to null. Requires an active SparkSession."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_database(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to `data_dir`. Tables missing from `tables` are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_database(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    collected = records(df.select(*columns) if columns else df)
    return sorted((tuple(record.values()) for record in collected), key=_sort_key)


def _sort_key(values: Iterable) -> list:
    def to_comparable(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.6g}")
        return repr(value) if isinstance(value, (list, dict)) else value

    return [(value is not None, to_comparable(value)) for value in values]


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the records are equal, ignoring order and comparing floats with a small tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
        return left == right

    sorted_sides = [
        sorted(side, key=lambda record: _sort_key(record.values()))
        for side in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_sides):
        assert actual_row.keys() == expected_row.keys() and all(
            values_match(actual_row[key], expected_row[key]) for key in actual_row
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} records instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the same schema and rows as the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_records(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def request(number: int, kind: str, **arguments: object) -> dict:
    return {
        "request_number": number,
        "requested_at": datetime(2019, 6, 1),
        "kind": kind,
    } | arguments


@contextmanager
def rows_scanned(
    spark: SparkSession, but_release: int | None = None
) -> Iterator[Counter]:
    """Yield a Counter of Parquet scan output rows per table, populated when the block exits.

    If `but_release` is given, scans of that release's directories are excluded.
    """

    def iter_scala_seq(sequence):
        return (sequence.apply(i) for i in range(sequence.size()))

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return iter_scala_seq(status_store.executionsList().reverse())

    status_store = spark._jsparkSession.sharedState().statusStore()
    rows_by_table = Counter()
    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield rows_by_table
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    for number in takewhile(
        lambda number: number > baseline_id,
        (execution.executionId() for execution in iter_executions()),
    ):
        graph = status_store.planGraph(number).makeDotFile(
            status_store.executionMetrics(number)
        )
        for node in re.findall(r"<b>Scan parquet.*", graph):
            table_match = re.search(r"/(\w+\.parquet|\w+(?=/v(\d+)-))", node)
            count_match = re.search(r"number of output rows: ([\d,]+)", node)
            if table_match and count_match and table_match[2] != str(but_release):
                rows_by_table[table_match[1]] += int(count_match[1].replace(",", ""))


class Stop(Exception):
    """Raised to simulate an interrupted run."""


@contextmanager
def stopping_at(
    owner: object,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
):
    """Patch a method to raise `Stop` on calls whose arguments satisfy `when`.

    If `after` is true, the original method runs before the exception is raised.
    """
    original = getattr(owner, method)

    def wrapper(*arguments: object) -> object:
        if not when(*arguments):
            return original(*arguments)
        if after:
            original(*arguments)
        raise Stop

    with patch.object(owner, method, wrapper):
        yield

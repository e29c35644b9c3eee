"""Test helpers for writing small input tables and comparing results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foliopost.sinks.batches import BatchTable
from foliopost.sources.tables import SCHEMAS
from foliopost.specs import with_common_tables

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedFailure(Exception):
    """Raised by a test to simulate a job failing mid-run."""


@contextmanager
def failing_write(
    table_name: str, when: str, batch: int | None = None
) -> Iterator[None]:
    """Raise ``SimulatedFailure`` just ``before`` or ``after`` writing ``batch`` (default: any) to ``table_name``."""
    original_write = BatchTable.write

    def write_or_fail(table: BatchTable, df: DataFrame, batch_id: int) -> DataFrame:
        if table_name not in Path(table.path).parts or batch not in (None, batch_id):
            return original_write(table, df, batch_id)
        if when == "after":
            original_write(table, df, batch_id)
        raise SimulatedFailure

    with patch.object(BatchTable, "write", write_or_fail):
        yield


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each given input table. Omitted columns are null; missing tables are created empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(name, [])), schema), part_file
            )
    return str(folder)


def copy_tables(source_dir: Path, folder: Path) -> None:
    """Seed a data directory with the sample tables from ``source_dir`` so that more rows can be appended."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            folder / f"{name}.parquet" / "samples.parquet",
        )


def read_tables(folder: Path) -> dict[str, list[dict]]:
    """Return the rows of every input table in a data directory, keyed by table name."""
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables and return the result."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in statement:
                connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(statement))


def run_query(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return collect_tuples(run_sql(with_common_tables(query), data_dir))


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, optionally selecting only the given columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def read_stored_rows(folder: Path, *columns: str) -> list[tuple]:
    """Read the given columns of a table with DuckDB and return sorted rows. Hive partition values are strings."""
    source = "read_parquet(?, hive_partitioning = true, hive_types_autocast = false)"
    with duckdb.connect() as connection:
        statement = f"SELECT {', '.join(columns)} FROM {source} ORDER BY ALL"
        return connection.execute(statement, [f"{folder}/**/*.parquet"]).fetchall()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_format_column_type(field.type) for field in actual.schema] == [
        _format_column_type(field.type) for field in expected.schema
    ]
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in collect_tuples(table))
        for table in (actual, expected)
    )
    assert {
        "extra": list(actual_counts - expected_counts)[:3],
        "lacking": list(expected_counts - actual_counts)[:3],
    } == {"extra": [], "lacking": []}


def submit_jobs(jobs: Mapping[object, Callable[[], object]]) -> dict[object, Future]:
    """Run small jobs in a thread pool, since each spends most of its time in single-threaded query planning."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def get_selected_params(request, test: Callable, parameter: str = "name") -> list:
    """Return the values of a test parameter that are selected to run in this pytest session."""
    return [
        item.callspec.params[parameter]
        for item in request.session.items
        if item.function is test
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit with the final plan of each query run in the block, one operator per line."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return {
            entry.executionId(): entry
            for entry in map(executions.apply, range(executions.size()))
        }

    previous_execution_id = max(get_recent_executions(), default=-1)
    yield plans
    for execution_id, execution in get_recent_executions().items():
        if execution_id > previous_execution_id:
            tree, *details = execution.physicalPlanDescription().split("\n\n")
            operator_ids = re.findall(
                r" (\(\d+\))", tree.split("== Initial Plan ==")[0]
            )
            operators = (
                tokens[1:]
                for tokens in map(str.split, details)
                if tokens and tokens[0] in operator_ids
            )
            plans.append("\n".join(map(" ".join, operators)))


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a directory."""
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def get_parquet_writers(*folders: Path) -> set[str]:
    """Return the libraries that wrote the Parquet files in the account partitions under the given directories."""
    files = (
        file for folder in folders for file in folder.glob("**/account=*/*.parquet")
    )
    return {pq.read_metadata(file).created_by.split()[0] for file in files}


def _format_column_type(column_type: pa.DataType) -> str:
    return (
        f"list of {column_type.value_type}"
        if pa.types.is_list(column_type)
        else str(column_type)
    )


def _normalize_value(value: object) -> object:
    return (
        round(value, 8)
        if isinstance(value, float)
        else repr(value) if isinstance(value, list | dict) else value
    )

"""Read and write partitioned tables with many small files, using Arrow inside Spark tasks.

Spark adds tens of milliseconds of overhead per file regardless of size, and the driver moves and lists every file. With
one partition directory per account, this overhead dominates the job. Here Spark still shuffles and sorts the rows, but
each task does its own file I/O. Directories use Spark's Hive-style naming, so this module and Spark can read each
other's output.

Only mounted file systems are supported, because tasks lack the Hadoop configuration and credentials for any other.
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliopost.folders import SUCCESS_MARKER_OPTIONS, mounted_path, touch

# Up to this many partition directories, prefer Spark's native reader, which can prune partitions and row groups.
FEW_FOLDERS = 100

_BATCH_BYTES, _BATCH_FILES = 4 << 20, 1000
# Up to this many rows, dictionary encoding and statistics cost more time and space than they save.
_SMALL_BATCH_ROWS = 100
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class ParquetFiles:
    """Parquet format with one row group per record batch."""

    ending = "parquet"

    @staticmethod
    def save(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        first_batch, *lookahead = islice(batches, 2)
        is_large = bool(lookahead) or len(first_batch) > _SMALL_BATCH_ROWS
        writer_options = {"use_dictionary": is_large, "write_statistics": is_large}
        with pq.ParquetWriter(
            file, first_batch.schema, store_schema=False, **writer_options
        ) as writer:
            for batch in chain([first_batch], lookahead, batches):
                writer.write_batch(batch)

    @staticmethod
    def load(file: pa.NativeFile, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
        reader = pq.ParquetFile(
            file, pre_buffer=False, coerce_int96_timestamp_unit="us"
        )
        for row_group in range(reader.num_row_groups):
            yield from reader.read_row_group(
                row_group, columns, use_threads=False
            ).to_batches()


class TextFiles:
    """Text format that writes one line per ``value`` and reads each file as a single ``value``."""

    ending = "txt"

    @staticmethod
    def save(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            file.write(
                b"".join(
                    (line or b"") + b"\n"
                    for line in batch["value"].cast(pa.binary()).to_pylist()
                )
            )

    @staticmethod
    def load(file: pa.NativeFile, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"value": pa.array([file.read()], pa.binary()).view(pa.string())}
        )


FileFormat = type[ParquetFiles] | type[TextFiles]


def write_partition_dirs(
    df: DataFrame, path: str, keys: Sequence[str], file_format: FileFormat, mode: str
) -> None:
    """Write a full table with ``append_partition_files``, then add a ``_SUCCESS`` marker.

    Spark first writes an empty table using the save ``mode``, which fails on or overwrites an existing table.
    """
    no_marker_options = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
    df.limit(0).write.options(
        partitionOverwriteMode="static", **no_marker_options
    ).parquet(path, mode, partitionBy=list(keys))
    append_partition_files(df, path, keys, file_format)
    touch(df.sparkSession, f"{path}/_SUCCESS")


def append_partition_files(
    df: DataFrame, path: str, keys: Sequence[str], file_format: FileFormat
) -> None:
    """Append rows to ``<key>=<value>`` directories. ``df`` must be sorted by ``keys`` within each partition.

    Each file is renamed into place once complete, and a retried task reuses the same file names.
    """
    root = mounted_path(df.sparkSession, path)
    write_id = uuid4().hex
    data_columns = [name for name in df.columns if name not in keys]

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            data_batch = pa.record_batch({name: batch[name] for name in data_columns})
            offset = 0
            for partition_values, group in groupby(
                zip(*(batch[key].to_pylist() for key in keys))
            ):
                n_rows = len(list(group))
                yield "/".join(
                    map(_format_partition_name, keys, partition_values)
                ), data_batch.slice(offset, n_rows)
                offset += n_rows

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, n_files = TaskContext.get(), 0
        file_name = (
            f"part-{task_context.partitionId():05}-{write_id}.{file_format.ending}"
        )
        for n_files, (partition_dir, slices) in enumerate(
            groupby(split_by_partition(batches), itemgetter(0)), 1
        ):
            os.makedirs(f"{root}/{partition_dir}", exist_ok=True)
            temp_path = (
                f"{root}/{partition_dir}/.{file_name}.{task_context.taskAttemptId()}"
            )
            with pa.output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as file:
                file_format.save(file, map(itemgetter(1), slices))
            os.replace(temp_path, f"{root}/{partition_dir}/{file_name}")
        yield pa.record_batch({"n_files": [n_files]})

    df.mapInArrow(write_files, "n_files long").write.format("noop").mode(
        "overwrite"
    ).save()


def has_many_partitions(spark: SparkSession, path: str, key: str) -> bool:
    """Return whether a table is on a mounted file system and has over ``FEW_FOLDERS`` ``<key>=<value>`` directories."""
    root = mounted_path(spark, path)
    return (
        root is not None
        and os.path.isdir(root)
        and any(islice(_iter_partition_dirs(root, key), FEW_FOLDERS, None))
    )


def list_partition_dirs(spark: SparkSession, path: str, key: str) -> DataFrame:
    """List a mounted table's ``<key>=<value>`` directories, with the ``path`` and the string value in ``key``."""

    def iter_partitions(root: str) -> Iterator[tuple[str, str | None]]:
        return (
            (directory, _parse_partition_value(os.path.basename(directory)))
            for directory in _iter_partition_dirs(root, key)
        )

    # Use an RDD, whose size is unknown. Spark would estimate anything from a one-row range as tiny and broadcast it.
    root_rdd = spark.sparkContext.parallelize([(mounted_path(spark, path),)], 1)
    return _flat_map_paths(
        spark.createDataFrame(root_rdd, "path string"), iter_partitions, "path", key
    )


def read_partition_dirs(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    file_format: FileFormat,
    schema: StructType,
) -> DataFrame:
    """Read a table partitioned by ``keys`` from a mounted file system. Columns missing from a file are null.

    Every action on the result opens all files, so materialize it if it is used more than once.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def load_files(paths: Iterator[str]) -> Iterator[pa.RecordBatch]:
        column_types = dict(zip(arrow_schema.names, arrow_schema.types))
        for file_path in paths:
            partition_values = dict(
                zip(
                    keys,
                    map(_parse_partition_value, file_path.split("/")[-1 - len(keys) :]),
                )
            )
            with pa.OSFile(file_path) as file:
                for batch in file_format.load(file, list(column_types)):
                    arrays = dict(zip(batch.schema.names, batch.columns))
                    arrays |= {
                        key: pa.array([value] * len(batch), pa.string())
                        for key, value in partition_values.items()
                    }
                    columns = [
                        _cast_array(arrays.get(name), dtype, len(batch))
                        for name, dtype in column_types.items()
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            load_files(
                file_path
                for batch in batches
                for file_path in batch["path"].to_pylist()
            )
        )

    n_cores = spark.sparkContext.defaultParallelism
    partition_dirs = list_partition_dirs(spark, path, keys[0]).repartition(
        n_cores, "path"
    )
    file_paths = _flat_map_paths(
        partition_dirs,
        lambda directory: zip(_iter_data_files(directory, keys[1:])),
        "path",
    )
    n_tasks = max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return file_paths.repartition(n_tasks, "path").mapInArrow(read_partition, schema)


def _flat_map_paths(
    paths: DataFrame, list_entries: Callable[[str], Iterator[tuple]], *columns: str
) -> DataFrame:
    """Apply ``list_entries`` to each ``path`` and flatten the results into rows of string columns."""

    def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in list_entries(path)
        )
        while rows := list(islice(entries, _BATCH_FILES)):
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in zip(*rows)], names=columns
            )

    return paths.mapInArrow(
        expand_paths, ", ".join(f"{column} string" for column in columns)
    )


def _iter_partition_dirs(parent: str, key: str) -> Iterator[str]:
    with os.scandir(parent) as entries:
        yield from (
            entry.path
            for entry in entries
            if entry.name.startswith(f"{key}=") and entry.is_dir()
        )


def _iter_data_files(directory: str, keys: Sequence[str]) -> Iterator[str]:
    if keys:
        yield from (
            file
            for subdir in _iter_partition_dirs(directory, keys[0])
            for file in _iter_data_files(subdir, keys[1:])
        )
    else:
        yield from (
            f"{directory}/{name}"
            for name in os.listdir(directory)
            if not name.startswith((".", "_"))
        )


def _format_partition_name(key: str, value: object) -> str:
    escaped_value = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", "" if value is None else str(value)
    )
    return f"{key}={escaped_value or _HIVE_DEFAULT_PARTITION}"


def _parse_partition_value(name: str) -> str | None:
    escaped_value = name.partition("=")[2]
    return None if escaped_value == _HIVE_DEFAULT_PARTITION else unquote(escaped_value)


def _cast_array(column: pa.Array | None, dtype: pa.DataType, n_rows: int) -> pa.Array:
    if column is None:
        return pa.nulls(n_rows, dtype)
    return column if column.type == dtype else column.cast(dtype)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since the overhead of passing a batch to Spark equals that of hundreds of rows."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_FILES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)

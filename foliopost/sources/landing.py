"""Read export files from a landing directory laid out as ``<root>/account=<account>/<file name>``.

Paths in listings and grids are relative to the root. The account is read from the directory name as a string, so
leading zeros are preserved. As in Spark, names starting with ``.`` or ``_`` are ignored, which is useful for files
that are still being written.

Spark's built-in file sources read only the files in a given listing, and read each byte once.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from foliopost.folders import escape_glob, qualify_path, open_file_system
from foliopost.functions.delimited import split_cells, split_lines
from foliopost.operators.grid import conform_columns
from foliopost.operators.hot_keys import skew_join
from foliopost.session import tune_for_many_partitions, session_defaults
from foliopost.sinks.scratch import Scratch
from foliopost.sources.workbooks import parse_workbook_grid

# Text exports up to this size are read as a single value. Larger files are read in splits of this size.
SPLIT_BYTES = 16 << 20
# File sources take their paths from the driver, so listings with more files are read in multiple scans.
FILES_PER_SCAN = 100_000

# Spark's default open cost adds 4 MB per file, which would pack only a few small exports into each task.
_FILE_PACKING_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

_ACCOUNT_PREFIX = "account="
_GRID_SCHEMA = "account string, path string, row_pos long, cells array<string>"
_BYTE_ORDER_MARK = "\ufeff".encode()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files in a landing directory with their ``size`` and UTC ``mtime``. All listing runs on executors.

    Spark's built-in file sources skip empty files, but an empty download must not cause a fallback to an older one.
    """
    uri = qualify_path(spark, root)
    schema = pa.schema(
        {
            "account": pa.string(),
            "path": pa.string(),
            "mtime": pa.timestamp("us"),
            "size": pa.int64(),
        }
    )

    def list_account_dirs(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = open_file_system(uri)
        entries = file_system.get_file_info(FileSelector(root_path))
        dir_names = [
            entry.base_name
            for entry in entries
            if entry.base_name.startswith(_ACCOUNT_PREFIX) and not entry.is_file
        ]
        yield pa.record_batch({"folder": pa.array(dir_names, pa.string())})

    def list_account_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root_path = open_file_system(uri)
        for dir_name in (
            dir_name for batch in batches for dir_name in batch["folder"].to_pylist()
        ):
            account = unquote(dir_name.removeprefix(_ACCOUNT_PREFIX))
            files = [
                dict(
                    zip(
                        schema.names,
                        (
                            account,
                            f"{dir_name}/{file.base_name}",
                            file.mtime_ns // 1000,
                            file.size,
                        ),
                    )
                )
                for file in file_system.get_file_info(
                    FileSelector(f"{root_path}/{dir_name}")
                )
                if file.is_file and not file.base_name.startswith((".", "_"))
            ]
            yield pa.RecordBatch.from_pylist(files, schema)

    account_dirs = spark.range(1, numPartitions=1).mapInArrow(
        list_account_dirs, "folder string"
    )
    account_dirs = account_dirs.repartition(
        spark.sparkContext.defaultParallelism, "folder"
    )
    return account_dirs.mapInArrow(
        list_account_files,
        "account string, path string, mtime timestamp_ntz, size long",
    )


def read_csv_grid(
    root: str, files: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Read a listing's ``.csv`` exports into a materialized grid. Lines are numbered from 0, including empty ones."""
    spark, size = files.sparkSession, col("size")
    scratch, csv_files = scratch or Scratch(spark), files.filter(
        col("path").endswith(".csv")
    )

    def parse_whole_files(scan: DataFrame) -> DataFrame:
        return scratch.keep(
            parse_csv_content(scan.withColumnRenamed("value", "content"))
        )

    def parse_splits(scan: DataFrame) -> DataFrame:
        lines = scan.select(
            "account",
            "path",
            "size",
            "start",
            "value",
            monotonically_increasing_id().alias("id"),
        )
        with session_defaults(
            spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
        ):
            lines = scratch.keep(lines)
        return scratch.keep(_number_lines(lines))

    grids = _scan_files(
        root,
        csv_files.filter(size <= SPLIT_BYTES),
        spark.read.format("text").options(wholetext=True),
        parse_whole_files,
    )
    grids += _scan_files(
        root,
        csv_files.filter(size > SPLIT_BYTES),
        spark.read.format("text").options(lineSep="\n"),
        parse_splits,
    )
    return reduce(DataFrame.union, grids, _create_empty_df(spark, _GRID_SCHEMA))


def parse_csv_content(files: DataFrame) -> DataFrame:
    """Parse the CSV text in each row's ``content`` column into a grid."""
    lines = files.select(
        "account", "path", posexplode(split_lines("content")).alias("row_pos", "line")
    )
    return lines.select(
        "account",
        "path",
        col("row_pos").cast("long"),
        split_cells("line").alias("cells"),
    )


def decode_workbooks(
    root: str, files: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Read a listing's ``.xls`` exports into a materialized grid using ``parse_workbook_grid``."""
    spark = files.sparkSession
    workbooks = files.filter(col("path").endswith(".xls"))
    scratch, reader = scratch or Scratch(spark), spark.read.format("binaryFile")
    grids = _scan_files(
        root,
        workbooks,
        reader,
        lambda scan: scratch.keep(parse_workbook_grid(scan, scratch)),
    )
    empty_file_errors = workbooks.filter("size = 0").select(
        "account", "path", lit("the file is empty").alias("error")
    )
    decoded = reduce(
        DataFrame.union, grids, _create_empty_df(spark, f"{_GRID_SCHEMA}, error string")
    )
    return decoded.unionByName(empty_file_errors, allowMissingColumns=True)


def read_exports(root: str, files: DataFrame, scratch: Scratch) -> DataFrame:
    """Read a listing's CSV and XLS exports into a materialized grid, with an ``error`` for each corrupt workbook."""
    csv_grid = read_csv_grid(root, files, scratch)
    workbook_grid = decode_workbooks(root, files, scratch)
    return workbook_grid.unionByName(csv_grid, allowMissingColumns=True)


def _scan_files(
    root: str,
    files: DataFrame,
    reader: DataFrameReader,
    materialize: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Scan a listing's non-empty files in batches and return the result of ``materialize`` for each scan.

    Each row is enriched with its file's ``account``, ``path`` and ``size``, and the ``start`` offset of its split.
    """
    spark, results = files.sparkSession, []
    file_iter = files.filter("size > 0").select("account", "path").toLocalIterator()
    while file_batch := list(islice(file_iter, FILES_PER_SCAN)):
        with tune_for_many_partitions(spark):
            scan = reader.load(
                [escape_glob(f"{root}/{file.path}") for file in file_batch]
            )
        encoded_path = replace(
            substring_index("_metadata.file_path", "/", -2), lit("+"), lit("%2B")
        )
        metadata_columns = {
            "path": url_decode(encoded_path),
            "size": "_metadata.file_size",
            "start": "_metadata.file_block_start",
        }
        account_lookup = spark.createDataFrame(
            pa.Table.from_pylist([file.asDict() for file in file_batch])
        )
        scan_with_metadata = conform_columns(
            scan, scan.drop("path").columns, metadata_columns
        )
        with session_defaults(spark, _FILE_PACKING_SETTINGS):
            results.append(
                materialize(
                    scan_with_metadata.join(broadcast(account_lookup), "path", "left")
                )
            )
    return results


def _number_lines(lines: DataFrame) -> DataFrame:
    """Number LF-delimited lines per file and parse them into a grid. ``id`` must be consecutive within each split.

    The per-file window processes only one summary row per split. A trailing CR is part of the line terminator only if
    an LF follows it. The file size shows whether the last line ends in LF: if so, the lines and their terminators add
    up to the file size, excluding any byte-order mark.
    """
    split_stats = lines.groupBy("path", "start", "size").agg(
        F.min("id").alias("first_id"),
        count("*").alias("n_lines"),
        F.sum(octet_length("value") + 1).alias("n_bytes"),
    )
    file_window = Window.partitionBy("path")
    n_lines = F.sum("n_lines")
    ends_with_newline = (col("size") - F.sum("n_bytes").over(file_window)).isin(
        0, len(_BYTE_ORDER_MARK)
    )
    offsets = split_stats.select(
        "path",
        "start",
        (
            n_lines.over(file_window.orderBy("start"))
            - col("n_lines")
            - col("first_id")
        ).alias("shift"),
        (n_lines.over(file_window) - (~ends_with_newline).cast("int")).alias(
            "n_closed"
        ),
    )
    numbered_lines = skew_join(lines, offsets, ["path", "start"]).withColumn(
        "row_pos", col("id") + col("shift")
    )
    line = when(
        expr("row_pos < n_closed"), regexp_replace("value", r"\r\z", "")
    ).otherwise(col("value"))
    return numbered_lines.select(
        "account", "path", "row_pos", split_cells(line).alias("cells")
    )


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)

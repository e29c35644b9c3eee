"""Read and write tables as spreadsheet-compatible CSV."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    size,
)

from foliopost.folders import escape_glob, has_subfolders, mounted_path
from foliopost.functions.delimited import join_cells, split_cells, split_records
from foliopost.session import tune_for_many_partitions
from foliopost.sinks.partitioned import (
    BY_ACCOUNT,
    date_partition_path,
    restore_empty_account,
)
from foliopost.sinks.scratch import Scratch
from foliopost.sinks.small_files import (
    TextFiles,
    has_many_partitions,
    read_partition_dirs,
    write_partition_dirs,
)

# Maximum lines per file, excluding the header, so that any spreadsheet program can open it.
PART_LINES = 65_000

_FILE_KEYS = ("account", "product", "part")

# Escape quotes by doubling them and preserve whitespace, as spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_text(df: DataFrame, path: str, run_date: date) -> DataFrame:
    """Overwrite a date partition with CSV partitioned by account, and read it back. Empty strings are read as null."""
    partition_dir = date_partition_path(path, run_date)
    writer = df.hint("rebalance", *BY_ACCOUNT).write.options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy(*BY_ACCOUNT).csv(partition_dir, mode="overwrite")
    written_df = df.sparkSession.read.options(**_CSV_OPTIONS).csv(
        escape_glob(partition_dir), df.schema
    )
    return restore_empty_account(written_df.select(*df.columns))


def write_sheets(lines: DataFrame, path: str, run_date: date) -> None:
    """Overwrite a date partition with sheets built from ``account``, ``product``, ``line_no`` and ``cells``.

    Each sheet is a file under ``account=<account>/product=<product>/part=0`` containing only its cells, in line order.
    Long sheets are split into additional parts, which are written in parallel and each repeat the header (line 0).
    """
    spark = lines.sparkSession
    partition_dir = date_partition_path(path, run_date)
    part = floor(greatest(col("line_no") - 1, lit(0)) / PART_LINES)
    with Scratch(spark) as scratch, tune_for_many_partitions(spark):
        lines = scratch.keep(
            lines.withColumns({"part": part, "value": join_cells("cells")}).drop(
                "cells"
            )
        )
        headers = (
            lines.filter("line_no = 0")
            .drop("part")
            .join(lines.select(*_FILE_KEYS).distinct(), ["account", "product"])
        )
        output_df = (
            lines.filter("line_no > 0").unionByName(headers).repartition(*_FILE_KEYS)
        )
        output_df = output_df.sortWithinPartitions(*_FILE_KEYS, "line_no").drop(
            "line_no"
        )
        if mounted_path(spark, partition_dir):
            write_partition_dirs(
                output_df, partition_dir, _FILE_KEYS, TextFiles, "overwrite"
            )
        else:
            output_df.write.partitionBy(*_FILE_KEYS).options(
                partitionOverwriteMode="static"
            ).mode("overwrite").text(partition_dir)


def read_sheets(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read a date partition written by ``write_sheets``."""
    partition_dir = date_partition_path(path, run_date)
    files = spark.createDataFrame(
        [], "value string, account string, product string, part long"
    )
    if has_many_partitions(spark, partition_dir, "account"):
        files = restore_empty_account(
            read_partition_dirs(
                spark, partition_dir, _FILE_KEYS, TextFiles, files.schema
            )
        )
    elif has_subfolders(spark, partition_dir):
        with tune_for_many_partitions(spark):
            files = restore_empty_account(
                spark.read.schema(files.schema).text(
                    escape_glob(partition_dir), wholetext=True
                )
            )
    n_columns = size(split_cells(get("value", 0)))
    records = files.withColumn("value", split_records("value")).withColumn(
        "width", n_columns
    )
    lines = records.select("*", posexplode("value").alias("place", "line")).filter(
        "place > 0 OR part = 0"
    )
    cells = F.slice(
        concat(split_cells("line"), array_repeat(lit(None), "width")), 1, "width"
    )
    line_no = col("part") * PART_LINES + col("place")
    return lines.select(
        "account", "product", line_no.alias("line_no"), cells.alias("cells")
    )

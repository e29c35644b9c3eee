"""Parquet tables partitioned by date and account."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit
from pyspark.sql.types import DateType, StructField, StructType

from foliopost.folders import (
    SUCCESS_MARKER_OPTIONS,
    escape_glob,
    exists,
    is_write_complete,
    mounted_path,
)
from foliopost.session import tune_for_many_partitions
from foliopost.sinks.scratch import Scratch
from foliopost.sinks.small_files import (
    ParquetFiles,
    append_partition_files,
    has_many_partitions,
    list_partition_dirs,
    read_partition_dirs,
    write_partition_dirs,
)

BY_ACCOUNT = ("account",)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = BY_ACCOUNT
) -> None:
    """Write a new table. This fails if the path exists."""
    _write(rows, path, partition_by, "errorifexists")


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str] = BY_ACCOUNT
) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
    spark = rows.sparkSession

    def overwrite(rows: DataFrame) -> None:
        _write_with_spark(
            rows, path, partition_by, "overwrite", partitionOverwriteMode="dynamic"
        )

    if (
        tuple(partition_by) != BY_ACCOUNT
        or not mounted_path(spark, path)
        or not exists(spark, path)
    ):
        overwrite(rows)
        return
    # Dynamic overwrite swaps directories serially on the driver, so use it only for accounts that already have one.
    existing_partitions = restore_empty_account(
        list_partition_dirs(spark, path, "account")
    ).withColumnRenamed("path", "_folder")
    with Scratch(spark) as scratch, tune_for_many_partitions(spark):
        joined_df = scratch.keep(rows.join(existing_partitions, "account", "left"))
        if not (updates_df := joined_df.filter(isnotnull("_folder"))).isEmpty():
            overwrite(updates_df.drop("_folder"))
        append_partition_files(
            _rebalance_and_sort_by_account(
                joined_df.filter(isnull("_folder")).drop("_folder")
            ),
            path,
            BY_ACCOUNT,
            ParquetFiles,
        )


def overwrite_period_partitions(rows: DataFrame, path: str, period_col: str) -> None:
    """Overwrite every period present in ``rows``, partitioned by period and account. Other periods are unchanged."""
    spark = rows.sparkSession
    keys = [period_col, "account"]
    if exists(spark, path):
        # Dynamic overwrite would leave stale partitions for accounts with no rows left, so clear those periods first.
        new_keys, stored_keys = (
            df.select(*keys).distinct()
            for df in (rows, read_back(spark, path, rows.schema))
        )
        stale_periods = (
            stored_keys.join(new_keys, period_col, "left_semi")
            .join(new_keys, keys, "left_anti")
            .select(period_col)
            .distinct()
        )
        for (period,) in stale_periods.collect():
            empty_df = rows.drop(period_col).limit(0)
            _write(empty_df, f"{path}/{period_col}={period}", BY_ACCOUNT, "overwrite")
    replace_partitions(rows, path, keys)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, so that account ``007`` is not inferred as the number 7."""
    if has_many_partitions(spark, path, "account"):
        return restore_empty_account(
            read_partition_dirs(spark, path, BY_ACCOUNT, ParquetFiles, schema)
        )
    with tune_for_many_partitions(spark):
        return restore_empty_account(
            spark.read.schema(schema).parquet(escape_glob(path)).select(*schema.names)
        )


def read_committed_table(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read another job's table. The write must be committed, since partial output would look like a smaller table."""
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"{path} is missing or was not written to its end")
    return read_back(spark, path, StructType.fromDDL(schema_ddl))


def restore_empty_account(rows: DataFrame) -> DataFrame:
    """Convert null accounts back to empty strings. Partition paths conflate the two, and accounts are never null."""
    return rows.withColumn("account", coalesce("account", lit("")))


def date_partition_path(path: str, day: date) -> str:
    """Return the path of a table's partition for one run date."""
    return f"{path}/as_of_date={day.isoformat()}"


def write_dated(
    rows: DataFrame, path: str, day: date, partition_by: Sequence[str] = BY_ACCOUNT
) -> None:
    """Overwrite one date partition, by default split by account. Accounts without rows are dropped; other dates remain."""
    _write(rows, date_partition_path(path, day), partition_by, "overwrite")


def write_dated_tables(tables: Mapping[str, DataFrame], out: str, day: date) -> None:
    """Concurrently overwrite one date partition of several tables in ``out``."""
    spark = next(iter(tables.values())).sparkSession
    run_writes_concurrently(
        spark,
        *(
            partial(write_dated, rows, f"{out}/{name}", day)
            for name, rows in tables.items()
        ),
    )


def read_date_partitions(
    spark: SparkSession, path: str, schema: StructType, day: date | None = None
) -> DataFrame:
    """Read one or all date partitions of a table, with ``as_of_date`` appended to the columns of ``schema``."""
    if day is None:
        return read_back(
            spark,
            path,
            StructType([*schema.fields, StructField("as_of_date", DateType())]),
        )
    return read_back(spark, date_partition_path(path, day), schema).withColumn(
        "as_of_date", lit(day)
    )


def overwrite_date_partition(rows: DataFrame, path: str, day: date) -> DataFrame:
    """Overwrite one date partition and return it as read back from storage."""
    write_dated(rows, path, day)
    return read_date_partitions(rows.sparkSession, path, rows.schema, day)


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, so that one write's straggler tasks don't leave the cluster idle.

    Waits for all writes to finish, then raises the first error in submission order, if any.
    """
    with tune_for_many_partitions(spark), ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for write in futures:
        write.result()


def _write(rows: DataFrame, path: str, partition_by: Sequence[str], mode: str) -> None:
    if tuple(partition_by) == BY_ACCOUNT and mounted_path(rows.sparkSession, path):
        with tune_for_many_partitions(rows.sparkSession):
            write_partition_dirs(
                _rebalance_and_sort_by_account(rows),
                path,
                BY_ACCOUNT,
                ParquetFiles,
                mode,
            )
    else:
        _write_with_spark(
            rows, path, partition_by, mode, partitionOverwriteMode="static"
        )


def _rebalance_and_sort_by_account(rows: DataFrame) -> DataFrame:
    return _rebalance(rows, BY_ACCOUNT).sortWithinPartitions(*BY_ACCOUNT)


def _rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Rebalancing writes a small account to one file and splits a large one across tasks according to its size.
    return rows.hint("rebalance", *partition_by)


def _write_with_spark(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: str
) -> None:
    writer = _rebalance(rows, partition_by).write.options(
        **options, **SUCCESS_MARKER_OPTIONS
    )
    with tune_for_many_partitions(rows.sparkSession):
        writer.parquet(path, mode, partitionBy=list(partition_by))

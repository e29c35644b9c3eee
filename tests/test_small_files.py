"""Tests for tables with many account partitions. Accounts are synthetic and some files are deliberately corrupt."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit, raise_error, timestamp_seconds

from foliopost.sinks.partitioned import (
    read_back,
    read_committed_table,
    replace_partitions,
    write_dated,
    write_table,
)
from foliopost.sinks.small_files import FEW_FOLDERS
from foliopost.sinks.spreadsheet import read_sheets, write_sheets
from tests.support import assert_same_rows, get_parquet_writers

DAY = date(2024, 1, 22)
EDGE_CASE_ACCOUNTS = [
    "",
    " ",
    "007",
    "7",
    "a/8 +",
    "50%41",
    "x=y:z",
    "[*?]{^}\\",
    "\"#'\t\n",
    "..",
    "_hidden",
]
ACCOUNTS = [*EDGE_CASE_ACCOUNTS, *(f"{number:04}" for number in range(FEW_FOLDERS))]


def account_rows(spark):
    return (
        spark.createDataFrame(zip(ACCOUNTS), "account string")
        .crossJoin(spark.range(3))
        .selectExpr(
            "id",
            "account",
            "nullif(concat(account, 'é', id), '7é1') AS note",
            "CAST(id / 4 AS decimal(18,2)) AS amount",
            "date_add(DATE '0001-01-01', CAST(id * 369000 AS int)) AS day",
            "make_timestamp_ntz(CAST(1 + id * 4999 AS int), 3, 10, 2, 30, 0) AS time",
            "array(account, NULL) AS cells",
        )
    )


def list_partition_dirs(table_dir: Path):
    return sorted(entry.name for entry in os.scandir(table_dir) if entry.is_dir())


def test_pyarrow_writer_produces_same_partitions_and_rows_as_spark(spark, tmp_path):
    df = account_rows(spark)
    write_table(df, str(tmp_path / "own [1]"))
    df.repartition("account").write.parquet(
        str(tmp_path / "plain"), partitionBy="account"
    )
    assert list_partition_dirs(tmp_path / "own [1]") == list_partition_dirs(
        tmp_path / "plain"
    )
    assert len(list((tmp_path / "own [1]").glob("*/*"))) == len(ACCOUNTS)
    assert get_parquet_writers(tmp_path / "own [1]") == {"parquet-cpp-arrow"}
    spark_read_df = (
        spark.read.schema(df.schema)
        .parquet(str(tmp_path / "own*"))
        .fillna("", "account")
    )
    assert_same_rows(spark_read_df.select(*df.columns), df)
    assert_same_rows(read_back(spark, str(tmp_path / "own [1]"), df.schema), df)


def test_large_account_partition_is_split_into_multiple_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    write_table(
        session.range(200_000, numPartitions=8).withColumn("account", lit("007")),
        str(tmp_path / "table"),
    )
    files = list(tmp_path.glob("table/account=007/*"))
    assert len(files) > 1
    assert sorted(
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ) == list(range(200_000))


def test_failed_write_is_not_read_as_committed(spark, tmp_path):
    df = account_rows(spark)
    write_dated(df, str(tmp_path), DAY)
    with pytest.raises(PySparkException, match="stopped"):
        write_dated(
            df.withColumn("note", raise_error("stopped").cast("string")),
            str(tmp_path),
            DAY,
        )
    with pytest.raises(FileNotFoundError):
        read_committed_table(
            spark, str(tmp_path / "as_of_date=2024-01-22"), "account string, id long"
        )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_sheet_files_are_partitioned_by_account(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr("foliopost.sinks.spreadsheet.PART_LINES", 1)
    if not is_mounted:
        for module in ("spreadsheet", "small_files"):
            monkeypatch.setattr(
                f"foliopost.sinks.{module}.mounted_path", lambda *_: None
            )
    cells = array(lit("007"), "note", lit('a,"b"\r\n')).alias("cells")
    lines = account_rows(spark).select(
        "account", lit("sip").alias("product"), col("id").alias("line_no"), cells
    )
    write_sheets(lines, str(tmp_path), DAY)
    assert len(list(tmp_path.glob("*/account=*/product=sip/part=*/part-*"))) == 2 * len(
        ACCOUNTS
    )
    sheets = read_sheets(spark, str(tmp_path), DAY)
    assert len(sheets.inputFiles()) == (0 if is_mounted else 2 * len(ACCOUNTS))
    assert_same_rows(sheets, lines)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_tasks_list_and_read_many_partitions_regardless_of_writer(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr("foliopost.sinks.partitioned.mounted_path", lambda *_: None)
    df = account_rows(spark).withColumn("instant", timestamp_seconds("id"))
    path = str(tmp_path / "table")
    write_table(df, path)
    (tmp_path / "table/account=007/.half-written").write_bytes(b"PAR1")
    extra_column_df = df.withColumn("part", lit(None).cast("long"))
    result_df = read_back(spark, path, extra_column_df.schema)
    assert result_df.inputFiles() == []
    assert_same_rows(result_df, extra_column_df)
    assert_same_rows(
        read_back(spark, path, df.select("account").schema), df.select("account")
    )
    assert (
        "Broadcast"
        not in result_df.join(result_df, "id")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )


def test_replace_partitions_overwrites_existing_accounts_and_adds_new_ones(
    spark, tmp_path
):
    df = account_rows(spark)
    path = str(tmp_path / "table")
    account = col("account")
    write_table(df.filter(account.isin(EDGE_CASE_ACCOUNTS)), path)
    replace_partitions(df.filter((account != "7") & (col("id") == 0)), path)
    assert_same_rows(
        read_back(spark, path, df.schema),
        df.filter((account == "7") | (col("id") == 0)),
    )

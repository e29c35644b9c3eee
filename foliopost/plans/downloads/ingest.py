"""Ingest every account's current report into one typed table.

Each job writes ``out/<report>``, partitioned by account. If an account's latest export fails validation, it yields no
rows and is logged in ``out/unsound_<report>``. Rows that fail parsing go to ``out/quarantined_<report>`` with their raw
values. Existing output is never overwritten, so each load needs a separate ``out`` directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from foliopost.book import parse_sips, parse_transactions
from foliopost.layouts import CLIENTS, SIPS, TRANSACTIONS, Layout
from foliopost.operators.grid import extract_data_rows
from foliopost.operators.hot_keys import renumber_rows
from foliopost.operators.rejects import sip_reject_reason, transaction_reject_reason
from foliopost.sinks.partitioned import read_back, run_writes_concurrently, write_table
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sources.reports import read_archive

CLIENT_TABLE_SCHEMA = "account string, client_pos long, row_no long, ucc string, investor string, email string, mobile string"
SIP_TABLE_SCHEMA = (
    "account string, row_pos long, row_no long, reg_no string, ucc string, scheme string, installment_amt string, "
    "submitted_at timestamp_ntz, start_date string, status string"
)
TRANSACTION_TABLE_SCHEMA = (
    "account string, row_pos long, row_no long, order_no string, ucc string, investor string, scheme string, "
    "amount decimal(18,2), txn_date date, txn_type string"
)


def ingest_client_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the current client reports, including blank and duplicate rows, and return the written table."""

    def add_client_pos(df: DataFrame) -> DataFrame:
        return df.withColumn("client_pos", col("row_pos"))

    return _ingest(spark, data_dir, out, CLIENTS, CLIENT_TABLE_SCHEMA, add_client_pos)


def ingest_sip_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the current SIP reports, quarantine rows with unparseable submission dates, and return the written table."""

    def parse_and_validate(df: DataFrame) -> DataFrame:
        return parse_sips(df).withColumn("reason", sip_reject_reason())

    return _ingest(spark, data_dir, out, SIPS, SIP_TABLE_SCHEMA, parse_and_validate)


def ingest_transaction_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the current transaction reports, quarantine rows with unparseable dates or amounts, and return the table."""

    def parse_and_validate(df: DataFrame) -> DataFrame:
        return parse_transactions(df).withColumn("reason", transaction_reject_reason())

    return _ingest(
        spark, data_dir, out, TRANSACTIONS, TRANSACTION_TABLE_SCHEMA, parse_and_validate
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    layout: Layout,
    schema_ddl: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    out = out or new_scratch_path(spark, "ingest")
    archive = read_archive(spark, data_dir)
    schema = StructType.fromDDL(schema_ddl)
    table_name = layout.report
    with Scratch(spark) as scratch:
        sheets, grid = archive.open_current(scratch, [layout])
        sheets = scratch.keep(sheets.filter(col("path").isNotNull()))
        rows = transform(
            extract_data_rows(sheets, grid, [layout]).select(
                "account", "path", "row_pos", *layout.headers
            )
        )
        rows = scratch.keep(rows)
        rejects = {
            "unsound": sheets.filter(~col("is_sound")).select(
                "path", "account", "missing_headers"
            )
        }
        if "reason" in rows.columns:
            rejects["quarantined"] = rows.filter(col("reason").isNotNull())
            rows = rows.filter(col("reason").isNull())
        table = renumber_rows(rows, ["account"], ["row_pos"]).to(schema)
        run_writes_concurrently(
            spark,
            partial(write_table, table, f"{out}/{table_name}"),
            *(
                partial(write_table, df, f"{out}/{category}_{table_name}", ())
                for category, df in rejects.items()
            ),
        )
    return read_back(spark, f"{out}/{table_name}", schema)

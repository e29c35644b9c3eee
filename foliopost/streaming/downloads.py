"""Streaming jobs that ingest report files and track the latest exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, to_date, when

from foliopost.functions.text import null_if_blank
from foliopost.layouts import LAYOUTS, REPORTS, Layout
from foliopost.operators.grid import column_names, extract_data_rows, describe_sheets
from foliopost.sinks.batches import BatchTable, KeyedTable
from foliopost.sinks.partitioned import run_writes_concurrently
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sources.catalog import DELIMITED_FORMATS, export_sort_key, file_catalog
from foliopost.sources.landing import parse_csv_content
from foliopost.sources.tables import stream_table
from foliopost.streaming.runner import process_available_batches

_FILES_SCHEMA = "path string, account string, report string, status string"
_QUARANTINE_SCHEMA = "path string, account string, report string, missing_headers array<string>, content string"


def stream_report_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append each valid CSV export's data rows to its report table, and return every export with its loaded row count.

    Tables are stored in ``out/report_ingest``. Invalid exports go to its ``quarantine`` table with their raw content.
    """
    out = f"{out or new_scratch_path(spark, 'stream')}/report_ingest"
    files_table = BatchTable(spark, f"{out}/files", _FILES_SCHEMA)
    quarantine_table = BatchTable(spark, f"{out}/quarantine", _QUARANTINE_SCHEMA)
    report_tables = {
        layout.report: _report_table(spark, out, layout) for layout in LAYOUTS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            grid = scratch.keep(parse_csv_content(batch_df))
            sheets = scratch.keep(
                describe_sheets(file_catalog(batch_df, DELIMITED_FORMATS), grid)
            )
            data_rows = extract_data_rows(sheets, grid).select(
                "report", "path", "account", "row_pos", *column_names()
            )
            invalid_exports = sheets.filter(~col("is_sound")).join(
                batch_df.select("path", "content"), "path"
            )
            status = when(col("is_sound"), "loaded").otherwise("quarantined")
            run_writes_concurrently(
                spark,
                *(
                    partial(
                        table.write, data_rows.filter(col("report") == name), batch_id
                    )
                    for name, table in report_tables.items()
                ),
                partial(quarantine_table.write, invalid_exports, batch_id),
                partial(
                    files_table.write, sheets.withColumn("status", status), batch_id
                ),
            )

    process_available_batches(
        stream_table(spark, data_dir, "report_files").filter(
            col("path").endswith(".csv")
        ),
        out,
        process_batch,
    )
    loaded_rows = reduce(
        DataFrame.union,
        (table.read().select("path", "ucc") for table in report_tables.values()),
    )
    counts = loaded_rows.groupBy("path").agg(
        count("*").alias("n_rows"),
        count_distinct(null_if_blank("ucc")).alias("n_codes"),
    )
    return files_table.read().join(counts, "path", "left").fillna(0)


def stream_latest_exports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track each account's latest export per report, and whether all three exist and are from the same day."""
    out = f"{out or new_scratch_path(spark, 'stream')}/latest_exports"
    latest_by_report = {
        report: F.max(when(col("report") == report, export_sort_key()))
        for report in REPORTS
    }
    latest_date = to_date(F.max("mtime"))
    is_current = (
        to_date(export["mtime"]).eqNullSafe(latest_date)
        for export in latest_by_report.values()
    )
    latest_exports = (
        file_catalog(stream_table(spark, data_dir, "report_files"))
        .groupBy("account")
        .agg(
            *(
                export["path"].alias(f"{report}_path")
                for report, export in latest_by_report.items()
            ),
            F.max("mtime").alias("last_mtime"),
            least(*is_current).alias("is_ready"),
        )
    )
    exports_table = KeyedTable(
        spark, f"{out}/choices", latest_exports.schema, ["account"]
    )
    process_available_batches(latest_exports, out, exports_table.write, mode="update")
    return exports_table.read()


def _report_table(spark: SparkSession, out: str, layout: Layout) -> BatchTable:
    columns_ddl = ", ".join(f"{column} string" for column in layout.headers)
    return BatchTable(
        spark,
        f"{out}/{layout.report}",
        f"path string, account string, row_pos long, {columns_ddl}",
    )

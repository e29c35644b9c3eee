"""Identify report exports among downloaded files and select which ones to read.

A *listing* has one row per file, with ``account``, ``path`` and ``mtime``. This module never opens the files.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    replace,
    row_number,
    struct,
    substring_index,
    when,
)

from foliopost.functions.dates import time_bucket
from foliopost.layouts import REPORTS
from foliopost.operators.hot_keys import with_adjacent_row

WORKBOOK_FORMATS = ("xls",)
DELIMITED_FORMATS = ("csv",)
ALL_FORMATS = WORKBOOK_FORMATS + DELIMITED_FORMATS

# Path substrings that identify the report type, in order of precedence. The SIP report has no distinctive file name.
REPORT_MARKERS = (("ActiveTrading", "clients"), ("Lumpsum_Report", "transactions"))


def classify_reports(
    files: DataFrame,
    markers: Sequence[tuple[str, str]] = REPORT_MARKERS,
    default: str = "sips",
) -> DataFrame:
    """Add ``report``, based on the first matching marker, and ``clean_path``, normalized to forward slashes."""
    path = col("path")
    report = coalesce(
        *(when(path.contains(marker), name) for marker, name in markers), lit(default)
    )
    return files.withColumns(
        {"clean_path": replace(path, lit("\\"), lit("/")), "report": report}
    )


def file_catalog(files: DataFrame, formats: Sequence[str] = ALL_FORMATS) -> DataFrame:
    """Return the exports in a listing with their file name, format and report type."""
    return classify_reports(files.filter(_export_format(formats).isNotNull())).select(
        "path",
        "account",
        "mtime",
        "clean_path",
        substring_index("clean_path", "/", -1).alias("file_name"),
        _export_format(formats).alias("format"),
        "report",
    )


def export_sort_key() -> Column:
    """Return a key that sorts exports from oldest to newest, breaking ties by path."""
    return struct("mtime", "path")


def get_latest_files(exports: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest ``count`` files per account, ranked from 1 in ``recency``.

    Spark applies the limit before the shuffle.
    """
    recency_window = Window.partitionBy("account").orderBy(desc("mtime"), "path")
    ranked = exports.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= count
    )
    return ranked.withColumn("recency", col("recency").cast("long"))


def get_latest_export_per_report(
    files: DataFrame,
    formats: Sequence[str] = ALL_FORMATS,
    keys: Sequence[str] = ("account",),
) -> DataFrame:
    """Return the latest export of each report for every account in a listing.

    Each account gets one row per report, with ``n_exports``. ``path`` and ``mtime`` are null if there is no export.
    """

    def aggregate_report(report: str) -> Column:
        is_match = _export_format(formats).isNotNull() & (col("report") == report)
        latest = F.max(when(is_match, export_sort_key()))
        return struct(
            lit(report).alias("report"),
            latest["path"].alias("path"),
            latest["mtime"].alias("mtime"),
            count_if(is_match).alias("n_exports"),
        )

    latest_exports = (
        classify_reports(files)
        .groupBy(*keys)
        .agg(array(*map(aggregate_report, REPORTS)).alias("choices"))
    )
    return latest_exports.select(*keys, inline("choices"))


def with_adjacent_export(
    exports: DataFrame, columns: Sequence[str], direction: Literal["previous", "next"]
) -> DataFrame:
    """Add a ``direction`` struct with ``columns`` from the account's previous or next export of the same report."""
    return with_adjacent_row(
        exports,
        ["account", "report"],
        ["mtime", "path"],
        time_bucket("mtime", 60),
        columns,
        direction,
    )


def _export_format(formats: Sequence[str]) -> Column:
    return coalesce(
        *(
            when(col("path").endswith(f".{extension}"), extension)
            for extension in formats
        )
    )

"""The client master table and client change history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, max_by, struct

from foliopost.functions.dates import timestamp_ntz_literal
from foliopost.layouts import CLIENTS
from foliopost.operators.grid import extract_data_rows
from foliopost.operators.hot_keys import skew_join
from foliopost.operators.joins import CLIENT, drop_missing_client_codes
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.batches import KeyedTable
from foliopost.sinks.partitioned import read_back, write_table
from foliopost.sinks.scratch import Scratch, new_scratch_path
from foliopost.sources.catalog import export_sort_key, with_adjacent_export
from foliopost.sources.reports import read_archive


class ClientMaster:
    """A table with one record per client, taken from the latest export that contains the client.

    Each record tracks its source export, so upserts are idempotent and late-arriving exports never overwrite newer
    data. To recover from a failure, reapply the same exports.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        source_ddl = "mtime timestamp_ntz, path string"
        details_ddl = (
            "investor string, email string, first_seen timestamp_ntz, row_pos long"
        )
        self._records = KeyedTable(
            spark,
            f"{path}/records",
            f"account string, ucc string, {details_ddl}, {source_ddl}",
            CLIENT,
        )
        self._newest = KeyedTable(
            spark,
            f"{path}/newest_exports",
            f"account string, {source_ddl}",
            ["account"],
        )

    def apply(self, sheets: DataFrame, grid: DataFrame) -> None:
        """Upsert the client records from the exports described by ``sheets``."""
        rows = drop_missing_client_codes(
            extract_data_rows(sheets, grid, [CLIENTS])
        ).withColumn("first_seen", col("mtime"))
        self._records.merge(
            _get_latest_records(rows), self._records.next_batch(), _get_latest_records
        )
        self._newest.merge(
            sheets.filter("is_sound"), self._newest.next_batch(), _get_latest_exports
        )

    def read(self) -> DataFrame:
        """Return every client ever loaded; ``is_listed`` flags those still present in the account's latest export."""
        latest_exports = self._newest.read().select(
            "account", col("path").alias("newest_path")
        )
        return skew_join(self._records.read(), latest_exports, ["account"]).select(
            *CLIENT,
            "investor",
            "email",
            "first_seen",
            col("mtime").alias("last_seen"),
            (col("path") == col("newest_path")).alias("is_listed"),
        )


def client_master_upsert(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Load exports predating the run date into ``out/client_master``, upsert the rest, and return the table."""
    master = ClientMaster(
        spark, f"{out or new_scratch_path(spark, 'history')}/client_master"
    )
    archive = read_archive(spark, data_dir)
    is_historical = col("mtime") < timestamp_ntz_literal(run.day)
    with Scratch(spark) as scratch:
        sheets = scratch.keep(archive.all_sheets([CLIENTS]))
        master.apply(sheets.filter(is_historical), archive.grid)
        master.apply(sheets.filter(~is_historical), archive.grid)
    return master.read()


def client_detail_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each client's name and email to ``out/client_history`` and return the table.

    A version spans consecutive exports with the same values, and closes when they change or the client is absent. The
    history is fully rebuilt from all exports and never overwrites existing output.
    """
    path = f"{out or new_scratch_path(spark, 'history')}/client_history"
    archive = read_archive(spark, data_dir)
    with Scratch(spark) as scratch:
        sheets = scratch.keep(archive.all_sheets([CLIENTS]).filter("is_sound"))
        sheets = scratch.keep(with_adjacent_export(sheets, ["mtime", "path"], "next"))
        # Deduplicate to one row per client and export.
        snapshots = (
            drop_missing_client_codes(
                extract_data_rows(sheets, archive.grid, [CLIENTS])
            )
            .groupBy(*CLIENT, "mtime", "path", "next")
            .agg(max_by(struct("investor", "email"), "row_pos").alias("state"))
        )
        window = Window.partitionBy(*CLIENT).orderBy("mtime", "path")
        is_same_version = (lag("next.path").over(window) == col("path")) & (
            lag("state").over(window) == col("state")
        )
        versions = (
            snapshots.withColumn("is_new", ~coalesce(is_same_version, lit(False)))
            .withColumn("version", count_if("is_new").over(window))
            .groupBy(*CLIENT, "version", "state.investor", "state.email")
            .agg(
                F.min("mtime").alias("valid_from"),
                max_by("next.mtime", export_sort_key()).alias("valid_to"),
            )
        )
        write_table(versions, path, partition_by=())
    return read_back(spark, path, versions.schema)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("mtime", "path", "row_pos", "investor", "email"))
    merged = rows.groupBy(*CLIENT).agg(
        latest.alias("latest"), F.min("first_seen").alias("first_seen")
    )
    return merged.select(*CLIENT, "latest.*", "first_seen")


def _get_latest_exports(exports: DataFrame) -> DataFrame:
    return (
        exports.groupBy("account")
        .agg(F.max(export_sort_key()).alias("newest"))
        .select("account", "newest.*")
    )

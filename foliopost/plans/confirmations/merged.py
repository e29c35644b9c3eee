"""Export the week's SIPs and purchases joined with client details."""

from pyspark.sql import DataFrame, SparkSession

from foliopost.operators import joins
from foliopost.operators.selection import purchase_extract
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.partitioned import overwrite_date_partition
from foliopost.sinks.scratch import new_scratch_path
from foliopost.sinks.spreadsheet import export_text
from foliopost.sources.feed import read_clients, read_feed, read_transactions


def merged_sip_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Write the week's merged SIP table to ``out/merged_sips`` and return the stored rows."""
    out = out or new_scratch_path(spark, "merged")
    return overwrite_date_partition(
        joins.merged_sips(read_feed(spark, data_dir, run), run),
        f"{out}/merged_sips",
        run.day,
    )


def merged_lumpsum_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Write the week's merged purchases of any amount to ``out/merged_lumpsums`` and return the stored rows."""
    out = out or new_scratch_path(spark, "merged")
    return overwrite_date_partition(
        joins.merged_lumpsums(read_feed(spark, data_dir, run), run),
        f"{out}/merged_lumpsums",
        run.day,
    )


def merged_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, out: str | None = None
) -> DataFrame:
    """Export both merged tables as text to ``out/spreadsheets`` for each account's staff and return their union."""
    out = f"{out or new_scratch_path(spark, 'merged')}/spreadsheets"
    tables = read_feed(spark, data_dir, run)
    sips = export_text(joins.merged_sips(tables, run), f"{out}/merged_sips", run.day)
    lumpsums = export_text(
        joins.merged_lumpsums(tables, run), f"{out}/merged_lumpsums", run.day
    )
    return sips.unionByName(lumpsums, allowMissingColumns=True)


def drop_placeholder(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the week's merged purchases, dropping any empty placeholder row at the top of an account's table."""
    purchases = purchase_extract(read_transactions(spark, data_dir, run), run)
    merged = joins.join_lumpsum(read_clients(spark, data_dir), purchases)
    return joins.drop_placeholder(
        merged.select(*joins.CLIENT, "client_pos", "row_pos", "amount")
    )

"""Stages that group the week's items into messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct

from foliopost.operators import digests, joins, messages
from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.operators.messages import MESSAGE_KEYS
from foliopost.run import DEFAULT_RUN, Run
from foliopost.sinks.scratch import checkpoint
from foliopost.sources.feed import read_feed
from foliopost.sources.tables import read_templates


def investor_counts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the week's items per investor and product."""
    return digests.count_items_per_investor(
        _read_run_items(spark, data_dir, run), MESSAGE_KEYS
    )


def investor_cohorts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Assign each investor in the week's merged SIP table to the ``single`` or ``multiple`` cohort."""
    return digests.assign_investor_cohorts(
        digests.count_items_per_investor(
            joins.merged_sips(read_feed(spark, data_dir, run), run)
        )
    )


def cohort_rows(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, cohort: str = "multiple"
) -> DataFrame:
    """Return the week's merged SIP rows for investors in the given cohort."""
    merged = joins.merged_sips(read_feed(spark, data_dir, run), run)
    sips = checkpoint(merged.select(*INVESTOR_KEYS, "client_pos", "row_pos", "scheme"))
    investors = digests.assign_investor_cohorts(
        digests.count_items_per_investor(sips)
    ).filter(col("cohort") == cohort)
    return joins.filter_by_cohort(sips, investors, INVESTOR_KEYS)


def collect_items(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Collect each message's items into ordered arrays of client positions, row positions and schemes."""
    column_mapping = {
        "client_pos": "client_positions",
        "row_pos": "row_positions",
        "scheme": "schemes",
    }
    chunks = digests.collect_items(
        _read_run_items(spark, data_dir, run), MESSAGE_KEYS, ["scheme"]
    )
    combined = digests.concat_items(
        chunks,
        MESSAGE_KEYS,
        lambda item, _: item["scheme"],
        listed=list(column_mapping),
    )
    return combined.select(*MESSAGE_KEYS, *column_mapping).withColumnsRenamed(
        column_mapping
    )


def last_recipient(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the recipient address for each of the week's messages."""
    return (
        _read_run_items(spark, data_dir, run)
        .groupBy(*MESSAGE_KEYS)
        .agg(digests.last_recipient().alias("to_address"))
    )


def concat_items(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Concatenate each message's items as numbered lines of plain text."""

    def format_line(item: Column, item_no: Column) -> Column:
        return concat_ws(
            " | ", item_no.cast("string"), item["scheme"], item["amount_text"]
        )

    chunks = digests.collect_items(
        _read_run_items(spark, data_dir, run), MESSAGE_KEYS, ["scheme", "amount_text"]
    )
    return digests.concat_items(
        chunks, MESSAGE_KEYS, format_line, separator="\n"
    ).select(*MESSAGE_KEYS, "text", "n_items")


def render_template(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Render the HTML fragment for each message item."""
    numbered_items = digests.number_items(
        _read_run_items(spark, data_dir, run), MESSAGE_KEYS, messages.ITEM_FIELDS
    )
    html = messages.render_item(
        read_templates(spark, data_dir), struct(*messages.ITEM_FIELDS), col("item_no")
    )
    rendered = numbered_items.withColumn("kind", messages.message_kind()).withColumn(
        "item_html", html
    )
    return rendered.select(*INVESTOR_KEYS, "kind", "item_no", "item_html")


def union_messages(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compose SIP and lump-sum messages separately and union them. An investor with both products gets two."""
    items = _read_run_items(spark, data_dir, run)
    templates = read_templates(spark, data_dir)
    items_by_product = (
        items.filter(col("product") == product) for product in ("sip", "lumpsum")
    )
    all_messages = messages.union_messages(
        *(messages.compose_messages(df, templates) for df in items_by_product)
    )
    return all_messages.select(
        *INVESTOR_KEYS, "kind", "to_address", "subject", "body_html", "n_items"
    )


def _read_run_items(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return messages.get_run_items(read_feed(spark, data_dir, run), run)

"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliopost.templates import KINDS, Template, Templates

SCHEMAS = {
    "client_list": "client_pos long, account string, ucc string, investor string, email string, mobile string",
    "sip_register": (
        "row_pos long, account string, reg_no long, ucc string, scheme string, installment_amt string, "
        "submission_date string, start_date string, status string, received_at timestamp_ntz"
    ),
    "fund_transactions": (
        "row_pos long, account string, order_no long, ucc string, investor string, scheme string, "
        "investment_amt string, transaction_date string, txn_type string, received_at timestamp_ntz"
    ),
    "sent_ledger": "account string, product string, ref_no long, sent_at timestamp_ntz",
    "report_files": "path string, account string, mtime timestamp_ntz, content string",
    "report_rows": "path string, account string, row_pos long, cells array<string>",
    "workbook_files": "path string, account string, mtime timestamp_ntz, content binary",
    "mail_answers": "answer_id long, address string, valid_from timestamp_ntz, reply string, bounce string",
    "distributor_accounts": "account string, account_name string",
    "message_templates": (
        "kind string, sender_name string, sender_address string, subject string, "
        "greeting_html string, item_html string, closing_html string"
    ),
}

# Limit the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
BATCH_BYTES_PER_CORE = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    # The file stream source rejects a single-file path, but accepts a glob matching either a file or a directory.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )


def read_templates(spark: SparkSession, data_dir: str) -> Templates:
    """Read the message templates, keyed by kind. Each kind must have exactly one template."""
    rows = (
        read_table(spark, data_dir, "message_templates")
        .filter(col("kind").isin(*KINDS))
        .take(len(KINDS) + 1)
    )
    found_kinds = sorted(row.kind for row in rows)
    if found_kinds != sorted(KINDS):
        raise ValueError(
            f"expected one message template for each of {KINDS}, found {found_kinds}"
        )
    return {row.kind: Template(**row.asDict()) for row in rows}

"""Test quarantining in the ingestion jobs. All data is synthetic; some cells and headers are deliberately malformed."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from foliopost.layouts import PURCHASE, SIPS, TRANSACTIONS
from foliopost.plans.downloads.ingest import (
    ingest_sip_reports,
    ingest_transaction_reports,
)
from tests.rows import make_sheet, make_workbook_tables
from tests.support import read_stored_rows, collect_tuples, write_tables

OLD = datetime(2024, 1, 15)
NEW = datetime(2024, 1, 22)


def test_invalid_rows_are_quarantined_and_row_numbers_stay_contiguous(spark, tmp_path):
    cells = [
        ("5", "1-1-2024"),
        ("five", "1-1-2024"),
        ("five", "soon"),
        (None, "1-1-2024"),
    ]
    report = make_sheet(
        TRANSACTIONS, [("1001.0", "Pat", "Fund", amount, day) for amount, day in cells]
    )
    data_dir = write_tables(
        tmp_path / "in", **make_workbook_tables(("007", "Lumpsum_Report", NEW, report))
    )
    df = ingest_transaction_reports(spark, data_dir, out=str(tmp_path))
    assert sorted(
        collect_tuples(df, "account", "row_pos", "row_no", "ucc", "amount", "txn_type")
    ) == [
        ("007", 3, 0, "1001", 5, PURCHASE),
        ("007", 6, 1, "1001", 0, PURCHASE),
    ]
    quarantined = read_stored_rows(
        tmp_path / "quarantined_transactions", "row_pos", "investment_amt", "reason"
    )
    assert quarantined == [(4, "five", "bad_amount"), (5, "five", "bad_date")]


@pytest.mark.parametrize(
    ("n_rows", "batch_rows", "is_long"),
    [(3, 1000, False), (300, 1000, True), (300, 7, True)],
)
def test_only_large_files_use_dictionary_encoding_and_statistics(
    spark, tmp_path, n_rows, batch_rows, is_long
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    report = make_sheet(
        TRANSACTIONS,
        [("1001", "Pat", "Fund", str(i), "1-1-2024") for i in range(n_rows)],
    )
    data_dir = write_tables(
        tmp_path / "in", **make_workbook_tables(("007", "Lumpsum_Report", NEW, report))
    )
    df = ingest_transaction_reports(session, data_dir, out=str(tmp_path))
    assert sorted(collect_tuples(df, "row_no", "amount")) == [
        (i, i) for i in range(n_rows)
    ]
    (file,) = tmp_path.glob("transactions/account=007/*")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert {
        (column["has_dictionary_page"], column["is_stats_set"]) for column in columns
    } == {(is_long, is_long)}


def test_invalid_export_is_reported_without_fallback_to_older_export(spark, tmp_path):
    valid_sheet = make_sheet(SIPS, [("1", "Fund", "500", "1-1-2024", "1-2-2024")])
    bad_header_sheet = [
        [f"{cell} " if cell == "UCC" else cell for cell in row] for row in valid_sheet
    ]
    files = make_workbook_tables(
        ("007", "old", OLD, valid_sheet), ("007", "new", NEW, bad_header_sheet)
    )
    assert ingest_sip_reports(
        spark, write_tables(tmp_path / "in", **files), out=str(tmp_path)
    ).isEmpty()
    assert read_stored_rows(tmp_path / "unsound_sips", "path", "missing_headers") == [
        ("account=007/new.xls", ["UCC"])
    ]


def test_ingest_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "sips").mkdir()
    (tmp_path / "sips/notes.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest_sip_reports(spark, write_tables(tmp_path / "in"), out=str(tmp_path))
    assert (tmp_path / "sips/notes.txt").read_text() == "kept"

"""Parse the first sheet of each binary workbook into grid rows.

A workbook holds several small tables: cells, shared strings, styles and number formats. Python workers only decode the
records. Spark joins the cells to their strings and styles, formats numbers and dates, and assembles the sheet rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foliopost.functions.cells import (
    format_plain_decimal,
    format_serial_date,
    is_date_format,
)
from foliopost.operators.selection import add_columns_without_inlining
from foliopost.sinks.scratch import Scratch
from foliopost.sources.xls import Record, read_records

_RECORD_TYPE = pa.struct(
    zip(
        Record._fields,
        [pa.string(), *[pa.int64()] * 4, pa.float64(), pa.string()],
        strict=True,
    )
)
_RECORDS_SCHEMA = pa.schema(
    {"account": pa.string(), "path": pa.string(), "record": _RECORD_TYPE}
)

# Inclusive ID range of the built-in date and time number formats.
_DATE_FORMAT_IDS = 14, 22


def parse_workbook_grid(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse binary ``content`` into ``account``, ``path``, ``row_pos`` and ``cells`` for each non-empty sheet row.

    Cells are formatted as in a text export and end at the row's last value. Empty strings and error values become null,
    and formulas return their cached result. A corrupt file yields a single row with its ``error``.
    """
    decoded_df = files.select("account", "path", "content").mapInArrow(
        _decode_workbook_batches, from_arrow_schema(_RECORDS_SCHEMA)
    )
    records = scratch.keep(decoded_df.select("account", "path", "record.*"))
    corrupt_files = records.where("kind = 'damage'").select(
        "account", "path", col("text").alias("error")
    )
    return _assemble_sheet_rows(_extract_cell_values(records)).unionByName(
        corrupt_files, allowMissingColumns=True
    )


def _decode_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for account, path, content in (
        file for batch in batches for file in zip(*batch.columns)
    ):
        try:
            records = pa.array(read_records(content.as_py() or b""), _RECORD_TYPE)
        except ValueError as error:
            records = pa.array([Record("damage", text=str(error))], _RECORD_TYPE)
        yield pa.record_batch(
            [pa.repeat(account, len(records)), pa.repeat(path, len(records)), records],
            _RECORDS_SCHEMA,
        )


def _extract_cell_values(records: DataFrame) -> DataFrame:
    """Return the formatted ``value`` of each non-empty cell."""
    kind, number = col("kind"), col("number")
    shared_strings = records.where(kind == "text").selectExpr(
        "path", "'shared' AS kind", "key AS ref", "text AS shared"
    )
    lookup_df = shared_strings.unionByName(
        _extract_date_styles(records).withColumn("kind", lit("number")),
        allowMissingColumns=True,
    )
    value = (
        when(
            kind == "number",
            coalesce(format_serial_date(number, "epoch"), format_plain_decimal(number)),
        )
        .when(kind == "truth", upper((number != 0).cast("string")))
        .otherwise(nullif(coalesce("shared", "text"), lit("")))
    )
    cells = records.where(isnotnull("row")).join(
        lookup_df, ["path", "kind", "ref"], "left"
    )
    return add_columns_without_inlining(
        cells.select("account", "path", "row", "column", value.alias("value")), "value"
    ).dropna()


def _extract_date_styles(records: DataFrame) -> DataFrame:
    """Return the ``path``, ``ref`` and workbook ``epoch`` of each style that formats numbers as dates."""
    custom_formats = (
        records.where("kind = 'format'")
        .select("path", "key", is_date_format("text"))
        .toDF("path", "ref", "is_date")
    )
    styles = records.where("kind = 'style'").join(
        custom_formats, ["path", "ref"], "left"
    )
    date_styles = styles.where(
        col("is_date") | col("ref").between(*_DATE_FORMAT_IDS)
    ).selectExpr("path", "key AS ref")
    epochs_1904 = records.where("kind = 'epoch_1904'").selectExpr(
        "path", "DATE '1904-01-01' AS epoch"
    )
    epoch = expr("coalesce(epoch, DATE '1899-12-30')")
    return (
        date_styles.join(epochs_1904, "path", "left")
        .withColumn("epoch", epoch)
        .distinct()
    )


def _assemble_sheet_rows(cells: DataFrame) -> DataFrame:
    def get_cell_value(column_index: Column) -> Column:
        return get(
            "filled.value",
            (array_position("filled.column", column_index) - 1).cast("int"),
        )

    non_empty_cells = sort_array(collect_list(struct("column", "value"))).alias(
        "filled"
    )
    rows = cells.groupBy("account", "path", col("row").alias("row_pos")).agg(
        non_empty_cells
    )
    column_indices = sequence(lit(0), array_max("filled.column"))
    return rows.withColumn("cells", transform(column_indices, get_cell_value)).drop(
        "filled"
    )

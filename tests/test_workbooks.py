"""Tests for decoding binary workbooks. The files are synthetic, and some are deliberately corrupted."""

import random
from contextlib import suppress
from decimal import Decimal
from struct import pack

import pytest

from foliopost.functions.cells import format_plain_decimal
from foliopost.layouts import LAYOUTS
from foliopost.plans.downloads.files import stored_workbook_rows
from foliopost.sources.xls import read_records
from tests.support import collect_tuples
from tests.workbooks import (
    decode_workbooks,
    record,
    section,
    text_workbook,
    wide_text,
    build_workbook,
)

NUMBER_FORMAT_PATTERNS = {164: "dd/mm/yyyy", 165: '[Red]0 "days" \\h'}
FORMAT_RECORDS = [
    record(0x041E, pack("<H", format_id) + wide_text(pattern))
    for format_id, pattern in NUMBER_FORMAT_PATTERNS.items()
]
XF_RECORDS = [
    record(0x00E0, pack("<HH16x", 0, format_id)) for format_id in (0, 22, 164, 165)
]


def make_number_cell(row, column, xf_index, value):
    return record(0x0203, pack("<3Hd", row, column, xf_index, value))


def test_most_sample_workbooks_are_readable_and_have_required_headers(spark, samples):
    rows = collect_tuples(
        stored_workbook_rows(spark, str(samples / "sf0.001")),
        "path",
        "row_pos",
        "cells",
        "error",
    )
    readable_paths = {path for path, _, _, error in rows if not error}
    valid_header_paths = {
        path
        for path, row_pos, cells, _ in rows
        if any(
            row_pos == layout.header_pos and set(layout.required.values()) <= set(cells)
            for layout in LAYOUTS
        )
    }
    assert len(readable_paths) > 0.8 * len({path for path, *_ in rows}) and len(
        valid_header_paths
    ) > 0.8 * len(readable_paths)


def test_decodes_small_and_large_workbooks(spark):
    sheets = [
        [[f"row {i}", None, "₹ \U0001f331"] for i in range(n_rows)]
        for n_rows in (0, 3, 400)
    ]
    assert decode_workbooks(spark, *map(text_workbook, sheets)) == [
        dict(enumerate(rows)) for rows in sheets
    ]


def test_decodes_number_date_boolean_and_formula_cells(many_tasks):
    cells = [
        make_number_cell(0, 0, 0, 1001.0),
        make_number_cell(0, 1, 1, 45313.375),
        record(0x027E, pack("<3Hi", 0, 2, 2, 45313 << 2 | 2)),
        record(
            0x00BD,
            pack(
                "<HH" + "Hi" * 3 + "H",
                1,
                1,
                3,
                -5 << 2 | 2,
                0,
                1250050 << 2 | 3,
                0,
                0x3FF80000,
                3,
            ),
        ),
        section(0x0020, make_number_cell(9, 0, 0, 1.0)),
        record(0x0006, pack("<3Hd8x", 2, 0, 0, 2.5)),
        record(0x0006, pack("<3H6xH8x", 2, 1, 0, 0xFFFF))
        + record(0x0207, wide_text("Total")),
        *(
            record(
                0x0006,
                pack("<3HBxB3xH8x", 2, 1 + result_type, 0, result_type, 1, 0xFFFF),
            )
            for result_type in (1, 2, 3)
        ),
        record(0x0201, pack("<3H", 3, 0, 0)),
        record(0x0204, pack("<3H", 4, 0, 0) + wide_text("")),
        *(
            record(0x0205, pack("<3H2B", 5, column, 1, *value))
            for column, value in enumerate([(7, 1), (1, 0), (0, 0)])
        ),
        record(0x00D6, pack("<3H", 6, 0, 2) + wide_text(" 007 ") + bytes(6)),
        # A time in the session time zone's DST gap, one that rounds to the next day, and an out-of-range date serial.
        *(
            make_number_cell(7, column, 2, value)
            for column, value in enumerate([45361 + 2.5 / 24, 45313.9999999, 1e20])
        ),
    ]
    epoch_1904_workbook = build_workbook(
        [make_number_cell(0, 0, 0, 43851.5)], [record(0x0022, b"\1\0"), *XF_RECORDS[1:]]
    )
    assert decode_workbooks(
        many_tasks,
        build_workbook(cells, FORMAT_RECORDS + XF_RECORDS),
        epoch_1904_workbook,
    ) == [
        {
            0: ["1001", "22-01-2024 09:00:00", "22-01-2024"],
            1: [None, "-5", "12500.5", "1.5"],
            2: ["2.5", "Total", "TRUE"],
            5: [None, "TRUE", "FALSE"],
            6: [" 007 "],
            7: ["10-03-2024 02:30:00", "23-01-2024", "1" + "0" * 20],
        },
        {0: ["22-01-2024 12:00:00"]},
    ]


def test_formats_numbers_as_shortest_plain_decimal(spark):
    rng = random.Random(1)
    numbers = [
        0.0,
        0.1 + 0.2,
        2e23,
        1e23,
        1e15,
        2.0**63,
        1e-7,
        0.002,
        12345678.9,
        1.7976931348623157e308,
    ]
    numbers += [
        float(f"{rng.uniform(-9, 9):.{rng.randrange(18)}f}e{rng.randint(-25, 25)}")
        for _ in range(20_000)
    ]
    expected = [
        format(Decimal(repr(number)).normalize() + 0, "f") for number in numbers
    ]
    df = spark.createDataFrame(
        [*numbers, -0.0, float("nan"), float("-inf"), None], "double"
    )
    actual = [
        text for (text,) in collect_tuples(df.select(format_plain_decimal("value")))
    ]
    assert [
        pair
        for pair in zip(actual, [*expected, "0", None, None, None])
        if pair[0] != pair[1]
    ] == []


def test_shared_strings_span_continue_records_and_are_scoped_per_file(spark):
    rich_text = pack("<HBH", 4, 8, 2) + b"bold"
    sst_records = [
        record(0x00FC, pack("<II", 3, 3) + pack("<HB", 6, 0) + b"caf\xe9"),
        record(0x003C, b"\x01" + " ₹".encode("utf-16-le") + rich_text + bytes(4)),
        record(0x003C, bytes(4) + wide_text("last")),
    ]
    other_sst_records = [
        record(0x00FC, pack("<II", 3, 3) + b"".join(map(wide_text, ["", "other", ""])))
    ]
    cells = [record(0x00FD, pack("<3HI", 0, index, 0, index)) for index in range(3)]
    sheets = decode_workbooks(
        spark,
        build_workbook(cells, sst_records),
        build_workbook(cells, other_sst_records),
    )
    assert sheets == [{0: ["café ₹", "bold", "last"]}, {0: [None, "other"]}]


@pytest.mark.parametrize(
    "content",
    [
        build_workbook([], [record(0x002F, bytes(6))]),
        build_workbook([], version=0x0500),
    ],
    ids=["encrypted", "old"],
)
def test_rejects_unsupported_workbooks(content):
    with pytest.raises(ValueError, match="encrypted or older"):
        read_records(content)


def test_corrupt_workbooks_parse_or_raise_value_error_without_failing_job(spark):
    rng, readable_workbooks = random.Random(3), []
    numeric_workbook = build_workbook(
        [make_number_cell(row, 0, row % 4, 45313.5) for row in range(60)],
        FORMAT_RECORDS + XF_RECORDS,
    )
    for original in [text_workbook([["some", "₹ text"]] * 20)] * 3000 + [
        numeric_workbook
    ] * 1000:
        corrupted = bytearray(
            original[: rng.choice([len(original), rng.randrange(1, len(original))])]
        )
        for _ in range(rng.randrange(12)):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        with suppress(ValueError):
            read_records(bytes(corrupted))
            readable_workbooks.append(bytes(corrupted))
    assert any(decode_workbooks(spark, *readable_workbooks[::5]))

"""Test helpers that build small ``.xls`` files from BIFF records."""

from struct import pack

from pyspark.sql import SparkSession

from foliopost.sinks.scratch import Scratch
from foliopost.sources.workbooks import parse_workbook_grid
from tests.support import collect_tuples

END, FREE, TABLE = -2, -1, -3


def decode_workbooks(spark: SparkSession, *contents: bytes) -> list[dict[int, list]]:
    """Decode each workbook into a mapping of row position to cell values."""
    files = [("007", str(index), content) for index, content in enumerate(contents)]
    grid_df = parse_workbook_grid(
        spark.createDataFrame(files, "account string, path string, content binary"),
        Scratch(spark),
    )
    sheets = [{} for _ in contents]
    for path, row_pos, cells in collect_tuples(grid_df, "path", "row_pos", "cells"):
        sheets[int(path)][row_pos] = cells
    return sheets


def record(record_type: int, data: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(data)) + data


def section(substream_type: int, *records: bytes, version: int = 0x0600) -> bytes:
    return (
        record(0x0809, pack("<HH12x", version, substream_type))
        + b"".join(records)
        + record(0x000A)
    )


def wide_text(text: str) -> bytes:
    data = text.encode("utf-16-le")
    return pack("<HB", len(data) // 2, 1) + data


def build_workbook(
    cells: list[bytes], global_records: list[bytes] = (), version: int = 0x0600
) -> bytes:
    def build_globals_substream(sheet_offset: int) -> bytes:
        return section(
            0x0005,
            *global_records,
            record(0x0085, pack("<IH", sheet_offset, 0) + b"\x01\x00S"),
            version=version,
        )

    return build_compound_file(
        build_globals_substream(len(build_globals_substream(0)))
        + section(0x0010, *cells)
    )


def text_workbook(rows: list[list]) -> bytes:
    cells = [
        (row, column, text)
        for row, values in enumerate(rows)
        for column, text in enumerate(values)
        if text
    ]
    return build_workbook(
        [
            record(0x0204, pack("<3H", row, column, 0) + wide_text(text))
            for row, column, text in cells
        ]
    )


def build_compound_file(stream: bytes) -> bytes:
    """Build an OLE2 file: sector 0 is the FAT, 1 the directory and 2 the mini FAT; stream sectors follow in reverse order."""

    def pack_sector_ids(sector_ids: list[int], count: int = 128) -> bytes:
        return pack(f"<{count}i", *sector_ids, *[FREE] * (count - len(sector_ids)))

    def pack_directory_entry(
        name: str, entry_type: int, child_id: int, start_sector: int, size: int
    ) -> bytes:
        return pack(
            "<64sHBB3i36xiQ",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            entry_type,
            1,
            -1,
            -1,
            child_id,
            start_sector,
            size,
        )

    sectors = [
        stream[offset : offset + 512].ljust(512, b"\0")
        for offset in range(0, len(stream), 512)
    ]
    first_sector = 2 + len(sectors)
    use_mini_stream = len(stream) < 4096
    root_entry = pack_directory_entry(
        "Root Entry",
        5,
        1,
        *((first_sector, 512 * len(sectors)) if use_mini_stream else (END, 0)),
    )
    directory = root_entry + pack_directory_entry(
        "Workbook", 2, -1, 0 if use_mini_stream else first_sector, len(stream)
    )
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack(
        "<16x5H10x8i", 0x3E, 3, 0xFFFE, 9, 6, 1, 1, 0, 4096, 2, 1, END, 0
    )
    fat = pack_sector_ids([TABLE, END, END, END, *range(3, first_sector)])
    mini_fat = pack_sector_ids(
        [*range(1, -(-len(stream) // 64)), END] if use_mini_stream else []
    )
    return b"".join(
        [
            header,
            pack_sector_ids([0], 109),
            fat,
            directory.ljust(512, b"\0"),
            mini_fat,
            *reversed(sectors),
        ]
    )

"""Decode the records of an ``.xls`` workbook, following the public [MS-CFB] and [MS-XLS] specifications.

Spark has no reader for this format, whose records must be read sequentially. This module only decodes a single file's
records; ``workbooks`` interprets them. A sheet holds at most 65,536 rows, so the work per file is bounded.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from struct import error as StructError
from struct import pack, unpack, unpack_from
from typing import NamedTuple

_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_VERSION = 0x0600

# Record types.
_BOF = 0x0809
_EOF = 0x000A
_CONTINUE = 0x003C
_FILE_PASS = 0x002F
_BOUND_SHEET = 0x0085
_DATE_1904 = 0x0022
_FORMAT = 0x041E
_XF = 0x00E0
_SST = 0x00FC
_STRING = 0x0207
_TEXT_CELLS = _LABEL_SST, _LABEL, _RICH_LABEL = 0x00FD, 0x0204, 0x00D6
_VALUE_CELLS = _NUMBER, _RK, _MUL_RK, _BOOL_ERR, _FORMULA = (
    0x0203,
    0x027E,
    0x00BD,
    0x0205,
    0x0006,
)


class Record(NamedTuple):
    """A cell of the first sheet at ``row`` and ``column``, or a workbook lookup table entry identified by ``key``.

    A cell's ``kind`` is ``inline``, ``shared`` (``ref`` points to a ``text`` entry), ``truth`` (boolean) or ``number``
    (``ref`` points to a ``style``, which in turn points to a ``format``). ``epoch_1904`` marks the 1904 date system.
    """

    kind: str
    row: int | None = None
    column: int | None = None
    ref: int | None = None
    key: int | None = None
    number: float | None = None
    text: str | None = None


def read_records(content: bytes) -> list[Record]:
    """Read a workbook's records. Raise ``ValueError`` unless it is a valid, unencrypted Excel 97-2003 file."""
    try:
        return list(_parse_workbook_stream(_extract_workbook_stream(content)))
    except (StructError, LookupError, OverflowError) as error:
        raise ValueError("the workbook is damaged or cut off") from error


def _extract_workbook_stream(content: bytes) -> bytes:
    """Extract the ``Workbook`` stream from the compound file by following its sector chains."""
    if not content.startswith(_SIGNATURE):
        raise ValueError("not an .xls workbook")
    sector_size = 1 << unpack_from("<H", content, 30)[0]
    (
        directory_start,
        _,
        mini_stream_cutoff,
        mini_fat_start,
        _,
        difat_sector,
        n_difat_sectors,
    ) = unpack_from("<7i", content, 48)
    sectors = _split_into_chunks(content[sector_size:], sector_size)
    difat = _numbers(content[76:512])
    for _ in range(min(n_difat_sectors, len(sectors))):
        *difat_entries, difat_sector = _numbers(sectors[difat_sector])
        difat += difat_entries
    fat = _numbers(
        b"".join(sectors[sector_id] for sector_id in difat if sector_id >= 0)
    )
    entries = _split_into_chunks(_read_sector_chain(sectors, fat, directory_start), 128)
    names = [
        entry[:64].decode("utf-16-le", "replace").partition("\0")[0]
        for entry in entries
    ]
    if "Workbook" not in names:
        raise ValueError("not an Excel 97-2003 workbook")
    start_sector, size = unpack_from("<iI", entries[names.index("Workbook")], 116)
    if size < mini_stream_cutoff:
        mini_sectors = _split_into_chunks(
            _read_sector_chain(sectors, fat, unpack_from("<i", entries[0], 116)[0]), 64
        )
        sectors, fat = mini_sectors, _numbers(
            _read_sector_chain(sectors, fat, mini_fat_start)
        )
    if len(stream := _read_sector_chain(sectors, fat, start_sector)) < size:
        raise ValueError("the workbook is cut off")
    return stream[:size]


def _read_sector_chain(
    sectors: Sequence[bytes], fat: Sequence[int], sector_id: int
) -> bytes:
    chain = []
    while sector_id >= 0:
        if len(chain) > len(sectors):
            raise ValueError("the workbook's sectors run in a circle")
        chain.append(sectors[sector_id])
        sector_id = fat[sector_id] if len(chain[-1]) == len(sectors[0]) else -1
    return b"".join(chain)


def _records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each record of the substream at ``offset`` with its continuation records, skipping embedded charts."""
    depth = 0
    while True:
        record_type = unpack_from("<H", stream, offset)[0]
        parts = []
        while not parts or stream[offset : offset + 2] == pack("<H", _CONTINUE):
            size = unpack_from("<H", stream, offset + 2)[0]
            parts.append(stream[offset + 4 : offset + 4 + size])
            offset += 4 + size
        depth += (record_type == _BOF) - (record_type == _EOF)
        if depth < 1:
            return
        if depth == 1:
            yield record_type, parts


def _parse_workbook_stream(stream: bytes) -> Iterator[Record]:
    sheet_offsets, style_ids = [], count()
    for record_type, (data, *continuations) in _records(stream, 0):
        if (
            record_type == _FILE_PASS
            or record_type == _BOF
            and unpack_from("<H", data)[0] != _VERSION
        ):
            raise ValueError("the workbook is encrypted or older than Excel 97")
        if record_type == _SST:
            shared_strings = _parse_strings(
                [data[8:], *continuations], unpack_from("<I", data, 4)[0]
            )
            yield from (
                Record("text", key=key, text=text)
                for key, text in enumerate(shared_strings)
            )
        elif record_type == _XF:
            yield Record(
                "style", key=next(style_ids), ref=unpack_from("<H", data, 2)[0]
            )
        elif record_type == _FORMAT:
            yield Record(
                "format",
                key=unpack_from("<H", data)[0],
                text=next(_parse_strings([data[2:]])),
            )
        elif record_type == _DATE_1904 and data[0]:
            yield Record("epoch_1904")
        elif record_type == _BOUND_SHEET and data[5] == 0:
            sheet_offsets.append(unpack_from("<I", data)[0])
    yield from _parse_cells(stream, sheet_offsets[0])


def _parse_cells(stream: bytes, offset: int) -> Iterator[Record]:
    row = column = style = 0
    for record_type, (data, *continuations) in _records(stream, offset):
        if record_type in _TEXT_CELLS + _VALUE_CELLS:
            row, column, style = unpack_from("<3H", data)
        if record_type == _LABEL_SST:
            yield Record("shared", row, column, unpack_from("<I", data, 6)[0])
        elif record_type in (_LABEL, _RICH_LABEL, _STRING):
            # A string record holds the text result of the preceding formula.
            yield Record(
                "inline",
                row,
                column,
                text=next(
                    _parse_strings(
                        [data if record_type == _STRING else data[6:], *continuations]
                    )
                ),
            )
        elif (
            record_type == _NUMBER
            or record_type == _FORMULA
            and data[12:14] != b"\xff\xff"
        ):
            yield Record(
                "number", row, column, style, number=unpack_from("<d", data, 6)[0]
            )
        elif (
            record_type == _BOOL_ERR
            and not data[7]
            or record_type == _FORMULA
            and data[6] == 1
        ):
            yield Record(
                "truth", row, column, number=data[6 if record_type == _BOOL_ERR else 8]
            )
        elif record_type in (_RK, _MUL_RK):
            for i in range((len(data) - 4) // 6):
                style, packed = unpack_from("<Hi", data, 4 + 6 * i)
                number = (
                    float(packed >> 2)
                    if packed & 2
                    else unpack("<d", pack("<ii", 0, packed & ~3))[0]
                )
                yield Record(
                    "number",
                    row,
                    column + i,
                    style,
                    number=number / 100 if packed & 1 else number,
                )


def _parse_strings(parts: Sequence[bytes], n_strings: int = 1) -> Iterator[str]:
    """Decode consecutive strings. A string that continues into the next part has a new character width flag there."""
    part_index = offset = 0
    for _ in range(n_strings):
        while offset >= len(parts[part_index]):
            part_index, offset = part_index + 1, offset - len(parts[part_index])
        remaining, flags = unpack_from("<HB", parts[part_index], offset)
        offset, trailer_size, buffer = offset + 3, 0, b""
        if flags & 8:
            offset, trailer_size = (
                offset + 2,
                4 * unpack_from("<H", parts[part_index], offset)[0],
            )
        if flags & 4:
            offset, trailer_size = (
                offset + 4,
                trailer_size + unpack_from("<I", parts[part_index], offset)[0],
            )
        while remaining:
            if offset >= len(parts[part_index]):
                part_index, offset, flags = part_index + 1, 1, parts[part_index + 1][0]
            raw = parts[part_index][offset : offset + remaining * (1 + (flags & 1))]
            utf16_bytes = (
                raw if flags & 1 else raw.decode("latin-1").encode("utf-16-le")
            )
            offset = offset + len(raw)
            remaining = remaining - len(utf16_bytes) // 2
            buffer = buffer + utf16_bytes
        offset += trailer_size
        yield buffer.decode("utf-16-le", "replace")


def _split_into_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _numbers(data: bytes) -> list[int]:
    return list(unpack_from(f"<{len(data) // 4}i", data))

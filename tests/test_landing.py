"""Test reading export files from a landing directory."""

from itertools import product

import pytest

from foliopost.plans.downloads.files import decode_folder
from foliopost.sources.landing import decode_workbooks, list_files, read_csv_grid
from tests.support import executed_plans, read_stored_rows, collect_tuples
from tests.workbooks import text_workbook


def write_landing_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def scan_landing_files(spark, root, *paths):
    files = list_files(spark, root)
    return read_csv_grid(
        root, files.filter(files.path.isin(*paths)) if paths else files
    )


@pytest.mark.parametrize("split_bytes", [37, 9000])
def test_line_numbers_are_preserved_across_splits(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr("foliopost.sources.landing.SPLIT_BYTES", split_bytes)
    lines = [
        "" if number % 7 == 0 else f"\ufeff{number},{'é' * (number % 50)}x"
        for number in range(500)
    ]
    root = write_landing_files(
        tmp_path, {"account=007/big.csv": ("\ufeff" + "\r\n".join(lines)).encode()}
    )
    expected = [
        ("007", number, line.split(",") if line else [])
        for number, line in enumerate(lines)
    ]
    assert (
        sorted(
            collect_tuples(
                scan_landing_files(spark, root), "account", "row_pos", "cells"
            )
        )
        == expected
    )


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    root = write_landing_files(
        tmp_path, {"account=1/a.csv": b"x,y\r", "account=2/b.csv": b"x,y\r\n"}
    )
    assert sorted(
        collect_tuples(scan_landing_files(spark, root), "account", "cells")
    ) == [("1", ["x", "y\r"]), ("2", ["x", "y"])]


def test_listing_and_scan_handle_special_characters_in_paths(spark, tmp_path):
    special_path = "account=a%2Fb +/r [1] {x} 100%25+*.csv"
    other_files = {
        "account=007/empty.csv": b"",
        "account=007/other.csv": b"no",
        "account=007/.partial.csv": b"no",
    }
    root = write_landing_files(
        tmp_path / "in [1] %",
        {
            special_path: b"a\rb\n",
            **other_files,
            "elsewhere/stray.csv": b"no",
            "stray.csv": b"no",
        },
    )
    listed = sorted(collect_tuples(list_files(spark, root), "account", "path"))
    assert listed == [
        ("007", "account=007/empty.csv"),
        ("007", "account=007/other.csv"),
        ("a/b +", special_path),
    ]
    assert collect_tuples(
        scan_landing_files(spark, root, special_path, "account=007/empty.csv")
    ) == [("a/b +", special_path, 0, ["a\rb"])]
    assert sorted(collect_tuples(scan_landing_files(spark, root), "path")) == [
        ("account=007/other.csv",),
        (special_path,),
    ]


def test_unreadable_workbook_is_reported_without_failing_the_job(spark, tmp_path):
    root = write_landing_files(
        tmp_path,
        {
            "account=007/a.xls": text_workbook([["x"], [], [None, "y"]]),
            "account=8/b.xls": b"<html>",
        },
    )
    grid = decode_workbooks(root, list_files(spark, root))
    assert collect_tuples(
        grid.orderBy("path", "row_pos"), "account", "row_pos", "cells", "error"
    ) == [
        ("007", 0, ["x"], None),
        ("007", 2, [None, "y"], None),
        ("8", None, None, "not an .xls workbook"),
    ]


def test_decode_folder_reports_and_skips_corrupt_workbooks(spark, tmp_path):
    # Two files are deliberately corrupt: one empty and one truncated.
    workbook = text_workbook([["x"]])
    files = {
        "a [1].xls": workbook,
        "empty.xls": b"",
        "cut.xls": workbook[:-500],
        "other.XLS": workbook,
    }
    root = write_landing_files(
        tmp_path / "in",
        {f"account=007/{name}": content for name, content in files.items()},
    )
    assert collect_tuples(decode_folder(spark, root, str(tmp_path))) == [
        ("007", "account=007/a [1].xls", 0, ["x"])
    ]
    assert read_stored_rows(tmp_path / "damaged_workbooks", "path") == [
        ("account=007/cut.xls",),
        ("account=007/empty.xls",),
    ]


@pytest.mark.parametrize("split_bytes", [4, 9000])
def test_bom_and_line_endings_are_handled_with_and_without_splits(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr("foliopost.sources.landing.SPLIT_BYTES", split_bytes)
    monkeypatch.setattr("foliopost.sources.landing.FILES_PER_SCAN", 15)
    endings = {
        "": ["b"],
        "\n": ["b"],
        "\r\n": ["b"],
        "\r": ["b\r"],
        "\r\r\n": ["b\r"],
        "\n\n": ["b", ""],
    }
    files = {"account=007/mark.csv": "\ufeff".encode()}
    expected = []
    for file_no, (bom, first_line, ending) in enumerate(
        product(["", "\ufeff"], ["", "007"], endings)
    ):
        files[path := f"account=007/{file_no} +%.csv"] = (
            f"{bom}{first_line}\nb{ending}".encode()
        )
        expected += [
            ("007", path, row_pos, [line] * bool(line))
            for row_pos, line in enumerate([first_line, *endings[ending]])
        ]
    assert sorted(
        collect_tuples(scan_landing_files(spark, write_landing_files(tmp_path, files)))
    ) == sorted(expected)


def test_text_source_scans_only_selected_files_once_each(
    many_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr("foliopost.sources.landing.SPLIT_BYTES", 100)
    files = {"account=1/large.csv": b"line\n" * 50, "account=1/small.csv": b"line\n"}
    root = write_landing_files(tmp_path, files | {"account=1/stale.csv": b"line\n"})
    selected_files = many_tasks.createDataFrame(
        [("1", path, len(files[path])) for path in files], ["account", "path", "size"]
    )
    with executed_plans(many_tasks) as plans:
        assert read_csv_grid(root, selected_files).count() == 51
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Scan text")
    ]
    assert [
        [name for name in ("small", "large", "stale") if name in scan] for scan in scans
    ] == [["small"], ["large"]]
    assert not any("InArrow" in plan or "EvalPython" in plan for plan in plans)

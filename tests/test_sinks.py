"""Tests for tables with idempotent batch writes and for the shared scratch directory."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from foliopost.sinks.batches import BatchTable, KeyedTable, number_bucket
from foliopost.sinks.scratch import Scratch, get_checkpoint_dir, tidy_step
from tests.support import collect_tuples

SCHEMA = "key string, value long"


def test_rewrite_replaces_batch_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table [1]"), SCHEMA)
    assert (table.next_batch(), collect_tuples(table.read())) == (0, [])
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        table.write(spark.createDataFrame([("a", value)], SCHEMA), batch_id)
    (tmp_path / "table [1]/batch=2").mkdir()
    (tmp_path / "table [1]/batch=2/half-written.parquet").write_bytes(b"PAR1")
    assert (table.next_batch(), sorted(collect_tuples(table.read()))) == (
        2,
        [("a", 1), ("a", 3)],
    )
    assert collect_tuples(table.read(before=1)) == [("a", 1)]


def test_upsert_replaces_all_rows_for_a_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    for batch_id, rows in enumerate(
        [[("a", 1), ("a", 2), ("b", 3)], [("a", 4)], [("c", 5), ("c", 6)], [("b", 7)]]
    ):
        table.write(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert sorted(collect_tuples(table.read())) == [
        ("a", 4),
        ("b", 7),
        ("c", 5),
        ("c", 6),
    ]
    assert sorted(collect_tuples(table.read(before=2))) == [("a", 4), ("b", 3)]


def test_lookup_reads_only_matching_buckets(many_tasks, tmp_path):
    table = BatchTable(
        many_tasks, str(tmp_path / "table"), "id long", number_bucket("id")
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        assert (
            table.write(
                many_tasks.range(100_000 * batch_id, 100_000 * (batch_id + 1), 1000),
                batch_id,
            ).count()
            == 100
        )
    assert table.write(many_tasks.range(0), 6).count() == 0
    assert sorted(collect_tuples(table.read())) == [
        (row_id,) for row_id in range(0, 600_000, 1000)
    ]
    # Corrupt the files in all other buckets so that reading any of them would fail.
    for file in tmp_path.glob("table/*/bucket=[1-79]/*.parquet"):
        file.write_bytes(b"PAR1")
    keys_df = many_tasks.createDataFrame(
        [(7000,), (550_000,), (551_000,), (900_000,)], "id long"
    )
    assert sorted(collect_tuples(table.lookup(keys_df, ["id"], before=6))) == [
        (7000,),
        (550_000,),
        (551_000,),
    ]


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch(spark) as scratch:
        file = Path(urlsplit(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and checkpoint_dir in file.parents
    assert checkpoint_dir.exists() and not file.exists()


def test_tidy_step_removes_only_its_own_scratch_tables(spark):
    def write_scratch_file():
        return Path(urlsplit(Scratch(spark).keep(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with tidy_step():
        step_file = write_scratch_file()
    assert [
        file.exists() for file in (existing_file, step_file, write_scratch_file())
    ] == [True, False, True]


def test_materialized_step_leaves_no_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    Scratch(spark).keep(spark.range(1000).repartition(3))
    for _ in range(50):
        time.sleep(0.1 * bool(list_shuffle_files() - existing_files))
    assert list_shuffle_files() <= existing_files


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

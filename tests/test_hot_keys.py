"""Test that block-wise operators match standard window functions and distribute skewed keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from foliopost.operators.hot_keys import (
    filter_by_keys,
    position_block,
    renumber_rows,
    running_total,
    split_by_key_hash,
    skew_join,
    with_adjacent_row,
)
from foliopost.operators.percentiles import compute_cumulative_counts, percentile
from tests.support import assert_same_rows, get_final_plan, collect_tuples


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    positions = rng.sample(range(-300_000, 300_000), 600) + [2**62, -(2**62)]
    keys = ["hot", "hot", "a", "b", None]
    values = [
        (rng.choice(keys), position, rng.randrange(4), rng.choice(["x", None]))
        for position in positions
    ]
    return spark.createDataFrame(
        values, "key string, position long, weight long, note string"
    )


def position_window():
    return Window.partitionBy("key").orderBy("position")


def test_renumber_rows_equals_row_number(rows):
    expected_col = (
        row_number()
        .over(Window.partitionBy("key").orderBy(desc("weight"), "position"))
        .cast("long")
    )
    actual_df = renumber_rows(
        rows, ["key"], [-col("weight"), "position"], name="place", start=1
    )
    assert_same_rows(actual_df, rows.withColumn("place", expected_col))


def test_running_total_equals_window_sum(rows):
    expected_cols = {
        "before": F.sum("weight").over(position_window()) - col("weight"),
        "overall": F.sum("weight").over(Window.partitionBy("key")),
    }
    actual_df = running_total(
        rows, ["key"], ["position"], position_block("position"), col("weight")
    )
    assert_same_rows(actual_df, rows.withColumns(expected_cols))


@pytest.mark.parametrize("side, step", [("previous", lag), ("next", lead)])
def test_adjacent_row_equals_lag_and_lead_across_block_boundaries(rows, side, step):
    actual_df = with_adjacent_row(
        rows,
        ["key"],
        ["position"],
        position_block("position"),
        ["position", "note"],
        side,
    )
    assert_same_rows(
        actual_df,
        rows.withColumn(side, step(struct("position", "note")).over(position_window())),
    )


def test_percentiles_are_exact(rows):
    percents = (1, 50, 95, 100)
    actual_df = (
        compute_cumulative_counts(rows, ["key"], col("position"))
        .groupBy("key")
        .agg(array(*map(percentile, percents)))
    )
    values = collect_tuples(rows, "key", "position")
    for key, results in actual_df.collect():
        ordered = sorted(position for row_key, position in values if row_key == key)
        assert results == [
            ordered[(len(ordered) * percent + 99) // 100 - 1] for percent in percents
        ]


def test_skew_join_lets_aqe_split_skewed_partition_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = session.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 20 == 0, col("id")).otherwise(-1)
    )
    key_counts = facts.groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))

    baseline_df = aggregate_by_key(facts.join(key_counts, "key"))
    skew_join_df = aggregate_by_key(skew_join(facts, key_counts, ["key"]))
    assert "skew=true" not in get_final_plan(baseline_df)
    assert "skew=true" in get_final_plan(skew_join_df)
    assert_same_rows(skew_join_df, baseline_df)


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        skew_join(spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"])


@pytest.mark.parametrize("limit", [0, 100])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(
    many_tasks, monkeypatch, limit
):
    monkeypatch.setattr("foliopost.operators.hot_keys.BROADCAST_KEYS", limit)
    actual_df = filter_by_keys(many_tasks.range(50), many_tasks.range(40, 60), "id")
    assert_same_rows(actual_df, many_tasks.range(40, 50))
    assert ("Broadcast" in get_final_plan(actual_df)) == bool(limit)


@pytest.mark.parametrize("n_listed", [100, 101], ids=["broadcast", "shuffled"])
def test_split_by_key_hash_splits_rows_with_at_most_one_shuffle(
    many_tasks, monkeypatch, n_listed
):
    monkeypatch.setattr("foliopost.operators.hot_keys.BROADCAST_KEYS", 100)
    df = many_tasks.range(900).selectExpr(
        "if(id < 600, nullif(id, 7), 3) AS key", "id AS _TAG"
    )
    matched_df, unmatched_df = split_by_key_hash(
        df, many_tasks.range(0, 3 * n_listed, 3), "key"
    )
    plan = get_final_plan(matched_df.union(unmatched_df))
    assert ("BroadcastHashJoin" in plan) == (n_listed == 100)
    assert plan.count("+- Exchange hashpartitioning(xxhash64(key") == (n_listed > 100)
    is_matched = expr(f"(key % 3 = 0 AND key < {3 * n_listed}) <=> true")
    assert_same_rows(matched_df, df.filter(is_matched))
    assert_same_rows(unmatched_df, df.filter(~is_matched))

"""Validate sketches against exact results and models against held-out labels, using the largest sample tables."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from foliopost.plans.insights.estimates import (
    PERCENTILES,
    approx_amount_quantiles,
    approx_weekly_reach,
)
from foliopost.plans.models.propensity import repeat_purchase_model, sip_rejection_model
from foliopost.plans.models.segments import investor_segments
from tests.awkward import generate_edge_case_tables
from tests.rows import client, purchase, sip
from tests.support import (
    copy_tables,
    run_query,
    read_tables,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(samples, tmp_path_factory):
    """Extend the sample tables with edge-case rows and an account too large for its sketches to be exact."""
    tmp_dir = tmp_path_factory.mktemp("large")
    copy_tables(samples / "sf0.1", tmp_dir)
    write_tables(
        tmp_dir,
        sip_register=[
            sip(2 * 10**6 + n, str(n), account="big", reg_no=0) for n in range(40_000)
        ],
    )
    return write_tables(tmp_dir, **generate_edge_case_tables())


def area_under_curve(scores, labels):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_approx_reach_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT w.account, w.week_start, count(DISTINCT ucc) FILTER (d.week_start = w.week_start), count(DISTINCT ucc)
        FROM (SELECT DISTINCT account, week_start FROM due WHERE trim(ucc, ' ') <> '') w
        JOIN due d ON d.account = w.account AND d.week_start BETWEEN w.week_start - 21 AND w.week_start
        WHERE trim(ucc, ' ') <> '' GROUP BY 1, 2"""
    approx_rows = sorted(collect_tuples(approx_weekly_reach(spark, data_dir)))
    exact_rows = sorted(run_query(exact_sql, data_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_half_a_percentile(
    spark, data_dir
):
    exact_sql = "SELECT account, list(amount ORDER BY amount) FROM transactions WHERE is_purchase AND amount > 0"
    amounts = dict(run_query(f"{exact_sql} GROUP BY ROLLUP (account)", data_dir))
    actual = collect_tuples(approx_amount_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (account, percentile) for account in amounts for percentile in PERCENTILES
    }
    for account, percentile, n_rows, amount in actual:
        lower_rank = bisect_left(amounts[account], amount)
        upper_rank = bisect_right(amounts[account], amount)
        assert n_rows == len(amounts[account]) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 0.5) * n_rows
            and 100 * upper_rank >= (percentile - 0.5) * n_rows
        )


def test_repeat_purchase_model_is_comparable_to_count_baseline(spark, data_dir):
    history_sql = """
        SELECT account, ucc, count(*) FILTER (received_at < '2024-01-15'),
            count(*) FILTER (received_at >= '2024-01-15' AND received_at < '2024-01-29') > 0
        FROM (SELECT DISTINCT account, ucc FROM clients)
        LEFT JOIN (SELECT * FROM transactions WHERE is_purchase AND amount >= 10000) USING (account, ucc)
        GROUP BY account, ucc"""
    ground_truth = pd.DataFrame(
        run_query(history_sql, data_dir),
        columns=["account", "ucc", "earlier", "outcome"],
    )
    scored = (
        repeat_purchase_model(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(ground_truth, how="outer", validate="1:1")
    )
    assert scored.probability.between(0, 1).all() and scored.bought.equals(
        scored.outcome
    )
    assert (
        area_under_curve(scored.probability, scored.bought)
        > area_under_curve(scored.earlier, scored.bought) - 0.02
    )
    assert ((scored.probability - scored.bought) ** 2).mean() < scored.bought.var(
        ddof=0
    )


def test_sip_rejection_model_outperforms_amount_baseline(spark, data_dir):
    sips_sql = """
        SELECT account, reg_no, CAST(coalesce(amount, 0) AS DOUBLE), status IS NOT DISTINCT FROM 'Rejected',
            received_at < '2024-01-08'
        FROM sips WHERE is_latest"""
    ground_truth = pd.DataFrame(
        run_query(sips_sql, data_dir),
        columns=["account", "reg_no", "amount", "outcome", "is_known"],
    )
    predictions = sip_rejection_model(spark, data_dir).toArrow().to_pandas()
    scored = predictions.merge(
        ground_truth[~ground_truth.is_known], how="outer", validate="1:1"
    )
    assert scored.probability.between(0, 1).all() and scored.rejected.equals(
        scored.outcome
    )
    assert area_under_curve(scored.probability, scored.rejected) > area_under_curve(
        scored.amount, scored.rejected
    )
    base_rate = ground_truth.outcome[ground_truth.is_known].mean()
    assert ((scored.probability - scored.rejected) ** 2).mean() < (
        (base_rate - scored.rejected) ** 2
    ).mean()


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    tables = read_tables(samples / "sf0.001")
    for row in tables["fund_transactions"]:
        if row["received_at"] >= datetime(2024, 1, 15):
            row.update(investment_amt="90000", ucc=tables["client_list"][0]["ucc"])
    for row in tables["sip_register"]:
        if row["received_at"] >= datetime(2024, 1, 8):
            row["status"] = "Rejected"
    input_dirs = (str(samples / "sf0.001"), write_tables(tmp_path, **tables))
    for model in (repeat_purchase_model, sip_rejection_model):
        original, altered = (
            {row[:2]: row[2] for row in collect_tuples(model(spark, input_dir))}
            for input_dir in input_dirs
        )
        assert altered == pytest.approx(original, abs=1e-7)


def test_segments_are_compact_clusters(spark, data_dir):
    segments_table = investor_segments(spark, data_dir).toArrow()
    exact_sql = "SELECT account, ucc, count(*), sum(amount) FROM transactions WHERE is_purchase AND amount > 0"
    expected = run_query(f"{exact_sql} AND trim(ucc, ' ') <> '' GROUP BY ALL", data_dir)
    assert sorted(collect_tuples(segments_table.drop_columns("segment"))) == sorted(
        expected
    )

    pdf = segments_table.to_pandas()
    features = np.log(
        np.column_stack([pdf.n_purchases, pdf.total.astype(float) / pdf.n_purchases])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.45 * (features**2).sum()
    )


def test_models_handle_minimal_training_data(spark, tmp_path):
    training_time = datetime(2023, 12, 1)
    training_sips = [
        sip(1, "1", received_at=training_time),
        sip(2, "1", received_at=training_time, status="Rejected"),
    ]
    data_dir = write_tables(
        tmp_path,
        client_list=[client(1, "1"), client(2, "2")],
        sip_register=[*training_sips, sip(3, None, None)],
        fund_transactions=[purchase(1, "1", received_at=datetime(2024, 1, 5))],
    )
    assert collect_tuples(investor_segments(spark, data_dir), "segment") == [(0,)]
    assert collect_tuples(sip_rejection_model(spark, data_dir), "reg_no") == [(3,)]
    assert collect_tuples(repeat_purchase_model(spark, data_dir), "probability") == [
        (0.5,),
        (0.5,),
    ]
    write_tables(tmp_path, fund_transactions=[purchase(2, "2", "500")])
    assert sorted(collect_tuples(investor_segments(spark, data_dir), "segment")) == [
        (0,),
        (1,),
    ]

"""Test jobs against their SQL specs on sample tables with added edge cases, and check their output on empty tables."""

from functools import partial

import pytest

from foliopost.jobs import discover_jobs
from foliopost.operators import digests
from foliopost.specs import spec_file, spec_sql
from tests.awkward import generate_edge_case_tables
from tests.rows import TEMPLATE_ROWS
from tests.support import (
    assert_same_rows,
    copy_tables,
    run_sql,
    get_selected_params,
    submit_jobs,
    write_tables,
)

JOBS = discover_jobs()
JOBS_WITH_SPECS = [name for name, job in JOBS.items() if spec_file(job).exists()]
DIGEST_JOBS = [
    "confirmations_by_name",
    "paged_confirmations",
    "number_items",
    "stream_weekly_digests",
]


def results(spark, job_names, data_dir):
    def collect_job_output(name):
        return JOBS[name](spark, data_dir).toArrow()

    return submit_jobs({name: partial(collect_job_output, name) for name in job_names})


@pytest.fixture(scope="module")
def mixed(spark, samples, tmp_path_factory, request):
    tables_dir = tmp_path_factory.mktemp("mixed")
    copy_tables(samples / "sf0.001", tables_dir)
    data_dir = write_tables(tables_dir, **generate_edge_case_tables())
    return data_dir, results(
        spark,
        get_selected_params(request, test_job_gives_what_its_sql_states),
        data_dir,
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory, request):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), message_templates=TEMPLATE_ROWS
    )
    return results(
        spark,
        get_selected_params(request, test_empty_input_gives_empty_output),
        data_dir,
    )


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_gives_what_its_sql_states(mixed, name):
    data_dir, futures = mixed
    expected = run_sql(spec_sql(JOBS[name]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_gives_empty_output(empty, name):
    grand_total_rows = 1 if name == "weekly_inflow_rollup" else 0
    assert empty[name].result().num_rows == grand_total_rows


def test_digest_jobs_match_sql_specs_with_oversized_digests(
    many_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(digests, "CHUNK_ITEMS", 3)
    data_dir = write_tables(
        tmp_path, message_templates=TEMPLATE_ROWS, **generate_edge_case_tables(seed=4)
    )
    for name, future in results(many_tasks, DIGEST_JOBS, data_dir).items():
        assert_same_rows(future.result(), run_sql(spec_sql(JOBS[name]), data_dir))

"""Tests for each stage of the corpus pipeline."""

import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, length, lit

import corpus_pipeline
from foliopost.llm.queries import piece_codec
from foliopost.llm.tables import read_documents
from foliopost.sinks.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_words,
    read_sample_rows,
    split_words,
)
from tests.support import SimulatedFailure, submit_jobs, collect_tuples


def test_each_stage_applies_its_transformation(spark, samples):
    data_dir, stage_dfs = samples / "sf0.01", []
    docs = input_df = read_documents(spark, str(data_dir))
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(docs := Scratch(spark).keep(stage(spark, docs, str(data_dir))))
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        collect_tuples(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, doc_id in dict(filtered)) for doc_id, label in labels
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        < 0.02 * confusion_matrix.total()
    )
    assert sorted(ascii_lower(text) for _, text in exact_deduped) == sorted(
        {ascii_lower(text) for _, text in filtered}
    )
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered)
    sampled_words, available_words = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (mixed, near_deduped)
    )
    assert 0.9 < sampled_words / available_words <= 1 and len(set(mixed)) < len(mixed)
    assert sorted(
        collect_tuples(docs.select("doc_id", piece_codec(spark).decode("token_ids")))
    ) == sorted(mixed)


@pytest.fixture
def unlabelled(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def corpus(spark, rows):
    return documents(spark, rows, "doc_id text source lang").withColumn(
        "n_chars", length("text")
    )


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, unlabelled):
    docs = corpus(
        spark,
        EDGE_CASE_ROWS
        + [
            (n, " ".join(generate_words(random.Random(n), 20)), "small")
            for n in range(5)
        ],
    )
    docs = docs.drop("n_chars").withColumns(
        dict.fromkeys(["token_ids", "n_tokens"], lit("own"))
    )
    futures = submit_jobs(
        {
            name: partial(stage, spark, docs, unlabelled)
            for name, stage in corpus_pipeline.STAGES
        }
    )
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        future.result().toArrow() for future in futures.values()
    )
    assert [
        len(table) for table in (filtered, exact_deduped, near_deduped, encoded)
    ] == [14, 12, 12, 14]
    assert collect_tuples(mixed, "source").count(("small",)) > 5
    for table in (filtered, exact_deduped, near_deduped, mixed):
        assert table.column_names == docs.columns and set(
            collect_tuples(table, "epoch", "kept", "row")
        ) == {("own",) * 3}
    assert all(
        len(ids or []) == n_tokens
        for ids, n_tokens in collect_tuples(encoded, "token_ids", "n_tokens")
    )


def test_quality_filter_keeps_documents_when_all_labels_are_negative(spark, tmp_path):
    spark.range(1).selectExpr("id AS doc_id", "0 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = corpus(
        spark, [(n, " ".join(generate_words(random.Random(n), 60))) for n in range(3)]
    )
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == 3


def test_empty_corpus_produces_empty_output(spark, unlabelled):
    corpus(spark, []).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).count() == 0


def test_failed_run_resumes_after_last_completed_stage_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    calls = []
    initial_scratch_dirs = set(checkpoint_dir.glob("scratch-*"))

    def fake_stage(name, spark, docs, sf_dir):
        assert set(checkpoint_dir.glob("scratch-*")) == initial_scratch_dirs
        calls.append(name)
        tagged_df = Scratch(spark).keep(
            docs.withColumn("text", concat("text", lit(name)))
        )
        if calls == list("abcd"):
            (tmp_path / "out/d/half-written").mkdir(parents=True)
            raise SimulatedFailure
        return tagged_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(fake_stage, name)) for name in "abcde"],
    )
    corpus(spark, [(1, "")]).write.parquet(str(tmp_path / "documents.parquet"))
    run_pipeline = partial(
        corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "out")
    )
    with pytest.raises(SimulatedFailure):
        run_pipeline()
    assert collect_tuples(run_pipeline(), "text") == collect_tuples(
        run_pipeline(), "text"
    ) == [("abcde",)] and calls == list("abcdde")
    assert sorted(marker.parts[-3] for marker in tmp_path.glob("out/*/*/_SUCCESS")) == [
        "c",
        "e",
    ]

"""Pipeline from raw documents to tokenized training data: quality filter, exact and near dedup, mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and all but the last
preserve the input columns. Null text is treated as empty, long text is not truncated, exact dedup removes duplicate
rows, extra columns pass through, and empty input produces empty output. See the individual operators for details.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, length, lit, struct

from foliopost.folders import escape_glob, resolve_hadoop_path, list_completed_folders
from foliopost.llm.columns import quoted_columns, word_count
from foliopost.llm.exact_dedup import drop_exact_copies
from foliopost.llm.mixing import mix_sources
from foliopost.llm.near_dedup import drop_near_duplicates
from foliopost.llm.quality_classifier import quality_score
from foliopost.llm.queries import (
    MIN_QUALITY,
    MIXTURE_CONFIG,
    piece_codec,
    fit_production_model,
)
from foliopost.llm.tables import read_documents, read_quality_labels
from foliopost.sinks.scratch import new_scratch_path, store_step, tidy_step


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. All are kept if the classifier lacks positive or negative training examples.

    If ``n_chars`` is missing, the classifier uses the text length instead.
    """
    docs_with_length = (
        docs
        if "n_chars" in docs.columns
        else docs.withColumn("n_chars", length("text"))
    )
    model = fit_production_model(docs_with_length, read_quality_labels(spark, sf_dir))
    if not model.saw_both:
        return docs
    return docs_with_length.filter(
        quality_score(docs_with_length, model) >= MIN_QUALITY
    ).select(*quoted_columns(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ``doc_id``."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per connected component of near-duplicates (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target mixture. Large sources may be downsampled and small ones upsampled up to 2x."""
    packed = docs.select("doc_id", "source", struct(*quoted_columns(docs)).alias("row"))
    return mix_sources(packed, word_count("row.text"), MIXTURE_CONFIG).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and drop ``text``, adding or overwriting ``token_ids`` and ``n_tokens`` (null and 0 for null text)."""
    encoded = docs.withColumn("token_ids", piece_codec(spark).encode("text")).drop(
        "text"
    )
    return encoded.withColumn("n_tokens", coalesce(array_size("token_ids"), lit(0)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mix_sources", mix_to_target_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage's output under ``out`` for the next stage to read.

    A rerun with the same ``out`` resumes after the last completed stage, so each corpus needs its own ``out``. The
    default is a new path in the shared scratch directory. Once a stage's output is written, its temporary tables are
    deleted, as is the previous checkpoint if this run created it.
    """
    out = out or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    pending, previous_path = STAGES, None
    for stage_number, (name, _) in enumerate(STAGES, 1):
        for attempt in list_completed_folders(spark, f"{out}/{name}"):
            docs = spark.read.parquet(escape_glob(f"{out}/{name}/{attempt}"))
            pending = STAGES[stage_number:]
    for name, stage in pending:
        checkpoint_path = f"{out}/{name}/{uuid4().hex}"
        with tidy_step():
            store_step(stage(spark, docs, sf_dir), checkpoint_path)
        if previous_path:
            file_system, hadoop_path = resolve_hadoop_path(spark, previous_path)
            file_system.delete(hadoop_path, True)
        docs = spark.read.parquet(escape_glob(checkpoint_path))
        previous_path = checkpoint_path
    return docs

"""Queries that run each corpus operator on the tables in a data directory, using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from foliopost.llm.chosen_path import SimilarityConfig
from foliopost.llm.columns import word_count
from foliopost.llm.exact_dedup import mark_exact_copies, text_digest
from foliopost.llm.html_extraction import extract_main_text
from foliopost.llm.labelled import deduplicate_labels
from foliopost.llm.lm_scoring import cross_entropy_difference
from foliopost.llm.mixing import MixtureConfig, mix_sources
from foliopost.llm.near_dedup import near_duplicate_groups
from foliopost.llm.piece_codec import PieceCodec
from foliopost.llm.piece_model import load_piece_model
from foliopost.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
    quality_score,
)
from foliopost.llm.quality_rules import apply_quality_rules
from foliopost.llm.secret_scan import BASE_DETECTORS, DETECTORS, scan_secrets
from foliopost.llm.sequence_packing import split_documents, pack_pieces
from foliopost.llm.tables import read_documents, read_pages, read_quality_labels
from foliopost.llm.token_alignment import align_tokens, count_pairs
from foliopost.llm.url_filters import extract_alias_links, filter_urls
from foliopost.llm.vocabularies import ByteBpe, SentencePieceVocabulary
from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch

MIN_QUALITY = 0.7
# Use a token budget equal to the corpus size, and rebalance sources to close 75% of the gap to maximum entropy.
MIXTURE_CONFIG = MixtureConfig(budget_share=1.0, entropy=0.75, from_natural=True)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_MODEL_FILE = "byte_bpe_50k.json"
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents into a source-rebalanced training mixture, one row per sample. Sizes are measured in words."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("n_words")
    )
    return mix_sources(Scratch(spark).keep(docs), col("n_words"), MIXTURE_CONFIG)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(width=3, percent=85)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id of the retained document and the digest of its text."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", text_digest("text").alias("text_sha256")
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is in the held-out split."""
    docs = read_documents(spark, data_dir)
    score = quality_score(
        docs, fit_production_model(docs, read_quality_labels(spark, data_dir))
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, its token count and whether the encoding round-trips."""
    encoded = read_documents(spark, data_dir).select(
        "doc_id", piece_codec(spark).encode_checked("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        "coded.*",
        coalesce(array_size("coded.token_ids"), lit(0)).alias("n_tokens"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, treating documents as repositories and sources as owners.

    ``spans`` lists all base detector matches plus live extended detector matches; ``base_sha256`` hashes the former.
    ``live_spans`` lists the secrets to revoke, and ``n_examples`` counts the spans that many owners share. Every row
    gets the spans of its own text, even if its id is null or duplicated. A base span covers the whole match, so an
    assignment's span starts at the name; other spans cover only the value.
    """
    row_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "source", row_key.alias("row")
    )
    candidates = scan_secrets(
        docs, owner_col="source", repository_col="doc_id", id_col="row"
    )
    is_base = col("kind").isin(*BASE_DETECTORS)
    start = when(is_base, col("match_start")).otherwise(col("start"))
    findings = candidates.filter(is_base | (col("verdict") == "live")).withColumn(
        "start", start
    )
    span = struct(
        "start",
        array_position(lit(list(DETECTORS)), col("kind")),
        "kind",
        "end",
        "verdict",
    )
    spans_by_row = findings.groupBy("row").agg(
        sort_array(collect_set(span)).alias("found")
    )

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(coalesce("found", array()), lambda s: s[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return skew_join(docs.select("row"), spans_by_row, ["row"], "left").select(
        "row.doc_id",
        *(
            size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_DETECTORS
        ),
        sha2(format_spans(filter_spans("kind", *BASE_DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(filter_spans("kind", *DETECTORS)).alias("spans"),
        format_spans(filter_spans("verdict", "live")).alias("live_spans"),
        size(filter_spans("verdict", "example")).cast("long").alias("n_examples"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_pages(spark, data_dir)).withColumn(
        "n_chars", length("text").cast("long")
    )


def entropy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between documents labelled as good and the overall corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    positive_labels = deduplicate_labels(
        read_quality_labels(spark, data_dir), docs, "doc_id"
    ).filter("label = 1")
    # Labels grow with the corpus, so never broadcast them. The shuffle also spreads the texts evenly across partitions.
    labelled_docs = skew_join(
        docs, positive_labels.toDF("doc_id", "label").hint("merge"), ["doc_id"], "left"
    )
    return cross_entropy_difference(labelled_docs, col("label") == 1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using ``URL_RULES`` and the aliases that the pages declare."""
    pages = read_pages(spark, data_dir)
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    return filter_urls(
        pages, rules.toDF("host", "path", "verdict"), extract_alias_links(pages)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, and whether it passes the fixed thresholds and the isolation forest."""
    verdicts = apply_quality_rules(
        read_documents(spark, data_dir), read_quality_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score", "threshold"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences, returning each piece's position and token id checksum."""
    vocabulary = ByteBpe(spark, get_tokenizer_path(BYTE_MODEL_FILE), read_special=True)
    pieces = split_documents(read_documents(spark, data_dir), vocabulary)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score the links by corpus frequency."""
    a = ByteBpe(spark, get_tokenizer_path(BYTE_MODEL_FILE))
    b = SentencePieceVocabulary(spark, get_tokenizer_path(PIECE_MODEL_FILE))
    alignment = align_tokens("text", a, b, ["sizes", "pairs", "notation"])
    aligned = (
        read_documents(spark, data_dir)
        .select("doc_id", alignment.alias("found"))
        .select("doc_id", "found.*")
    )
    digest = (
        when(col("notation") != "", sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = count_pairs(aligned.select("doc_id", "sizes", "pairs", digest)).documents
    return scored.select("doc_id", "sizes.*", "n_best", "count_sum", "groups_sha256")


def fit_production_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the production quality classifier, holding out a quarter of the labels for evaluation."""
    return fit_quality_model(
        docs, labels.filter(~_is_held_out()), TrainingConfig(metadata=("n_chars",))
    )


def piece_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> PieceCodec:
    """Load the production SentencePiece tokenizer."""
    return PieceCodec(
        spark, load_piece_model(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path on the submitting machine. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)

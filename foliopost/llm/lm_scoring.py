"""Score documents by cross-entropy difference between a target language model and a background language model.

Both are word n-gram models with the same order, smoothing and corpus-wide vocabulary. The background model is trained
on all documents and its counts are scaled down to the target's size, so the models differ only in their training data
(Moore and Lewis, "Intelligent selection of language model training data", 2010). Scoring is leave-one-out: a document's
own counts are subtracted from both models, which would otherwise have memorised it.

Every n-gram is counted by its hash, and both models stay distributed. Shuffling one row per token would be too
expensive, so documents are batched into *bundles* of a few megabytes, which send the counts of their distinct n-grams
to hash-partitioned *shards*. Each sender has a fixed maximum fan-out. With more shards than that, intermediate nodes
aggregate the counts and forward them by the next digit of the hash, and the totals return along the same route.
Regardless of corpus size or n-gram skew, each group therefore holds about one shard's worth of counts in a bounded
number of messages. The number of tasks scales with the number of shards, so the input per task is bounded too.

A text that is null or has no words gets zero tokens and null scores. Long texts are never truncated. Every row is
counted and scored, including duplicates and rows with a null id. With no target text, both models are uniform and every
difference is 0. Other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from foliopost.llm.columns import null_to_empty
from foliopost.llm.packing import pack, pack_hashes, unpack
from foliopost.llm.words import (
    hash_words,
    limit_arrow_batch_size,
    factorize_pairs,
    mix64,
    slice_texts,
    split_words,
)
from foliopost.sinks.scratch import Scratch

_BUNDLE_SCHEMA = "ids array<long>, targets array<boolean>, lengths array<long>, vocabulary binary, words binary"
_REQUEST_SCHEMA = "sender long, node long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, node long, counts binary, n_words long"
_SCORES_SCHEMA = "id long, n_tokens long, is_target boolean, target_entropy double, background_entropy double"


@dataclass(frozen=True)
class NgramSettings:
    """Model and execution settings. ``smoothing`` is the pseudo-count given to the model of the next lower ``order``.

    ``bundle_bytes`` and ``shard_tokens`` bound task memory, and ``fan_out`` limits the destination nodes per sender.
    Each task processes about ``task_shards`` shards sequentially; increase it if there are too many tasks. These four
    settings do not affect results.
    """

    order: int = 2
    smoothing: float = 1000.0
    bundle_bytes: int = 4 << 20
    shard_tokens: int = 1 << 20
    fan_out: int = 1 << 13
    task_shards: int = 3


class _Route(NamedTuple):
    """Routing plan. Node ids have ``n_hops`` digits in ``base``; each hop sets one digit to match the key's shard."""

    base: int
    n_hops: int
    n_tasks: int

    @classmethod
    def plan(cls, n_tokens: int, settings: NgramSettings, n_cores: int) -> "_Route":
        n_shards = n_tokens // settings.shard_tokens + 1
        n_hops = max(math.ceil(math.log(n_shards, settings.fan_out)), 1)
        return cls(
            math.ceil(n_shards ** (1 / n_hops)),
            n_hops,
            max(n_shards // settings.task_shards, n_cores),
        )

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartition(self.n_tasks, key).groupBy(key)

    def digits(self, keys: np.ndarray, hop: int) -> np.ndarray:
        return (mix64(keys) // self.base**hop % self.base).astype(
            np.min_scalar_type(self.base)
        )

    def next_nodes(self, node: int, keys: np.ndarray, hop: int) -> np.ndarray:
        return (
            node
            + (
                self.digits(keys, hop).astype(np.int64)
                - node // self.base**hop % self.base
            )
            * self.base**hop
        )


class _Corpus(NamedTuple):
    n_tokens: int
    n_target_tokens: int
    n_words: int
    route: _Route


class _NgramIndex(NamedTuple):
    """A bundle's distinct n-gram keys, sorted by first hop.

    For each order and token, ``places`` holds the index into ``keys`` of the n-gram ending at that token.
    """

    keys: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    in_target: np.ndarray
    depth: np.ndarray


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    settings: NgramSettings = NgramSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_tokens``, ``is_target``, ``target_entropy`` and ``background_entropy``.

    Entropies are in bits per token. ``score`` is target minus background entropy; lower means closer to the target.
    ``is_target`` selects the target rows, treating null as false. Union a separate target corpus into ``docs`` first.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_col).cast("long"),
        coalesce(is_target, lit(False)),
        null_to_empty(text_col),
    )
    bundled = texts.toDF("id", "target", "text").mapInArrow(
        partial(_build_bundles, size=settings.bundle_bytes), _BUNDLE_SCHEMA
    )
    scratch = Scratch(docs.sparkSession)
    bundles = scratch.keep(bundled.withColumn("bundle", monotonically_increasing_id()))
    doc_lengths = bundles.select(inline(arrays_zip("lengths", "targets")))
    totals = doc_lengths.agg(
        F.sum("lengths"), F.sum(when(col("targets"), col("lengths")))
    ).first()
    n_tokens, n_target_tokens = (total or 0 for total in totals)
    route = _Route.plan(
        n_tokens, settings, docs.sparkSession.sparkContext.defaultParallelism
    )

    requests = bundles.drop("ids").mapInArrow(
        partial(_build_requests, order=settings.order, route=route), _REQUEST_SCHEMA
    )
    responses, n_words = _exchange_counts(requests, route, 1, scratch)
    corpus = _Corpus(n_tokens, n_target_tokens, n_words, route)

    def score(bundle: pa.Table, bundle_responses: pa.Table) -> pa.Table:
        return _score_bundle(bundle, bundle_responses, corpus, settings)

    scores = (
        route.grouped(bundles, "bundle")
        .cogroup(route.grouped(responses, "sender"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )
    difference = col("target_entropy") - col("background_entropy")
    return scores.withColumnRenamed("id", id_col).withColumn("score", difference)


def _build_bundles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], size)
    ):
        words = split_words(pc.ascii_lower(rows["text"]))
        by_frequency = np.argsort(-np.bincount(words.ids))
        packed = [
            pack(hash_words(words.vocabulary)[by_frequency] >> 8),
            pack(np.argsort(by_frequency)[words.ids]),
        ]
        doc_columns = (rows["id"], rows["target"], words.per_text())
        list_arrays = [
            pa.ListArray.from_arrays([0, len(rows)], values) for values in doc_columns
        ]
        yield pa.record_batch(
            [*list_arrays, *packed],
            ["ids", "targets", "lengths", "vocabulary", "words"],
        )


def _build_ngram_index(
    bundle: pa.RecordBatch | pa.Table, order: int, route: _Route
) -> _NgramIndex:
    """Index the n-grams of one bundle row. N-grams that start before their text get key 0, whose count is unused."""
    lengths = bundle["lengths"][0].values.to_numpy()
    hashes = unpack(bundle["vocabulary"])[0][unpack(bundle["words"])[0]]
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(hashes)) - (np.cumsum(lengths) - lengths)[doc_indices]
    ngrams = [hashes << 1 | 1]
    for context_len in range(1, order):
        ngrams.append(
            (mix64(np.roll(ngrams[-1], 1)) + hashes << 1) * (positions >= context_len)
        )
    encoded = pa.array(np.concatenate(ngrams)).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    by_node = np.argsort(route.digits(keys, 0), kind="stable")
    ranks = np.empty(len(keys), np.int64)
    ranks[by_node] = np.arange(len(keys))
    in_target = bundle["targets"][0].values.to_numpy(zero_copy_only=False)[doc_indices]
    return _NgramIndex(
        keys[by_node],
        ranks[encoded.indices].reshape(order, -1),
        doc_indices,
        in_target,
        positions,
    )


def _build_requests(
    batches: Iterator[pa.RecordBatch], order: int, route: _Route
) -> Iterator[pa.RecordBatch]:
    """Yield each bundle's requests: its n-gram keys with their counts in all texts and in target texts."""
    for bundle in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        ngrams, bundle_id = _build_ngram_index(bundle, order, route), bundle[
            "bundle"
        ].to_numpy().astype(np.uint64)
        occurrences = (ngrams.places, ngrams.places[:, ngrams.in_target])
        counts = np.column_stack(
            [
                np.bincount(indices.ravel(), minlength=len(ngrams.keys))
                for indices in occurrences
            ]
        )
        nodes = route.next_nodes(
            int(mix64(bundle_id)[0]) % route.base**route.n_hops, ngrams.keys, 0
        )
        yield _build_messages(int(bundle_id[0]), nodes, ngrams.keys, counts)


def _exchange_counts(
    requests: DataFrame, route: _Route, hop: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the responses to requests that have completed ``hop`` hops, and the corpus vocabulary size."""
    if hop == route.n_hops:
        responses = scratch.keep(
            route.grouped(requests, "node").applyInArrow(
                _handle_shard_requests, _RESPONSE_SCHEMA
            )
        )
        return responses, responses.agg(F.sum("n_words")).first()[0] or 0

    def forward(received: pa.Table) -> pa.Table:
        (keys, sums, _), node = _aggregate_counts(received), received["node"][0].as_py()
        by_node = np.argsort(route.digits(keys, hop), kind="stable")
        return pa.table(
            _build_messages(
                node,
                route.next_nodes(node, keys[by_node], hop),
                keys[by_node],
                sums[by_node],
            )
        )

    def respond(received: pa.Table, replies: pa.Table) -> pa.Table:
        keys, totals, key_indices = _aggregate_counts(received)
        totals[np.argsort(route.digits(keys, hop), kind="stable")] = _unpack_counts(
            replies.sort_by("node")
        ).T
        return _build_responses(received, totals[key_indices])

    with Scratch(requests.sparkSession) as hop_scratch:
        received = route.grouped(hop_scratch.keep(requests), "node")
        replies, n_words = _exchange_counts(
            received.applyInArrow(forward, _REQUEST_SCHEMA), route, hop + 1, hop_scratch
        )
        responses = received.cogroup(route.grouped(replies, "sender")).applyInArrow(
            respond, _RESPONSE_SCHEMA
        )
        return scratch.keep(responses), n_words


def _build_messages(
    sender: int, nodes: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build one message for each run of consecutive keys with the same destination node."""
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    bounds = np.append(starts, len(keys))
    payload = {
        "keys": pack_hashes(keys, bounds),
        "counts": pack(counts.ravel(), 2 * bounds),
    }
    return pa.record_batch(
        {"sender": np.full(len(starts), sender), "node": nodes[starts], **payload}
    )


def _aggregate_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed overall and target counts, and the index of each requested key.

    Keys are sorted so that their order does not depend on the order in which requests arrive.
    """
    keys, indices = np.unique(
        np.frombuffer(b"".join(requests["keys"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    return (
        keys,
        np.column_stack(
            [np.bincount(indices, counts) for counts in _unpack_counts(requests)]
        ),
        indices,
    )


def _handle_shard_requests(requests: pa.Table) -> pa.Table:
    """Aggregate a shard's requests and build its responses. The lowest bit of a key marks a unigram."""
    keys, totals, key_indices = _aggregate_counts(requests)
    return _build_responses(requests, totals[key_indices], np.count_nonzero(keys & 1))


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_words: int = 0
) -> pa.Table:
    """Build one response per request with the corpus-wide counts. Only the first response carries ``n_words``."""
    bounds = np.append(0, np.cumsum(pc.binary_length(requests["keys"]).to_numpy() // 8))
    responses = requests.select(["sender", "node"]).append_column(
        "counts", pack(totals.ravel(), 2 * bounds)
    )
    return responses.append_column(
        "n_words", [n_words * (np.arange(len(requests)) == 0)]
    )


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    """Decode the counts into two rows: one for all documents and one for target documents."""
    return unpack(messages["counts"])[0].reshape(-1, 2).T.astype(float, order="C")


def _score_bundle(
    bundle: pa.Table, responses: pa.Table, corpus: _Corpus, settings: NgramSettings
) -> pa.Table:
    ngrams = _build_ngram_index(bundle, settings.order, corpus.route)
    lengths = bundle["lengths"][0].values.to_numpy()
    corpus_counts, target_counts = _unpack_counts(responses.sort_by("node"))
    doc_counts = [
        np.bincount(ids)[ids]
        for ids in (factorize_pairs(ngrams.owners, idx) for idx in ngrams.places)
    ]
    target_size = corpus.n_target_tokens - lengths[ngrams.owners] * ngrams.in_target
    scale = target_size / np.maximum(corpus.n_tokens - lengths[ngrams.owners], 1)

    def compute_entropy(
        totals: np.ndarray, is_member: np.ndarray | bool, weight: np.ndarray | float
    ) -> pa.Array:
        adjusted_counts = [
            (totals[idx] - counts * is_member) * weight
            for idx, counts in zip(ngrams.places, doc_counts)
        ]
        probs = (adjusted_counts[0] + 1) / (target_size + corpus.n_words)
        for context_len, (context_counts, counts) in enumerate(
            pairwise(adjusted_counts), 1
        ):
            smoothed = (counts + settings.smoothing * probs) / (
                np.roll(context_counts, 1) + settings.smoothing
            )
            probs = np.where(ngrams.depth >= context_len, smoothed, probs)
        bits = np.bincount(ngrams.owners, -np.log2(probs), len(lengths))
        return pa.array(bits / np.maximum(lengths, 1), mask=lengths == 0)

    return pa.table(
        {
            "id": bundle["ids"][0].values,
            "n_tokens": lengths,
            "is_target": bundle["targets"][0].values,
            "target_entropy": compute_entropy(target_counts, ngrams.in_target, 1.0),
            "background_entropy": compute_entropy(corpus_counts, True, scale),
        }
    )

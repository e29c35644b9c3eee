"""Temperature mixing: sample documents so that each source gets its target share of a token budget.

A source with share p of all tokens gets a weight proportional to p ** exponent. An exponent of 1 keeps the natural
distribution and 0 makes it uniform; the exponent that satisfies the ``MixtureConfig`` is found by bisection. Each
source's documents are hashed into blocks, every epoch reads the blocks in a different permutation, and the source is
cut off when its quota is exhausted. Only that cutoff is joined to the documents, so with few sources no text is
shuffled.

A null source is treated as a separate source. A null or negative token count is treated as 0; such a document is
sampled normally, unless its entire source has no tokens and therefore no weight. Rows with the same source and id,
including a null id, are sampled together. Documents are never split, so a source falls short of its quota by less than
the size of its next document. Empty input produces empty output.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foliopost.llm.columns import quoted_columns, unique_column_name
from foliopost.operators.hot_keys import running_total, skew_join
from foliopost.sinks.scratch import Scratch

# Sources are not collected to the driver, so each aggregation over them covers several bisection steps.
_PASSES, _HALVINGS_PER_PASS = 3, 8


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for the token budget and for how much to flatten the source distribution.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of all tokens. The distribution is flattened
    until its entropy reaches ``entropy`` times that of a uniform distribution, or until a source would be read more
    than ``max_epochs`` times, whichever comes first. The budget is capped at ``max_epochs`` times the corpus size.

    With ``from_natural``, ``entropy`` instead interpolates between the entropies of the natural and uniform
    distributions. Such a target flattens any corpus, even one that is already close to uniform.
    """

    budget_share: float = 0.8
    budget_tokens: int | None = None
    entropy: float = 0.98
    max_epochs: float = 2.0
    block_docs: int = 1024
    seed: int = 0
    from_natural: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError(
                f"entropy is a share of the greatest possible, not {self.entropy}"
            )
        if (
            min(self.budget_share, self.budget_tokens or 0) < 0
            or min(self.max_epochs, self.block_docs) <= 0
        ):
            raise ValueError(
                "the budget must not be negative, and max_epochs and block_docs must be positive"
            )


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row once for every time it is sampled. ``token_count`` gives a row's size.

    Adds or replaces the columns ``weight`` (the source's weight), ``epoch`` (zero-based) and ``position``. Sorting by
    ``position`` gives a training order in which the sources are evenly interleaved.
    """
    plans = plan_mixture(docs, token_count, config, id_col, source_col)
    docs = docs.drop("weight", "epoch", "position")
    origin_col = unique_column_name(docs, "origin")
    plan_col = unique_column_name(docs, "plan")
    plans = plans.select(col("origin").alias(origin_col), struct("*").alias(plan_col))
    docs_with_plan = skew_join(
        docs.withColumn(origin_col, _origin(source_col)), plans, [origin_col]
    )

    plan = col(plan_col)
    epoch = col("epoch")
    key = _shuffle_key(id_col, config)
    rank = _block_rank(key, plan.origin, plan.n_blocks, epoch, config)
    in_budget = (epoch < plan.full_epochs) | (
        struct(rank.alias("rank"), key.alias("key")) <= plan.cut
    )
    position = (
        (epoch + (rank + key / 2.0**64 + 0.5) / plan.n_blocks)
        * plan.n_tokens
        / greatest(plan.quota, lit(1))
    )
    return (
        docs_with_plan.withColumn("epoch", explode(sequence(lit(0), plan.full_epochs)))
        .filter(in_budget)
        .select(
            *quoted_columns(docs),
            plan.weight.alias("weight"),
            "epoch",
            position.alias("position"),
        )
    )


def plan_mixture(
    docs: DataFrame,
    token_count: Column,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the sampling plan: one row per source that has tokens, identified by ``origin.source``.

    Each row holds ``n_tokens``, ``exponent``, ``weight`` and the token ``quota``. The quota is filled by
    ``full_epochs`` complete epochs plus a partial epoch that ends at ``cut`` in a permutation of ``n_blocks`` blocks.
    """
    scratch = Scratch(docs.sparkSession)
    doc_sizes = scratch.keep(
        docs.groupBy(
            _origin(source_col).alias("origin"),
            _shuffle_key(id_col, config).alias("key"),
        ).agg(F.sum(greatest(token_count.cast("long"), lit(0))).alias("size"))
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        count("*").alias("n_docs"), F.sum("size").alias("n_tokens")
    )
    quotas = _compute_quotas(scratch.keep(source_totals.filter("n_tokens > 0")), config)

    rank = _block_rank(
        col("key"), col("origin"), col("n_blocks"), col("full_epochs"), config
    )
    last_epoch = skew_join(doc_sizes, quotas, ["origin"]).select(
        "origin",
        rank.alias("rank"),
        "key",
        "size",
        (col("quota") % col("n_tokens")).alias("left"),
    )
    cutoffs = (
        running_total(last_epoch, ["origin"], ["rank", "key"], col("rank"), col("size"))
        .filter("left > 0 AND before + size <= left")
        .groupBy("origin")
        .agg(F.max(struct("rank", "key")).alias("cut"))
    )
    return scratch.keep(quotas.join(cutoffs, "origin", "left"))


def _compute_quotas(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    n_sources, total = sources.agg(
        count("*"), coalesce(F.sum("n_tokens"), lit(1))
    ).first()
    requested_tokens = (
        config.budget_share * total
        if config.budget_tokens is None
        else config.budget_tokens
    )
    budget = min(requested_tokens, config.max_epochs * total)
    share = col("n_tokens") / total
    exponent, norm = (
        _bisect_exponent(sources, share, n_sources, budget / total, config)
        if n_sources
        else (1.0, 1.0)
    )
    weight = F.pow(share, exponent) / norm
    quota = least(F.round(weight * budget), col("n_tokens") * config.max_epochs).cast(
        "long"
    )
    n_blocks = F.pow(2.0, ceil(log2(ceil(col("n_docs") / config.block_docs)))).cast(
        "long"
    )
    quotas = sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": quota,
            "n_blocks": n_blocks,
        }
    )
    return quotas.withColumn("full_epochs", expr("int(quota div n_tokens)"))


def _bisect_exponent(
    sources: DataFrame,
    share: Column,
    n_sources: int,
    mean_epochs: float,
    config: MixtureConfig,
) -> tuple[float, float]:
    """Return the smallest exponent within the config's limits (1 if none is) and the sum of ``share ** exponent``."""
    base_entropy = (
        -sources.agg(F.sum(share * ln(share))).first()[0] if config.from_natural else 0
    )
    target_entropy = base_entropy + config.entropy * (
        math.log(n_sources) - base_entropy
    )

    def is_within_limits(candidate: Row) -> bool:
        entropy = (
            math.log(candidate.norm)
            - candidate.exponent * candidate.log_sum / candidate.norm
        )
        max_source_epochs = (
            mean_epochs * candidate.least ** (candidate.exponent - 1) / candidate.norm
        )
        return entropy <= target_entropy and max_source_epochs <= config.max_epochs

    low = 0.0
    high = 1.0
    n_steps = 1 << _HALVINGS_PER_PASS
    weight = F.pow(share, "exponent")
    for _ in range(_PASSES):
        candidates = sorted(
            sources.withColumn("step", explode(sequence(lit(1), lit(n_steps))))
            .withColumn("exponent", low + col("step") * ((high - low) / n_steps))
            .groupBy("exponent")
            .agg(
                F.sum(weight).alias("norm"),
                F.sum(weight * ln(share)).alias("log_sum"),
                F.min(share).alias("least"),
            )
            .collect()
        )
        first_valid = bisect_left(
            candidates, True, hi=n_steps - 1, key=is_within_limits
        )
        low = candidates[first_valid - 1].exponent if first_valid else low
        high = candidates[first_valid].exponent
    return high, candidates[first_valid].norm


def _origin(source_col: str) -> Column:
    # Structs with null fields compare equal, so this join key is null-safe and preserves rows with a null source.
    return struct(col(source_col).alias("source"))


def _shuffle_key(id_col: str, config: MixtureConfig) -> Column:
    """Return a seeded hash that determines a document's block and its position within that block."""
    return xxhash64(lit(config.seed), id_col)


def _block_rank(
    key: Column, origin: Column, n_blocks: Column, epoch: Column, config: MixtureConfig
) -> Column:
    """Return the rank of a document's block in an epoch.

    ``n_blocks`` is a power of two, so an odd stride visits each block exactly once.
    """
    stride, shift = (
        pmod(xxhash64(lit(config.seed), origin, epoch, lit(n)), n_blocks)
        for n in range(2)
    )
    return pmod(pmod(key, n_blocks) * stride.bitwiseOR(1) + shift, n_blocks)

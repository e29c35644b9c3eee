"""Infer each host's page template from equivalence classes of tokens.

A *token* is an element or text block in its structural role, and its *occurrence vector* holds its count on each of the
host's pages. Tokens that a template emits together have the same vector and form an equivalence class (Arasu and
Garcia-Molina, "Extracting structured data from web pages", 2003). A vector is represented by an XOR of hashes, which
supports partial aggregation, so a host's pages are never collected into one task.

A class is kept if it is frequent and contains markup; text that merely recurs forms text-only classes. Each token
references its parent element, which nests the classes into a template. All other page content fills template slots.

Versions of the same article also share text. Pages whose main content mostly appears on other pages therefore count as
a single article towards a text's support, and a text is part of the template only if it appears with enough distinct
articles.

A host's common tokens are stored in one row shared by all its pages. Rare tokens are listed per page, so rows stay
small regardless of how many layouts a host has, and no class is dropped.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    every,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch

# A slot is pooled (e.g. a rotating advert) if its texts appear on average in at least this many pages and articles.
_POOL_PAGES, _POOL_ARTICLES = 10, 2
# Minimum share of a host's pages for a common token. Caps the host's row at 50 times the tokens of an average page.
_COMMON_SHARE = 0.02

_PAGE_KEYS = ["host", "page"]


@dataclass(frozen=True)
class SupportConfig:
    """Minimum support: a class is frequent if it is on at least ``pages`` distinct pages, regardless of host size."""

    pages: int = 4


def infer_templates(
    pages: DataFrame, support: SupportConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``common`` template tokens per ``host`` and the ``rare`` ones per ``source`` that has any.

    ``pages`` has the columns ``host``, ``source`` (a key for host and markup), ``page`` (a hash shared by duplicates)
    and ``tokens``. Each token struct has ``token``, ``parent`` (the parent element's token, null for the root),
    ``is_text``, ``count``, ``position`` (of the first occurrence) and ``chars`` (prose length, null for text excluded
    by the markup). Other texts also have ``part``, the token of the enclosing article element or wrapper, as does that
    element itself.

    Texts that recur in a pooled slot are also included, with a null ``vector``.
    """
    scratch = Scratch(pages.sparkSession)
    pages = scratch.keep(pages)
    deduped = scratch.keep(
        pages.groupBy("host", "page").agg(F.max("tokens").alias("tokens"))
    )
    vectors = scratch.keep(
        _occurrence_vectors(
            deduped.join(
                scratch.keep(_flag_original_pages(deduped)), _PAGE_KEYS, "left"
            )
        )
    )
    frequent_tokens = vectors.filter(
        expr("if(is_text, n_articles, n_pages)") >= support.pages
    )
    classes = frequent_tokens.groupBy("host", "vector").agg(
        every("is_text").alias("only_text")
    )
    once_per_page = (col("n_uses") == col("n_pages")).alias("once")
    class_members = skew_join(
        frequent_tokens, classes.filter("NOT only_text"), ["host", "vector"]
    ).select(
        "host",
        "position",
        "token",
        "parent",
        "vector",
        "n_pages",
        once_per_page,
        "chars",
    )
    texts = vectors.filter("is_text")
    is_pool = (avg("n_pages") >= _POOL_PAGES) & (avg("n_articles") >= _POOL_ARTICLES)
    pools = (
        texts.groupBy("host", "parent").agg(is_pool.alias("is_pool")).filter("is_pool")
    )
    pooled_texts = skew_join(
        texts.filter("n_articles > 1 AND chars IS NOT NULL"),
        pools,
        ["host", "parent"],
        "left_semi",
    )
    template_tokens = class_members.unionByName(
        pooled_texts.select("host", "token", "n_pages"), allowMissingColumns=True
    )
    host_counts = vectors.filter("parent IS NULL").select(
        "host", col("n_pages").alias("host_pages")
    )
    entry = struct(*template_tokens.drop("host").columns).alias("entry")
    is_common = (col("n_pages") >= _COMMON_SHARE * col("host_pages")).alias("is_common")
    entries = scratch.keep(
        skew_join(template_tokens, host_counts, ["host"]).select(
            "host", "token", entry, is_common
        )
    )
    sorted_entries = sort_array(collect_set("entry"))
    common_tokens = (
        entries.filter("is_common").groupBy("host").agg(sorted_entries.alias("common"))
    )
    occurrences = pages.select("host", "source", explode("tokens.token").alias("token"))
    rare_tokens = skew_join(
        occurrences, entries.filter("NOT is_common"), ["host", "token"]
    )
    return scratch.keep(common_tokens), scratch.keep(
        rare_tokens.groupBy("source").agg(sorted_entries.alias("rare"))
    )


def _flag_original_pages(pages: DataFrame) -> DataFrame:
    """Compute ``is_original`` per page: whether most of its largest varying part is unique to that page.

    A part varies if one of its texts is missing from some pages with that part. A fixed notice of any length does not.
    """
    tokens = (
        pages.select(*_PAGE_KEYS, inline("tokens"))
        .filter("part IS NOT NULL")
        .drop("count")
    )
    repeated_tokens = tokens.groupBy("host", "token").count().filter("count > 1")
    n_pages = coalesce("count", lit(1))
    is_prose = col("is_text") & (col("chars") > 0)
    part_stats = (
        skew_join(tokens, repeated_tokens, ["host", "token"], "left")
        .groupBy(*_PAGE_KEYS, "part")
        .agg(
            F.sum(when(is_prose, col("chars"))).alias("size"),
            F.sum(when(is_prose & (n_pages == 1), col("chars"))).alias("own"),
            (F.min(when(is_prose, n_pages)) < greatest(F.max(n_pages), lit(2))).alias(
                "varies"
            ),
        )
    )
    largest = F.max(struct("size", "own"))
    return (
        part_stats.filter("varies")
        .groupBy(*_PAGE_KEYS)
        .agg((2 * largest.own > largest.size).alias("is_original"))
    )


def _occurrence_vectors(pages: DataFrame) -> DataFrame:
    """Compute each token's ``vector`` and statistics. ``n_articles`` counts all non-original pages as one article."""
    is_original = col("is_original").eqNullSafe(True)
    tokens = pages.select(*_PAGE_KEYS, "is_original", inline("tokens"))
    return tokens.groupBy("host", "token", "parent", "is_text").agg(
        bit_xor(xxhash64("page", "count")).alias("vector"),
        count("*").alias("n_pages"),
        (count_if(is_original) + bool_or(~is_original).cast("int")).alias("n_articles"),
        F.sum("count").alias("n_uses"),
        avg("position").alias("position"),
        avg("chars").alias("chars"),
    )


class Template:
    """A host's nested equivalence classes and pooled-text page counts, used to match its pages within a task."""

    def __init__(self, tokens: Sequence[Mapping] = ()) -> None:
        self.tokens = {
            entry["token"]: entry for entry in tokens if entry["vector"] is not None
        }
        self.pooled = {
            entry["token"]: entry for entry in tokens if entry["vector"] is None
        }
        self._members = defaultdict(list)
        self._nested = defaultdict(list)
        for token, entry in self.tokens.items():
            self._members[entry["vector"]].append(token)
        for vector, (first_token, *_) in self._members.items():
            parent = self.tokens.get(self.tokens[first_token]["parent"])
            self._nested[parent and parent["vector"]].append(vector)

    def extended(self, tokens: Sequence[Mapping]) -> "Template":
        """Return this template extended with additional classes and pooled texts."""
        return (
            Template([*self.tokens.values(), *self.pooled.values(), *tokens])
            if tokens
            else self
        )

    def match(self, positions: Mapping[int, int]) -> set[int]:
        """Return the page's tokens that match the template, given each token's first position on the page.

        Classes are visited top-down, and a class is valid if the page has all its tokens. A token matches if it is in
        template order relative to a neighbour, so a part that moves, such as an advert, doesn't invalidate the rest.
        """
        matched, stack = set(), list(self._nested[None])
        while stack:
            members = self._members[vector := stack.pop()]
            if all(token in positions for token in members):
                stack += self._nested[vector]
                matched.update(
                    *(
                        pair
                        for pair in pairwise(members)
                        if positions[pair[0]] < positions[pair[1]]
                    )
                )
        return matched

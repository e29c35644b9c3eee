"""Filter URLs by host and path rules, propagating block verdicts to a blocked page's aliases.

URLs are *aliases* if redirects or canonical links connect them, transitively and in either direction, including through
URLs that were never crawled. URLs that differ only in scheme, fragment, tracking parameters, default port or host case
normalize to the same alias. A rule that matches a URL directly always takes precedence. A URL with no matching rule is
blocked if at least one of its aliases is blocked by a rule and none is allowed by one; otherwise it is allowed.

A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null HTML yields no links. Rules
without a host or verdict are ignored, a null path is treated as empty, and allow wins ties between rules of equal
length. Each input row produces one output row, regardless of its length. Other columns are ignored, and empty input
produces an empty result.
"""

import html
import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from foliopost.llm.columns import (
    fold_case,
    null_to_empty,
    url_host,
    url_path,
    url_query,
)
from foliopost.llm.markup import parse_attributes, tokenize_html
from foliopost.operators.components import connected_components
from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch

# Query parameters that identify the traffic source and don't affect which page is served.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|msclkid)(=|$)|^$"
_REFRESH_TARGET_PATTERN = re.compile(r"""url\s*=\s*['"]?([^'"]*)""", re.IGNORECASE)
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w+;")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict``, ``alias_rule`` and ``alias_class`` of each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches URLs on its host or any subdomain
    by path prefix, and the longest match wins. ``links`` has ``source`` and ``target`` URLs, taken from
    ``extract_alias_links``, a crawler's redirects, or both. ``alias_rule`` names the deciding rule when the verdict is
    inherited from an alias, and aliases share the same ``alias_class``.
    """
    scratch = Scratch(pages.sparkSession)
    urls = pages.select(col(id_col).alias("id"), *_parse_url(url_col))
    has_hosts = (url_host("source") != "") & (url_host("target") != "")
    links = scratch.keep(links.select("source", "target").filter(has_hosts))
    components = connected_components(
        links.select(
            _normalize_url("source").alias("a"), _normalize_url("target").alias("b")
        )
    )

    link_urls = links.select(explode(array("source", "target")).alias("url")).select(
        *_parse_url("url")
    )
    with_rules = _match_rules(
        scratch.keep(urls.drop("id").union(link_urls).filter("host != ''").distinct()),
        rules,
    )
    with_leaders = skew_join(
        with_rules, components.toDF("alias", "leader"), ["alias"], "left"
    )
    with_classes = scratch.keep(
        with_leaders.withColumn("alias_class", coalesce("leader", "alias")).drop(
            "leader"
        )
    )
    precedence = struct(col("verdict") == "allow", "verdict", "rule")
    class_rules = (
        with_classes.filter("rule IS NOT NULL")
        .groupBy("alias_class")
        .agg(F.max(precedence).alias("inherited"))
    )
    verdicts = skew_join(with_classes, class_rules, ["alias_class"], "left")
    return skew_join(urls, verdicts, ["host", "path", "alias"], "left").select(
        col("id").alias(id_col),
        *("host", "path", "rule"),
        coalesce("verdict", "inherited.verdict", lit("allow")).alias("verdict"),
        when(col("rule").isNull(), col("inherited.rule")).alias("alias_rule"),
        "alias_class",
    )


def extract_alias_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract canonical links and meta refresh redirects from each page's HTML as ``source`` and ``target`` URLs."""

    @arrow_udf("array<string>")
    def extract_targets(urls: pa.Array, html_docs: pa.Array) -> pa.Array:
        page_targets = [
            list(_iter_link_targets(url.as_py(), markup.as_py()))
            for url, markup in zip(urls, html_docs)
        ]
        return pa.array(page_targets, pa.list_(pa.string()))

    candidates = pages.filter(
        col(url_col).isNotNull() & col(html_col).rlike("(?i)canonical|refresh")
    )
    targets = extract_targets(make_valid_utf8(url_col), make_valid_utf8(html_col))
    return candidates.select(
        col(url_col).alias("source"), explode(targets).alias("target")
    )


def _iter_link_targets(url: str, markup: str) -> Iterator[str]:
    for is_end_tag, tag, raw_attributes, _ in tokenize_html(markup):
        if is_end_tag or tag not in ("base", "link", "meta"):
            continue
        attributes = parse_attributes(raw_attributes)
        is_refresh = attributes.get("http-equiv", "").lower() == "refresh"
        refresh_match = is_refresh and _REFRESH_TARGET_PATTERN.search(
            attributes.get("content", "")
        )
        target = _HTML_ENTITY_PATTERN.sub(
            lambda m: html.unescape(m[0]),
            refresh_match[1] if refresh_match else attributes.get("href", ""),
        )
        with suppress(ValueError):
            if tag == "base":
                url = urljoin(url, target.strip())
            elif target.strip() and (
                refresh_match
                or "canonical" in attributes.get("rel", "").lower().split()
            ):
                yield urljoin(url, target.strip())


def _parse_url(url_col: str) -> list[Column]:
    return [
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        _normalize_url(url_col).alias("alias"),
    ]


def _normalize_url(url_col: str) -> Column:
    host = regexp_replace(url_host(url_col), r"\.?(:80|:443)?$", "")
    path = nullif(url_path(url_col), lit(""))
    query = array_join(
        sort_array(
            F.filter(
                split(url_query(url_col), "&"),
                lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return concat_ws(
        "?", concat(host, coalesce(path, lit("/"))), nullif(query, lit(""))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict`` to distinct URLs. Equi-joins scale to any number of rules."""
    normalized = rules.select(
        fold_case("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    rules = Scratch(urls.sparkSession).keep(
        normalized.filter("domain != '' AND verdict IN ('allow', 'block')").distinct()
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()

    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = skew_join(
        urls.withColumn("domain", explode(domains)), prefix_lengths, ["domain"]
    )
    matches = skew_join(
        candidates.withColumn("prefix", left("path", "length")),
        rules,
        ["domain", "prefix"],
    )
    rule_name = concat("domain", "prefix")
    best_rule = F.max(
        struct(
            length(rule_name),
            col("verdict") == "allow",
            rule_name.alias("rule"),
            "verdict",
        )
    )
    best_matches = matches.groupBy(*urls.columns).agg(best_rule.alias("winner"))
    return urls.join(best_matches, urls.columns, "left").select(
        *urls.columns, "winner.rule", "winner.verdict"
    )

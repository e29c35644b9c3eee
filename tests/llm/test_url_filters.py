"""Tests for URL rule matching and block propagation to aliases. All hosts are synthetic."""

import random
from collections import Counter
from itertools import pairwise

from foliopost.llm.queries import URL_RULES, url_verdicts
from foliopost.llm.url_filters import extract_alias_links, filter_urls
from tests.llm.corpus import LONG_TEXT, documents, read_sample_rows
from tests.support import collect_tuples


def reference_rule_match(url):
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host = host_and_path.partition("/")[0]
    host, path = host.encode().lower().decode(), host_and_path[len(host) :]
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def collect_verdicts(spark, urls, rules, links):
    pages = documents(spark, list(enumerate(urls)), "page_id url")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    result = filter_urls(
        pages, rules, spark.createDataFrame(links, "source string, target string")
    )
    return collect_tuples(result.orderBy("page_id"), "verdict", "rule", "alias_rule")


def test_longest_matching_rule_takes_precedence(spark, samples, tmp_path):
    urls = [url for (url,) in read_sample_rows(samples / "sf0.01", "pages", "url")] + [
        *(None, None, "", "example.net/en/", "://", "x://net/"),
        *("http://c.net", "http://internet/", "http://a.net?/en/"),
        *(
            "HTTP://WWW.Example.NET/en/x#y",
            "http://example.net/EN/",
            "http://notexample.net/en/",
            "http://É.org/fr/\n",
        ),
        *(
            "http://a.net:8080/",
            "http://example.com/de",
            "a?u=http://b.net/c://d",
            "http://a.net/" + LONG_TEXT,
        ),
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (None, urls[0], "")
    ] * 2
    documents(spark, rows, "page_id url html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = collect_tuples(
        url_verdicts(spark, str(tmp_path)), "page_id", "host", "path", "rule", "verdict"
    )
    assert Counter(result) == Counter(
        (page_id, *reference_rule_match(url)) for page_id, url, _ in rows
    )


def test_block_propagates_to_aliases_through_chains_cycles_and_uncrawled_urls(spark):
    hops = [f"http://hop{i}.test/" for i in range(30)]
    links = [
        *pairwise([*hops, hops[0]]),
        (hops[9], "http://cdn.bad.test/x"),
        ("http://mirror.test/?a=1&b=2", hops[20]),
    ]
    links += [(None, hops[0]), ("no url", hops[0]), ("http://lone.test/", "no url")]
    urls = [
        hops[0],
        "https://MIRROR.test:443?b=2&utm_source=feed&a=1#top",
        "http://mirror.test/",
        "http://lone.test/",
    ]
    expected = [("block", None, "bad.test/")] * 2 + [("allow", None, None)] * 3
    assert (
        collect_verdicts(spark, [*urls, "no url"], [("bad.test", "/", "block")], links)
        == expected
    )


def test_distributed_graph_contraction_matches_reference_verdicts(spark, monkeypatch):
    monkeypatch.setattr("foliopost.operators.components.LAST_STEP_EDGES", 0)
    rng = random.Random(13)
    host_verdicts = {"bad": "block", "good": "allow", "other": None}
    hosts = rng.choices(list(host_verdicts), [8, 1, 60], k=300)
    direct_verdicts = {
        f"http://{host}.test/{i}": host_verdicts[host] for i, host in enumerate(hosts)
    }
    urls = list(direct_verdicts)
    links = [(url, urls[0]) for url in urls[:100]] + [
        tuple(rng.sample(urls[100:], 2)) for _ in range(90)
    ]
    aliases = {url: {url} for url in urls}
    for source, target in links:
        aliases.update(
            dict.fromkeys(component := aliases[source] | aliases[target], component)
        )
    inherited_verdicts = {
        url: min(filter(None, map(direct_verdicts.get, aliases[url])), default="allow")
        for url in urls
    }
    result = collect_verdicts(
        spark, urls, [("bad.test", "/", "block"), ("good.test", "/", "allow")], links
    )
    assert [verdict for verdict, *_ in result] == [
        direct_verdicts[url] or inherited_verdicts[url] for url in urls
    ]
    assert ("block", None, "bad.test/") in result


def test_explicit_allow_takes_precedence(spark):
    rules = [
        ("Bad.test", None, "block"),
        ("good.test", "/", "allow"),
        ("good.test", "/", "block"),
    ]
    rules += [(None, "/", "block"), ("other.test", "/", None)]
    urls = ["http://bad.test/", "http://good.test/", "http://other.test/"]
    expected = [
        ("block", "bad.test", None),
        ("allow", "good.test/", None),
        ("allow", None, "good.test/"),
    ]
    assert (
        collect_verdicts(spark, urls, rules, [(urls[0], urls[1]), (urls[2], urls[0])])
        == expected
    )


def test_extracts_canonical_links_and_redirects(spark):
    html_heads = [
        "<LINK href='../b?x=1&amp;copy=2' REL='Canonical'>",
        '<meta content="0; URL=//moved.test/" http-equiv="Refresh">',
        '<base href="http://base.test/dir/"><link rel=canonical href=c>',
        '<!-- <link rel="canonical" href="/no"> --><link rel="icon" href="/no"><link rel="canonical" href="http://[">',
        None,
    ]
    pages = documents(
        spark,
        [(1, "http://a.test/one/two/a", head) for head in html_heads],
        "page_id url html",
    )
    targets = [
        "http://a.test/one/b?x=1&copy=2",
        "http://base.test/dir/c",
        "http://moved.test/",
    ]
    assert sorted(collect_tuples(extract_alias_links(pages))) == [
        ("http://a.test/one/two/a", target) for target in targets
    ]


def test_query_follows_alias_links_in_page_html(spark, tmp_path):
    redirect_tag = '<meta http-equiv=refresh content="0;url={}">'.format
    canonical_tag = "<link rel=canonical href={}>".format
    pages = [
        ("http://short.test/", redirect_tag("http://mirror.test/a"), "block", "net/"),
        ("http://mirror.test/a", canonical_tag("//bad.net/a"), "block", "net/"),
        (
            "http://other.test/",
            redirect_tag("//bad.net/b") + canonical_tag("//example.net/en/b"),
            "allow",
            "example.net/en/",
        ),
        ("http://a.org/fr/", canonical_tag("//bad.net/c"), "allow", None),
        ("http://lone.test/", canonical_tag("/home"), "allow", None),
    ]
    rows = [(page_id, *page[:2]) for page_id, page in enumerate(pages)]
    documents(spark, rows, "page_id url html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = url_verdicts(spark, str(tmp_path)).orderBy("page_id")
    assert collect_tuples(result, "verdict", "alias_rule") == [
        page[2:] for page in pages
    ]


def test_empty_tables(spark):
    assert collect_verdicts(spark, [], [], []) == []
    assert collect_verdicts(spark, ["http://a.test/"], [], []) == [
        ("allow", None, None)
    ]

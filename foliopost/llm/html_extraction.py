"""Extract the main text of web pages by inferring each host's template and taking the content of its largest slot.

Pages are read twice: once to produce the tokens from which ``page_templates`` infers the templates, and once to match
each page against its host's template. Static template text is removed, along with anything the markup identifies as
boilerplate, such as menus, ads and comments. Hosts with too few pages for a template rely on the markup alone. Text
that recurs alongside different articles, in a slot with few distinct values, is removed as a rotating ad.

Null or empty HTML produces empty text, and pages are parsed in full regardless of length. Ties go to the first slot.
Pages without a host have no template. Each input row produces one output row. Duplicates and revisions of an article
count once during template inference, so they aren't mistaken for template text. Other columns are ignored, and empty
input produces empty output.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from foliopost.llm.article import Page
from foliopost.llm.columns import null_to_empty, url_host
from foliopost.llm.page_templates import SupportConfig, Template, infer_templates
from foliopost.llm.words import limit_arrow_batch_size, slice_texts
from foliopost.operators.hot_keys import split_by_key_hash, skew_join

_TEMPLATE_CACHE_SIZE = 256
_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "is_text": pa.bool_(),
        "count": pa.int32(),
        "position": pa.int32(),
        "chars": pa.int32(),
        "part": pa.int64(),
    }
)
_PAGE_TOKENS_TYPE = pa.struct({"page": pa.int64(), "tokens": pa.list_(_TOKEN_TYPE)})


def extract_main_text(
    pages: DataFrame,
    config: SupportConfig = SupportConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL and ``text``: its blocks in order, with entities decoded and whitespace collapsed."""
    limit_arrow_batch_size(pages.sparkSession)
    markup = make_valid_utf8(null_to_empty(html_col))
    keyed_pages = pages.select(id_col, url_col, url_host(url_col), markup).toDF(
        "id", "url", "host", "html"
    )
    keyed_pages = keyed_pages.withColumn(
        "source", concat_ws(" ", "host", xxhash64("html"))
    )
    common, rare = infer_templates(
        tokenize_pages(keyed_pages.where("host != ''")), config
    )
    with_rare, without_rare = split_by_key_hash(
        keyed_pages, rare.select("source"), "source"
    )
    # Avoid a broadcast join: rare tokens repeat across pages, so the table is far larger in memory than on disk.
    with_rare = skew_join(with_rare, rare.hint("merge"), ["source"], "left")
    joined = skew_join(
        without_rare.unionByName(with_rare, allowMissingColumns=True),
        common,
        ["host"],
        "left",
    )
    text = arrow_udf(_extract_text_batches, "string")("host", "html", "common", "rare")
    return joined.select(
        col("id").alias(id_col), col("url").alias(url_col), text.alias("text")
    )


def tokenize_pages(pages: DataFrame) -> DataFrame:
    """Tokenize pages with ``host``, ``source`` and ``html`` columns into the input for ``infer_templates``."""

    @arrow_udf(from_arrow_type(_PAGE_TOKENS_TYPE))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_values in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch)
        ):
            parsed = (Page(html.as_py(), Template()) for html in html_values)
            yield pa.array(
                [(page.identity(), page.tokens()) for page in parsed], _PAGE_TOKENS_TYPE
            )

    return pages.select("host", "source", tokenize("html").alias("parsed")).select(
        "host", "source", "parsed.*"
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    template_cache = {}

    def extract_text(
        host: str, markup: str, common: pa.ListScalar, rare: pa.ListScalar
    ) -> str:
        if host not in template_cache:
            if len(template_cache) >= _TEMPLATE_CACHE_SIZE:
                template_cache.clear()
            template_cache[host] = Template(common.as_py() or ())
        return Page(
            markup, template_cache[host].extended(rare.as_py() or ())
        ).main_text()

    for hosts, html_values, common, rare in batches:
        for chunk in slice_texts(html_values):
            texts = map(
                extract_text,
                hosts[chunk].to_pylist(),
                html_values[chunk].to_pylist(),
                common[chunk],
                rare[chunk],
            )
            yield pa.array(texts, pa.string())

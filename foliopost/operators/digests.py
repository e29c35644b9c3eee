"""Group joined rows into one digest per investor.

An *item* is a due row joined to one of its client's rows. A digest orders its items by ``client_pos``, then
``row_pos``. Items are counted before they are collected. Regular digests need a single shuffle. Oversized digests are
sorted, numbered and rendered across the cluster in *chunks* of bounded size, which don't affect the final result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    assert_true,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    floor,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)

from foliopost.functions.text import is_filled
from foliopost.operators.hot_keys import running_total, skew_join
from foliopost.operators.joins import INVESTOR_KEYS
from foliopost.sinks.scratch import Scratch, checkpoint

# Maximum number of items collected into one array (roughly 10 MB).
CHUNK_ITEMS = 100_000

# Maximum size of a digest's text. Spark limits a row to 2 GB, and the rest of the message needs room too.
MAX_TEXT_BYTES = 1_500_000_000

_ITEM_ORDER = ("client_pos", "row_pos")

FragmentRenderer = Callable[[Column, Column], Column]


def count_items_per_investor(
    items: DataFrame, keys: Sequence[str] = INVESTOR_KEYS
) -> DataFrame:
    """Return ``n_items`` for each investor with a non-blank name."""
    return (
        items.filter(is_filled("investor"))
        .groupBy(*keys)
        .agg(count("*").alias("n_items"))
    )


def assign_investor_cohorts(counts: DataFrame) -> DataFrame:
    """Add ``cohort``: ``single`` for one item, ``multiple`` for more."""
    return counts.withColumn(
        "cohort", when(col("n_items") == 1, "single").otherwise("multiple")
    )


def distinct_investors(df: DataFrame, keys: Sequence[str] = INVESTOR_KEYS) -> DataFrame:
    """Return one row per named investor, with ``has_email`` set if any of their rows has an email address."""
    return (
        df.filter(is_filled("investor"))
        .groupBy(*keys)
        .agg(bool_or(is_filled("email")).alias("has_email"))
    )


def last_recipient() -> Column:
    """Return an aggregate expression for the email address of a digest's last item."""
    return max_by("email", "client_pos")


def collect_items(
    items: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Collect each digest's items into chunks of at most ``CHUNK_ITEMS``.

    In the result, ``items`` is a sorted array of structs of ``client_pos``, ``row_pos`` and ``fields``. ``before`` is
    the chunk's item offset, ``n_items`` is the digest's total, and ``is_whole`` marks single-chunk digests.

    Digest sizes are computed eagerly. Pass ``sizes`` (the keys and ``n_items``) if that is cheaper than counting the
    items. It may overestimate but must never underestimate.
    """
    items = items.select(*keys, *_ITEM_ORDER, *fields)
    sorted_items = sort_array(collect_list(struct(*_ITEM_ORDER, *fields))).alias(
        "items"
    )

    def collect_unchunked(df: DataFrame) -> DataFrame:
        return _as_single_chunks(df.groupBy(*keys).agg(sorted_items))

    def collect_chunked(df: DataFrame) -> DataFrame:
        # Range bounds are sampled, so checkpoint each row's partition id before it is read more than once.
        partitioned = checkpoint(
            df.repartitionByRange(*keys, *_ITEM_ORDER).withColumn(
                "range", spark_partition_id()
            )
        )
        numbered = running_total(partitioned, keys, _ITEM_ORDER, col("range"), lit(1))
        chunk_start = (col("before") - col("before") % CHUNK_ITEMS).alias("before")
        chunks = numbered.groupBy(
            *keys, chunk_start, col("overall").alias("n_items")
        ).agg(sorted_items)
        return chunks.withColumn("is_whole", lit(False))

    sizes = (
        items.groupBy(*keys).agg(count("*").alias("n_items"))
        if sizes is None
        else sizes
    )
    oversized_keys = checkpoint(
        sizes.filter(col("n_items") > CHUNK_ITEMS).select(*keys)
    )
    if oversized_keys.isEmpty():
        return collect_unchunked(items)
    oversized_keys = Scratch(items.sparkSession).keep(oversized_keys)
    regular_items, oversized_items = (
        skew_join(items, oversized_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return collect_unchunked(regular_items).unionByName(
        collect_chunked(oversized_items)
    )


def collect_single_items(
    items: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return chunks for digests with exactly one item. Items of larger digests are counted but never collected."""
    single_item = array(
        struct(*(any_value(name).alias(name) for name in (*_ITEM_ORDER, *fields)))
    )
    digests = items.groupBy(*keys).agg(
        single_item.alias("items"), count("*").alias("n_items")
    )
    return _as_single_chunks(digests.filter(col("n_items") == 1))


def number_items(
    items: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per item, with its one-based ``item_no`` within the digest and the digest's ``n_items``."""
    exploded = collect_items(items, keys, fields).select(
        "*", posexplode("items").alias("index", "item")
    )
    item_no = col("before") + col("index") + 1
    return exploded.select(*keys, "n_items", item_no.alias("item_no"), "item.*")


def paginate(chunks: DataFrame, max_items: int) -> DataFrame:
    """Split chunks at page boundaries, every ``max_items`` items, and add the one-based page number as ``part``."""
    if max_items < 1:
        raise ValueError(f"a page must hold at least one item, not {max_items}")
    chunk_start = col("before")
    page_no = col("part")
    chunk_end = chunk_start + size("items")
    paged = chunks.withColumn(
        "part",
        explode(
            sequence(floor(chunk_start / max_items) + 1, ceil(chunk_end / max_items))
        ),
    )
    start = greatest(chunk_start, (page_no - 1) * max_items)
    end = least(chunk_end, page_no * max_items)
    page_items = F.slice(
        "items", (start - chunk_start + 1).cast("int"), (end - start).cast("int")
    )
    return paged.withColumns({"items": page_items, "before": start})


def concat_items(
    chunks: DataFrame,
    keys: Sequence[str],
    render: FragmentRenderer,
    separator: str = "",
    listed: Sequence[str] = (),
) -> DataFrame:
    """Return one row per digest, with its concatenated ``text``, ``n_items`` and ``first`` and ``last`` items.

    ``render`` converts an item and its number to text. Chunks are rendered before the shuffle, so the task that builds
    an oversized digest's row only has to concatenate them. Each field in ``listed`` is returned as an array with one
    element per item.

    Text larger than ``MAX_TEXT_BYTES`` can't be stored in one value, so the job fails before aggregating it, with an
    error that identifies the digest.
    """
    fragments = transform(
        "items", lambda item, index: render(item, col("before") + index + 1)
    )
    rendered_chunks = chunks.select(
        *keys,
        "is_whole",
        "before",
        array_join(fragments, separator).alias("text"),
        size("items").cast("long").alias("n_items"),
        element_at("items", 1).alias("first"),
        element_at("items", -1).alias("last"),
        *(f"items.{name}" for name in listed),
    )
    sorted_chunks = sort_array(collect_list(struct("before", "text", *listed)))
    error_message = format_string(
        "digest %s is too long for one message; set max_items", to_json(struct(*keys))
    )
    merged_digests = (
        rendered_chunks.filter(~col("is_whole"))
        .withColumn(
            "n_bytes", F.sum(octet_length("text")).over(Window.partitionBy(*keys))
        )
        .filter(isnull(assert_true(col("n_bytes") <= MAX_TEXT_BYTES, error_message)))
        .groupBy(*keys)
        .agg(
            array_join(sorted_chunks["text"], separator).alias("text"),
            F.sum("n_items").alias("n_items"),
            min_by("first", "before").alias("first"),
            max_by("last", "before").alias("last"),
            *(flatten(sorted_chunks[name]).alias(name) for name in listed),
        )
    )
    return (
        rendered_chunks.filter("is_whole")
        .drop("is_whole", "before")
        .unionByName(merged_digests)
    )


def _as_single_chunks(digests: DataFrame) -> DataFrame:
    chunk_cols = {
        "before": lit(0).cast("long"),
        "n_items": size("items").cast("long"),
        "is_whole": lit(True),
    }
    return digests.withColumns(chunk_cols)

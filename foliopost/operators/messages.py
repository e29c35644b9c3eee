"""Build addressed confirmation messages from due rows."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    count,
    lit,
    sha2,
    when,
)

from foliopost.book import ReportTables
from foliopost.functions.amounts import total
from foliopost.functions.html import render_template
from foliopost.functions.text import ColumnOrName
from foliopost.operators.digests import (
    collect_items,
    concat_items,
    last_recipient,
    paginate,
    collect_single_items,
)
from foliopost.operators.hot_keys import renumber_rows
from foliopost.operators.joins import (
    CLIENT,
    INVESTOR_KEYS,
    get_latest_contacts,
    has_contact,
    join_clients,
    drop_missing_client_codes,
)
from foliopost.operators.selection import (
    LEDGER_KEYS,
    get_due_rows,
    get_last_row_per_key,
    get_due_candidates,
)
from foliopost.run import Run
from foliopost.templates import KINDS, Templates, template_text_by_kind

# The client code is part of the key, so two clients who share a name never see each other's investments.
MESSAGE_KEYS = (*INVESTOR_KEYS, "product")
MESSAGE_KEYS_BY_NAME = ("account", "investor", "product")

ITEM_FIELDS = ("scheme", "start_date", "amount_text")


def message_keys(run: Run) -> Sequence[str]:
    """Return the key columns that the run uses to group items into messages."""
    return MESSAGE_KEYS_BY_NAME if run.group_by == "name" else MESSAGE_KEYS


def message_kind() -> Column:
    """Derive the message kind from a digest's ``product`` and ``n_items``."""
    return (
        when(col("product") == "lumpsum", "lumpsum")
        .when(col("n_items") == 1, "sip_single")
        .otherwise("sip_digest")
    )


def message_product() -> Column:
    """Derive the product from a message's ``kind``."""
    return when(col("kind") == "lumpsum", "lumpsum").otherwise("sip")


def message_id(*scope_cols: ColumnOrName, keys: Sequence[str] = MESSAGE_KEYS) -> Column:
    """Build a deterministic ID from the message's keys, its kind and ``scope_cols``, such as the run date."""
    return sha2(
        concat_ws(":", *(key for key in keys if key != "product"), "kind", *scope_cols),
        256,
    )


def join_mailable_clients(clients: DataFrame, due_rows: DataFrame) -> DataFrame:
    """Join each due row to every matching client row that has a name and an email address."""
    return join_clients(clients.filter(has_contact()), due_rows)


def get_run_items(tables: ReportTables, run: Run) -> DataFrame:
    """Return the message items for one run."""
    return join_mailable_clients(tables.clients, get_due_rows(tables, run))


def get_deduplicated_items(clients: DataFrame, due_rows: DataFrame) -> DataFrame:
    """Return the latest record per due order or registration, joined to its client's last row with name and email."""
    return get_last_row_per_key(
        join_clients(get_latest_contacts(clients), due_rows),
        LEDGER_KEYS,
        ["received_at", "row_pos"],
    )


def render_item(templates: Templates, item: Column, number: Column) -> Column:
    """Render a struct of ``ITEM_FIELDS`` as HTML, using the template for the row's ``kind``."""
    values = {
        "n": number,
        "scheme": item["scheme"],
        "start_date": item["start_date"],
        "amount": item["amount_text"],
    }
    return template_text_by_kind(
        templates, lambda t: render_template(t.item_html, investor="investor", **values)
    )


def count_digest_items(
    clients: DataFrame, due_rows: DataFrame, keys: Sequence[str] = MESSAGE_KEYS
) -> DataFrame:
    """Return the keys and ``n_items`` of each digest that ``join_mailable_clients`` would produce.

    Uses per-client counts to avoid the row-level join.
    """
    client_counts = (
        drop_missing_client_codes(clients)
        .filter(has_contact())
        .groupBy(*INVESTOR_KEYS)
        .agg(count("*").alias("n_listings"))
    )
    due_counts = due_rows.groupBy(
        *CLIENT, *(key for key in keys if key not in INVESTOR_KEYS)
    ).agg(count("*").alias("n_rows"))
    sizes = join_clients(client_counts, due_counts).select(
        *keys, (col("n_listings") * col("n_rows")).alias("n_items")
    )
    return (
        sizes
        if "ucc" in keys
        else sizes.groupBy(*keys).agg(F.sum("n_items").alias("n_items"))
    )


def compose_run_messages(
    tables: ReportTables,
    run: Run,
    templates: Templates,
    product: str | None = None,
    keys: Sequence[str] = MESSAGE_KEYS,
    listed: Sequence[str] = (),
) -> DataFrame:
    """Build a run's messages with ``compose_messages``, optionally for a single product.

    Include ``code`` in ``listed`` to collect the items' client codes.
    """
    due_rows, candidates = get_due_rows(tables, run).withColumn(
        "code", col("ucc")
    ), get_due_candidates(tables, run)
    if product:
        due_rows, candidates = (
            df.filter(col("product") == product) for df in (due_rows, candidates)
        )
    sizes = count_digest_items(tables.clients, candidates, keys)
    return compose_messages(
        join_mailable_clients(tables.clients, due_rows),
        templates,
        keys,
        run.max_items,
        listed,
        sizes,
    )


def compose_messages(
    items: DataFrame,
    templates: Templates,
    keys: Sequence[str] = MESSAGE_KEYS,
    max_items: int | None = None,
    listed: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Render one message per digest, using the email address of its last item.

    The result has the keys, ``kind``, ``from_address``, ``to_address``, ``subject``, ``body_html``, ``n_items``, the
    minimum ``client_pos``, and the ``listed`` item columns as in ``concat_items``. If ``ucc`` is not a key, it is taken
    from the last item. Digests longer than ``max_items`` are split into multiple messages, numbered by ``part``.
    """
    code_cols = [] if "ucc" in keys else ["ucc"]
    chunks = collect_items(
        items, keys, [*ITEM_FIELDS, "email", *code_cols, *listed], sizes
    )
    return _render_messages(chunks, templates, keys, max_items, listed)


def compose_single_messages(items: DataFrame, templates: Templates) -> DataFrame:
    """Render only the messages from ``compose_messages`` that have exactly one item."""
    return _render_messages(
        collect_single_items(items, MESSAGE_KEYS, [*ITEM_FIELDS, "email"]),
        templates,
        MESSAGE_KEYS,
    )


def _render_messages(
    chunks: DataFrame,
    templates: Templates,
    keys: Sequence[str],
    max_items: int | None = None,
    listed: Sequence[str] = (),
) -> DataFrame:
    chunks = chunks.withColumn("kind", message_kind())
    if max_items is not None:
        chunks = paginate(chunks, max_items)
        keys = [*keys, "part"]
    digests = concat_items(
        chunks, [*keys, "kind"], partial(render_item, templates), listed=listed
    )
    greeting = template_text_by_kind(
        templates, lambda t: render_template(t.greeting_html, investor="investor")
    )
    closing = template_text_by_kind(
        templates, lambda t: render_template(t.closing_html, investor="investor")
    )
    return digests.select(
        *keys,
        *([] if "ucc" in keys else ["last.ucc"]),
        "kind",
        template_text_by_kind(
            templates, lambda t: f"{t.sender_name} <{t.sender_address}>"
        ).alias("from_address"),
        col("last.email").alias("to_address"),
        template_text_by_kind(templates, lambda t: t.subject).alias("subject"),
        concat(greeting, "text", closing).alias("body_html"),
        "n_items",
        "first.client_pos",
        *listed,
    )


def count_messages(
    clients: DataFrame, due_rows: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return counts and totals for each message that ``compose_messages`` would produce, without rendering it.

    Both sides are pre-aggregated to avoid the row-level join. ``client_pos`` and ``last_pos`` are the first and last
    client row positions, and ``total`` sums the item amounts. ``scope`` lists additional join keys in both tables.
    """
    recipients = (
        clients.filter(has_contact())
        .groupBy(*scope, *INVESTOR_KEYS)
        .agg(
            count("*").alias("n_listings"),
            F.min("client_pos").alias("client_pos"),
            F.max("client_pos").alias("last_pos"),
            last_recipient().alias("to_address"),
        )
    )
    due_totals = due_rows.groupBy(*scope, *CLIENT, "product").agg(
        count("*").alias("n_items"), total("amount").alias("total")
    )
    scaled_metrics = {
        name: col(name) * col("n_listings") for name in ("n_items", "total")
    }
    message_stats = (
        join_clients(recipients, due_totals, [*scope, *CLIENT])
        .withColumns(scaled_metrics)
        .drop("n_listings")
    )
    return message_stats.withColumn("kind", message_kind())


def union_messages(*dfs: DataFrame) -> DataFrame:
    """Union message DataFrames for one outbox, without deduplicating investors that appear in several of them."""
    return reduce(DataFrame.unionByName, dfs)


def add_send_order(messages: DataFrame) -> DataFrame:
    """Add a 1-based ``send_no`` per account.

    Messages are ordered by kind (single SIPs, SIP digests, lump sums), then by item count descending, then by client
    position. The pages of a long digest are ordered by ``part``.
    """
    tiebreakers = [name for name in ("part", "message_id") if name in messages.columns]
    order = [
        array_position(lit(list(KINDS)), col("kind")),
        -col("n_items"),
        "client_pos",
    ]
    return renumber_rows(
        messages, ["account"], order, name="send_no", start=1, ties=tiebreakers
    )

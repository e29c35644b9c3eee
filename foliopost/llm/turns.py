"""Sort and validate conversation turns, and collect them into blocks of bounded size.

Turns are sorted by turn number, nulls first, with ties broken by role and then text. Turns are counted before they are
collected. A conversation that fits in one block needs a single shuffle; a longer one uses a distributed sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    try_subtract,
    when,
)

from foliopost.llm.columns import null_to_empty
from foliopost.operators.hot_keys import running_total, skew_join, with_adjacent_row
from foliopost.sinks.scratch import Scratch

FAULTS = ("blank", "duplicate", "truncated")

# ASCII whitespace, punctuation that ends a complete text, and allowed role transitions as pairs of role initials.
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TERMINAL_PUNCTUATION = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SORT_COLUMNS = ("turn", "role", "text")


def conform_turns(
    df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    """Select ``talk``, ``turn``, ``role`` and ``text``. ``talk`` wraps the id in a struct so null ids still join."""
    conversation_key = struct(col(id_col).alias("id"))
    return df.select(
        conversation_key,
        col(turn_col).cast("long"),
        null_to_empty(role_col),
        null_to_empty(text_col),
    ).toDF("talk", *_SORT_COLUMNS)


def collect_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect the validated ``turns`` of each ``talk`` into an array. Use only for conversations known to be short."""
    turn_window = Window.partitionBy("talk").orderBy(*_SORT_COLUMNS)
    numbered = turns.withColumns(
        {
            "place": row_number().over(turn_window),
            "previous": lag(struct("turn", "role")).over(turn_window),
        }
    )
    with_first_pos = numbered.withColumn(
        "first_place", F.min("place").over(Window.partitionBy("talk", "role", "text"))
    )
    return with_first_pos.groupBy("talk").agg(_collect_validated_turns())


def split_into_blocks(turns: DataFrame, size: int, scratch: Scratch) -> DataFrame:
    """Split conversations of any length into blocks of at most ``size`` validated turns.

    Returns ``talk``, a zero-based ``block``, ``is_last`` and ``turns``.
    """
    # The last key spreads out even identical rows. Range bounds are sampled, so materialize each row's partition id.
    partitioned = turns.withColumn("range", spark_partition_id()).repartitionByRange(
        "talk", *_SORT_COLUMNS, "range"
    )
    partitioned = scratch.keep(partitioned.withColumn("range", spark_partition_id()))
    numbered = running_total(
        partitioned, ["talk"], _SORT_COLUMNS, col("range"), lit(1)
    ).withColumnRenamed("before", "place")
    content_hash = sha2(concat(sha2("role", 256), "text"), 256)
    with_blocks = scratch.keep(
        numbered.withColumns({"block": expr(f"place div {size}"), "said": content_hash})
    )

    first_occurrences = with_blocks.groupBy("talk", "said").agg(
        F.min("place").alias("first_place")
    )
    with_first_pos = scratch.keep(
        skew_join(with_blocks, first_occurrences, ["talk", "said"])
    )
    with_previous = with_adjacent_row(
        with_first_pos, ["talk"], ["place"], col("block"), ["turn", "role"], "previous"
    )
    is_last = bool_or(col("place") + 1 == col("overall")).alias("is_last")
    return scratch.keep(
        with_previous.groupBy("talk", "block").agg(is_last, _collect_validated_turns())
    )


def _collect_validated_turns() -> Column:
    """Aggregate turns into a sorted array, each with its first ``fault``, the preceding ``gap`` and ``is_illegal``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault_conditions = (
        last_char == "",
        col("place") > col("first_place"),
        ~last_char.isin(*_TERMINAL_PUNCTUATION),
    )
    fault = coalesce(*map(when, fault_conditions, FAULTS))
    gap = greatest(try_subtract("turn", "previous.turn") - 1, lit(0))
    role_transition = concat(substring("previous.role", 1, 1), substring("role", 1, 1))
    is_illegal = isnotnull("previous") & ~role_transition.isin(*_VALID_ROLE_TRANSITIONS)
    turn = struct(
        *_SORT_COLUMNS,
        fault.alias("fault"),
        gap.alias("gap"),
        is_illegal.alias("is_illegal"),
    )
    return sort_array(collect_list(struct("place", turn.alias("turn"))))["turn"].alias(
        "turns"
    )

"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. Roles are matched by
their first letter. A turn is Kept, Reroled or Deleted, and empty turns can be Inserted anywhere. Blank turns and
duplicates (same role and text as an earlier turn) are always deleted. The edits' initials form the *audit* string. Ties
in cost go to the lexicographically smallest audit, found by the prefix doubling in ``path_ranking``.

No task holds more than one block of a conversation. For longer conversations, each block reports the cost and rank of
its best path between every pair of states. The same search then runs recursively with blocks as its steps, in runs of
bounded length, to determine each block's entry and exit state.

Null roles and texts are treated as empty, and texts are checked and kept in full regardless of length. Rows with a null
id form one conversation. Equal or null turn numbers are handled as described in ``turns``, so a repeated row counts as
a duplicate. Other columns are ignored, and empty input produces empty output.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from foliopost.llm.path_ranking import ShortestPaths, Path
from foliopost.llm.turns import (
    FAULTS,
    conform_turns,
    split_into_blocks,
    collect_short_conversations,
)
from foliopost.llm.words import slice_by_size
from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch, checkpoint

# Edit codes in alphabetical order, and the repair states, each named after the role of the previous turn.
_EDITS = "DIKR"
_STATES = _START, _SYSTEM, _USER, _ASSISTANT = range(4)
# Turn encoding for the search: the role's initial, or "o" for other roles, uppercased if the text is truncated.
# "-" marks a turn that must be deleted, and "$" marks the end of the conversation.
_SHAPES = "suaoSUAO-$"

_SLICE_STEPS = 1 << 14

# Maps an array of steps to their arc costs and heads, in the format expected by ``ShortestPaths``.
ArcBuilder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RepairConfig:
    """Edit costs. ``truncated`` is the penalty for each retained turn that doesn't end in ``.``, ``!`` or ``?``.

    ``block_turns`` limits how many turns of a conversation one task holds, and does not affect the result.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5
    block_turns: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.rerole, self.delete, self.insert) < 1
            or self.truncated < 0
            or self.block_turns < 2
        ):
            raise ValueError(
                "every edit must cost something, and a block must hold at least two turns"
            )


def repair_conversations(
    df: DataFrame,
    config: RepairConfig = RepairConfig(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per block: ``conv_id``, zero-based ``block``, ``is_whole`` (true for a sole block) and ``edits``.

    ``edits`` is an ordered array. Each element has the ``edit`` code, its ``cost``, the resulting ``role`` and ``text``
    (null for a deletion), and ``was``, the original turn with its faults (null for an insertion). Pass the result to
    ``get_repaired_turns`` or ``build_repair_report``.
    """
    turns = conform_turns(df, id_col, turn_col, role_col, text_col)
    build_arcs = partial(_turn_arcs, *_build_transition_tables(config))

    def repair_short_conversations(turns: DataFrame) -> DataFrame:
        block_cols = {"block": lit(0).cast("long"), "is_last": lit(True)}
        return _apply_edits(
            _with_initial_state(
                collect_short_conversations(turns).withColumns(block_cols)
            ),
            build_arcs,
            is_whole=True,
        )

    oversized = checkpoint(
        turns.groupBy("talk")
        .count()
        .filter(col("count") > config.block_turns)
        .select("talk")
    )
    if oversized.isEmpty():
        return repair_short_conversations(turns)
    scratch = Scratch(df.sparkSession)
    oversized = scratch.keep(oversized)
    blocks = split_into_blocks(
        skew_join(turns, oversized, ["talk"], "left_semi"), config.block_turns, scratch
    )
    boundaries = _resolve_boundary_states(
        blocks.withColumn("steps", _encode_shapes()),
        build_arcs,
        config.block_turns,
        scratch,
    )
    long_repairs = scratch.keep(
        _apply_edits(
            blocks.join(boundaries, ["talk", "block"]), build_arcs, is_whole=False
        )
    )
    return repair_short_conversations(
        skew_join(turns, oversized, ["talk"], "left_anti")
    ).union(long_repairs)


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired turns: ``conv_id``, ``position`` (the turn's sort key), ``role``, ``text`` and ``edit``."""
    edits = repairs.select(
        "conv_id", "block", posexplode("edits").alias("place", "one")
    ).filter("one.edit != 'D'")
    position = shiftleft("block", 32) + col("place")
    return edits.select(
        "conv_id", position.alias("position"), "one.role", "one.text", "one.edit"
    )


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Summarize the faults found and the edits applied for each ``conv_id``.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    and ``illegal`` counts invalid role transitions between adjacent turns. These are followed by the repair's ``cost``
    and ``audit``, and ``repaired_sha256``, a digest over one ``role:text`` line per remaining turn. The digest must be
    computed sequentially, so the repaired blocks of a long conversation are streamed through a single task.
    """

    def sum_over_edits(get_value: Callable[[Column], Column]) -> Column:
        return aggregate(
            "edits",
            lit(0).cast("long"),
            lambda acc, x: acc + zeroifnull(get_value(x).cast("long")),
        )

    def count_fault(fault: str) -> Column:
        return sum_over_edits(lambda edit: edit.was.fault == fault)

    metrics = {
        "gaps": sum_over_edits(lambda edit: edit.was.gap),
        **{fault: count_fault(fault) for fault in FAULTS},
        "illegal": sum_over_edits(lambda edit: edit.was.is_illegal),
        "cost": sum_over_edits(lambda edit: edit.cost),
    }
    lines = array_join(
        transform("edits", lambda edit: concat(edit.role, lit(":"), edit.text)), "\n"
    )
    blocks = repairs.withColumns(
        {**metrics, "audit": array_join("edits.edit", ""), "lines": lines}
    )
    short_report = blocks.filter("is_whole").select(
        "conv_id", *metrics, "audit", sha2("lines", 256).alias("repaired_sha256")
    )

    long_blocks = blocks.filter("NOT is_whole").withColumn("talk", struct("conv_id"))
    totals = long_blocks.groupBy("talk").agg(
        *(F.sum(name).alias(name) for name in metrics),
        expr("listagg(audit) WITHIN GROUP (ORDER BY block) AS audit"),
    )
    sorted_blocks = (
        long_blocks.repartition("talk")
        .sortWithinPartitions("talk", "block")
        .select("talk", "lines")
    )
    digests = sorted_blocks.mapInArrow(
        _hash_lines, sorted_blocks.toDF("talk", "digest").schema
    )
    return short_report.union(
        totals.join(digests, "talk").select("talk.conv_id", *metrics, "audit", "digest")
    )


def _encode_shapes() -> Column:
    """Encode the steps of a block as indices into ``_SHAPES``."""

    def encode_turn(turn: Column) -> Column:
        initial = substring(turn.role, 1, 1)
        code = when(initial.isin(*"sua"), initial).otherwise("o")
        code = (
            when(turn.fault.isNull(), code)
            .when(turn.fault == "truncated", upper(code))
            .otherwise("-")
        )
        return F.position(code, lit(_SHAPES)) - 1

    end_marker = array_repeat(lit(_SHAPES.index("$")), col("is_last").cast("int"))
    return concat(transform("turns", encode_turn), end_marker)


def _build_transition_tables(config: RepairConfig) -> tuple[np.ndarray, np.ndarray]:
    """Build the arc cost and head (target node) tables, indexed by shape, state and edit."""
    costs = np.full((len(_SHAPES), len(_STATES), len(_EDITS)), np.inf)
    heads = np.zeros(costs.shape, np.int64)
    next_step_offset = len(_STATES)
    for shape_idx, shape in enumerate(_SHAPES):
        for state in _STATES:
            expected_initial, next_state = (
                ("a", _ASSISTANT) if state == _USER else ("u", _USER)
            )
            edits = {"I": (config.insert, next_state)}
            # The end marker uses the first label, because an audit sorts before any longer audit it is a prefix of.
            if shape != "$" or state in (_START, _ASSISTANT):
                edits["D"] = config.delete * (shape != "$"), next_step_offset + state
            if shape.isalpha():
                truncation_cost = config.truncated * shape.isupper()
                edits["R"] = (
                    truncation_cost + config.rerole,
                    next_step_offset + next_state,
                )
                if shape.lower() == expected_initial:
                    edits["K"] = truncation_cost, next_step_offset + next_state
                elif (shape.lower(), state) == ("s", _START):
                    edits["K"] = truncation_cost, next_step_offset + _SYSTEM
            for edit, arc in edits.items():
                index = shape_idx, state, _EDITS.index(edit)
                costs[index], heads[index] = arc
    return costs, heads


def _turn_arcs(
    costs: np.ndarray, heads: np.ndarray, shapes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return costs[shapes], heads[shapes]


def _block_arcs(crossings: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Treat each block as a single step with one arc per exit state, sorted by rank to match audit order."""
    matrix_shape = -1, len(_STATES), len(_STATES)
    costs, ranks = (
        crossings.field(name).flatten().to_numpy().reshape(matrix_shape)
        for name in ("costs", "ranks")
    )
    exits = np.argsort(ranks)
    return np.take_along_axis(costs, exits, 2), exits + len(_STATES)


def _with_initial_state(runs: DataFrame) -> DataFrame:
    return runs.withColumns({"entry": lit(_START), "exit": lit(None).cast("int")})


def _resolve_boundary_states(
    blocks: DataFrame, build_arcs: ArcBuilder, size: int, scratch: Scratch
) -> DataFrame:
    """Return the optimal repair's ``entry`` and ``exit`` states for each ``talk`` and ``block``, given its ``steps``."""
    block_costs = blocks.select(
        "talk", "block", _path_cost_matrix(col("steps"), build_arcs).alias("crossing")
    )
    ordered_steps = sort_array(collect_list(struct("block", "crossing")))["crossing"]
    runs = scratch.keep(
        block_costs.groupBy("talk", expr(f"block div {size} AS block")).agg(
            ordered_steps.alias("steps")
        )
    )
    if runs.filter("block > 0").isEmpty():
        runs = _with_initial_state(runs)
    else:
        runs = runs.join(
            _resolve_boundary_states(runs, _block_arcs, size, scratch),
            ["talk", "block"],
        )
    path_arcs = runs.select(
        "talk", "block", inline(_best_path(col("steps"), _block_arcs))
    )
    return scratch.keep(
        path_arcs.select(
            "talk", (col("block") * size + col("step")).alias("block"), "entry", "exit"
        )
    )


def _apply_edits(
    blocks: DataFrame, build_arcs: ArcBuilder, is_whole: bool
) -> DataFrame:
    """Apply each block's best path to its turns. Only the encoded shapes are sent to Python workers, not the text."""

    def build_edit(arc: Column) -> Column:
        edit = get(lit(list(_EDITS)), arc.label.cast("int"))
        original_turn = when(edit != "I", get("turns", arc.step.cast("int")))
        new_role = when(arc.exit == _USER, "user").otherwise("assistant")
        role = when(edit == "K", original_turn.role).when(edit != "D", new_role)
        text = when(edit == "I", "").when(edit != "D", original_turn.text)
        fields = {
            "edit": edit,
            "cost": arc.cost,
            "role": role,
            "text": text,
            "was": original_turn,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    # Skip the last arc of a conversation, which only consumes the end marker.
    edits = transform(
        F.slice("path", 1, F.size("path") - col("is_last").cast("int")), build_edit
    )
    edited = blocks.withColumn("path", _best_path(_encode_shapes(), build_arcs)).select(
        "talk.id", "block", lit(is_whole), edits
    )
    return edited.toDF("conv_id", "block", "is_whole", "edits")


def _path_cost_matrix(steps: Column, build_arcs: ArcBuilder) -> Column:
    """Compute the ``costs`` and ``ranks`` of the best paths through an array of steps, by entry and exit state."""

    @arrow_udf("costs array<double>, ranks array<long>")
    def compute_path_costs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, paths in (
            result
            for batch in batches
            for result in _search_in_slices(batch, build_arcs)
        ):
            offsets = np.arange(0, paths.costs.size + 1, len(_STATES) ** 2, np.int32)
            fields = [
                pa.ListArray.from_arrays(offsets, table.ravel())
                for table in (paths.costs, paths.ranks)
            ]
            yield pa.StructArray.from_arrays(fields, ["costs", "ranks"])

    return compute_path_costs(steps)


def _best_path(steps: Column, build_arcs: ArcBuilder) -> Column:
    """Return the best path's arcs through ``steps``, from a row's ``entry`` to its ``exit`` (the best exit if null)."""

    @arrow_udf("array<struct<step long, label long, cost long, entry long, exit long>>")
    def trace_paths(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for runs, entries, exits in batches:
            for chunk, paths in _search_in_slices(runs, build_arcs):
                sources = entries[chunk].to_numpy()
                targets = exits[chunk].fill_null(-1).to_numpy()
                offsets, *fields = paths.follow(
                    sources, np.where(targets < 0, paths.best_exits(sources), targets)
                )
                path_arcs = pa.StructArray.from_arrays(
                    [field.astype(np.int64) for field in fields], Path._fields[1:]
                )
                yield pa.ListArray.from_arrays(offsets, path_arcs)

    return trace_paths(steps, "entry", "exit")


def _search_in_slices(
    runs: pa.ListArray, build_arcs: ArcBuilder
) -> Iterator[tuple[slice, ShortestPaths]]:
    """Split the runs into slices to bound task memory, and yield each slice with its ranked shortest paths."""
    lengths = pc.list_value_length(runs).to_numpy()
    return (
        (chunk, ShortestPaths(*build_arcs(runs[chunk].flatten()), lengths[chunk]))
        for chunk in slice_by_size(lengths, _SLICE_STEPS)
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        block for batch in batches for block in zip(batch["talk"], batch["lines"])
    )
    for conv_key, conv_blocks in groupby(blocks, key=lambda block: block[0]):
        digest, separator = hashlib.sha256(), b""
        for lines in filter(
            None, (lines.as_buffer().to_pybytes() for _, lines in conv_blocks)
        ):
            digest.update(separator + lines)
            separator = b"\n"
        yield pa.record_batch(
            {"talk": pa.repeat(conv_key, 1), "digest": [digest.hexdigest()]}
        )

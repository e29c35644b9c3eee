"""Pack documents into fixed-capacity training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
Pieces are randomly assigned to evenly sized buckets (*lanes*), so no source or group of duplicates causes skew, and
each lane is packed in one pass with a fixed number of open bins. A piece goes into the bin where it leaves the least
free space. If none fits, a new bin is opened, and if too many are open, the fullest is closed (Csirik and Johnson,
"Bounded space on-line bin packing: best is better than first", 2001). Each lane is processed in rounds, each sorted by
descending length, so that short pieces fill the gaps left by long ones; open bins carry over between rounds.

A null text is treated as empty and yields one piece containing only the end-of-document token. Long texts are never
truncated. Every row is packed, including duplicates and rows with a null id. Ties between bins go to the most recently
used one. Empty input returns an empty result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from foliopost.llm.columns import null_to_empty, quoted_columns
from foliopost.llm.vocabularies import Vocabulary
from foliopost.llm.words import slice_texts
from foliopost.sinks.scratch import Scratch

_PIECE_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``capacity`` is the sequence length in tokens and ``end_id`` is the end-of-document token id.

    Each lane has about ``lane_pieces`` pieces and up to ``open_bins`` open bins, with about ``2 * open_bins`` pieces
    per round. Increasing either setting packs slightly more tightly; fewer pieces per lane increase parallelism.
    """

    capacity: int = 2048
    end_id: int = 0
    open_bins: int = 1 << 12
    lane_pieces: int = 1 << 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.lane_pieces) < 1:
            raise ValueError("capacity, open_bins and lane_pieces must be positive")


class OpenBins:
    """Track up to ``limit`` partially filled bins. Bit f of the bitset is set if a bin has exactly f tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free = defaultdict(list)
        self._n_open = 0
        self._numbers = count()

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin, and return the bin id and the piece's offset within it."""
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = next(self._numbers)
        if free_space > length:
            self._by_free[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._n_open += 1
        if self._n_open > self._limit:
            self._take(_lowest_bit(self._bitset))
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self._n_open -= 1
        if len(self._by_free[free_space]) == 1:
            self._bitset ^= 1 << free_space
        return self._by_free[free_space].pop()


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a sequence, returning one row per piece.

    Each row has the id, the zero-based ``piece`` index, ``start`` and ``length`` within the document's tokens, and
    ``token_ids`` encoded as little-endian uint32. Every piece after a document's first fills a whole sequence. Other
    columns are ignored.
    """

    def split_text(text: str) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(vocabulary.encode(text), config.end_id).astype("<u4")
        spans = pairwise([0, *reversed(range(len(ids), 0, -config.capacity))])
        return [
            (piece, start, stop - start, ids[start:stop].tobytes())
            for piece, (start, stop) in enumerate(spans)
        ]

    @arrow_udf(from_arrow_type(pa.list_(_PIECE_TYPE)))
    def split_into_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch[part] for batch in batches for part in slice_texts(batch)):
            yield pa.array(map(split_text, texts.to_pylist()), pa.list_(_PIECE_TYPE))

    return docs.select(
        id_col, inline(split_into_pieces(make_valid_utf8(null_to_empty(text_col))))
    )


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Other columns pass through, so drop those that aren't needed. Raises ``ValueError`` if a length is null or not
    between 1 and the sequence capacity. Rows are keyed by a hash of their input position and then materialized, so
    packing is deterministic across task retries.
    """
    row = struct(*quoted_columns(pieces.drop("sequence_id", "offset")))
    keyed = pieces.select(
        row, length_col, xxhash64(monotonically_increasing_id())
    ).toDF("row", "length", "ticket")
    materialized = Scratch(pieces.sparkSession).keep(keyed)
    n_pieces, n_valid = materialized.agg(
        F.count("*"), count_if(col("length").between(1, config.capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces don't have a length from 1 to {config.capacity}"
        )
    n_lanes = n_pieces // config.lane_pieces + 1
    round_id = pmod(
        xxhash64("ticket"), lit(n_pieces // (2 * config.open_bins * n_lanes) + 1)
    )
    lanes = materialized.withColumn("lane", pmod("ticket", lit(n_lanes))).repartition(
        "lane"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, bins = None, None
        for batch in batches:
            assignments = []
            for lane, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(config.capacity, config.open_bins)
                bin_id, offset = bins.place(length)
                assignments.append((lane << 32 | bin_id, offset))
            yield pa.record_batch(
                [batch["row"], *zip(*assignments)], ["row", "sequence_id", "offset"]
            )

    schema = StructType(
        [
            materialized.schema["row"],
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    packed = lanes.sortWithinPartitions(
        "lane", round_id, desc("length"), "ticket"
    ).mapInArrow(pack_partition, schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``token_ids`` of packed pieces for each ``sequence_id``, and collect their start ``offsets``."""
    return packed.groupBy("sequence_id").agg(
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset) AS token_ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1

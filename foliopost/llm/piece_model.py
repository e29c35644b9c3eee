"""SentencePiece vocabulary and batched Viterbi segmentation of words.

A *pre-tokenized word* is a span of text, including its leading spaces, whose boundaries no piece crosses. It ends
before the next space, line break or punctuation and is segmented independently. Sorted words are the leaves of a trie
in depth-first order. The best path to a character depends only on the preceding characters, so each word reuses the
lattice for the prefix it shares with the previous word.

A unigram model scores a path by the sum of its pieces' log probabilities. BPE scores are merge ranks, and summing them
would produce different ids from those the model was trained with. For BPE, a transition is therefore allowed only
between two pieces that merging would leave adjacent. Exactly one path satisfies this, and it is the BPE segmentation.

Unigram ties are broken in favour of the longer last piece. Merges of equal rank are applied leftmost first.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_MAX_CACHE_SIZE = 1 << 18


class PieceModel(NamedTuple):
    """``ids`` and ``scores`` keyed by piece (with spaces for the word boundary marker), and each id's surface bytes.

    Out-of-vocabulary characters fall back to the ``byte_ids`` of their UTF-8 bytes.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: Sequence[int]
    surfaces: Sequence[bytes]
    is_bpe: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file. It must be lossless: byte fallback, a dummy prefix and no other normalisation."""
    processor = SentencePieceProcessor(model_file=path)
    pieces = [
        processor.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ")
        for i in range(processor.vocab_size())
    ]
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = {
        piece: i
        for i, piece in enumerate(pieces)
        if not any(check(i) for check in special_checks)
    }
    probe = "  Ａﬁ\té  x "
    if not all(map(processor.is_byte, byte_ids)) or processor.normalize(
        probe
    ) != f" {probe}".replace(" ", _WORD_BOUNDARY_MARKER):
        raise ValueError(
            f"{path} changes or loses text; only lossless models with byte fallback are supported"
        )
    surfaces = {i: piece.encode() for piece, i in ids.items()} | {
        i: bytes([byte]) for byte, i in enumerate(byte_ids)
    }
    scores = {piece: processor.get_score(i) for piece, i in ids.items()}
    is_bpe = all(score.is_integer() for score in scores.values())
    return PieceModel(
        ids,
        scores,
        byte_ids,
        [surfaces.get(i, b"") for i in range(len(pieces))],
        is_bpe,
    )


class _BoundedCache(dict):
    """Memoisation cache for a single-argument function, cleared when it reaches its size limit."""

    def __init__(self, function: Callable[[str], object]) -> None:
        self._function = function

    def __missing__(self, key: str) -> object:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._function(key))


class Segmenter:
    """Segments pre-tokenized words into a model's pieces within a single task."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece))
        }
        self._unknown_score = min(model.scores.values()) - 10
        self._steps = _BoundedCache(self._find_steps)
        self._last_merged = _BoundedCache(self._merge)

    def segment(self, sorted_words: Iterable[str]) -> Iterator[bytes]:
        """Yield each word's token ids as packed 32-bit integers."""
        is_bpe = self._model.is_bpe
        transition_cache = self._steps
        merge_cache = self._last_merged
        # One entry per prefix of the current word: the best path's score, its last piece, that piece's ids, a
        # backpointer, and the longest suffix that is a proper prefix of some piece.
        lattice = [(0.0, "", b"", None, "")]
        prev_word = ""
        for word in sorted_words:
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del lattice[common_prefix_len + 1 :]
            suffix = lattice[-1][4]
            for next_char in word[common_prefix_len:]:
                best, (suffix, transitions) = None, transition_cache[suffix + next_char]
                for piece, length, score, ids in transitions:
                    predecessor = lattice[-length]
                    if not is_bpe:
                        if best is None or predecessor[0] + score > best[0]:
                            best = (
                                predecessor[0] + score,
                                piece,
                                ids,
                                predecessor,
                                suffix,
                            )
                    elif length == 1 or merge_cache[predecessor[1] + piece] == length:
                        best = 0.0, piece, ids, predecessor, suffix
                        break
                lattice.append(best)
            entry = lattice[-1]
            reversed_ids = []
            prev_word = word
            while entry:
                reversed_ids.append(entry[2])
                entry = entry[3]
            yield b"".join(reversed_ids[::-1])

    def _find_steps(self, text: str) -> tuple[str, list[tuple[str, int, float, bytes]]]:
        """Return the longest suffix that can extend to a piece, and the pieces that end the text, longest first."""
        model = self._model
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (piece, model.scores[piece], [model.ids[piece]])
            for piece in suffixes
            if piece in model.ids
        ]
        if text[-1] not in model.ids:
            pieces.append(
                (
                    text[-1],
                    self._unknown_score,
                    [model.byte_ids[byte] for byte in text[-1].encode()],
                )
            )
        transitions = [
            (piece, len(piece), score, array("i", ids).tobytes())
            for piece, score, ids in pieces
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            transitions,
        )

    def _merge(self, text: str) -> int:
        """Apply BPE merges by rank and return the last piece's length, or 0 if more than two pieces remain."""
        get_score = self._model.scores.get
        pieces = list(text)
        ranks = [get_score(left + right, -math.inf) for left, right in pairwise(pieces)]
        while ranks and (best_rank := max(ranks)) > -math.inf:
            i = ranks.index(best_rank)
            pieces[i] += pieces.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_score(pieces[i - 1] + pieces[i], -math.inf)
            if i < len(ranks):
                ranks[i] = get_score(pieces[i] + pieces[i + 1], -math.inf)
        return len(pieces[-1]) if len(pieces) <= 2 else 0

"""A common interface to pretrained tokenizers, which are loaded on the driver and broadcast to the executors."""

import json
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from foliopost.llm.piece_model import load_piece_model

# Byte-level BPE pre-tokenization. The group lets the regex engine match everything before the lookahead in one pass.
_PRETOKENIZE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(Protocol):
    """A tokenizer for use in Spark tasks. ``adds_space`` is true if it prepends a space to every text."""

    adds_space: bool

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids, without adding BOS or EOS tokens."""

    def surfaces(self) -> pa.BinaryArray:
        """Return the bytes of each token, indexed by token id."""


class ByteBpe:
    """A byte-level BPE model loaded from a ``tokenizers`` JSON file, producing the same token ids as that library.

    Merging uses tiktoken, which is four times as fast. The ids match if the merges are ordered by resulting token id
    and every vocabulary entry encodes to itself; other files are rejected. With ``read_special``, special token strings
    in the text are encoded as special tokens, which is the default in ``tokenizers``.
    """

    adds_space = False

    def __init__(
        self, spark: SparkSession, path: str, read_special: bool = False
    ) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        special_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        vocab = {
            token: token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token not in special_tokens
        }
        if not _is_standard_bpe(json.loads(config_json)) or any(
            len(tokenizer.model.tokenize(token)) != 1 for token in vocab
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        encoding = Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        surfaces = pa.array(encoding.decode_tokens_bytes(range(encoding.n_vocab)))
        self._special = set(special_tokens) if read_special else set()
        self._shared = spark.sparkContext.broadcast((encoding, surfaces, config_json))

    def encode(self, text: str) -> np.ndarray:
        encoding, _, config_json = self._shared.value
        try:
            return encoding.encode_to_numpy(
                text, allowed_special=self._special, disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            tokenizer = Tokenizer.from_str(config_json)
            tokenizer.encode_special_tokens = not self._special
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

    def surfaces(self) -> pa.BinaryArray:
        return self._shared.value[1]


class SentencePieceVocabulary:
    """A SentencePiece ``.model`` with byte fallback. Token ids match that library, which treats U+2581 as a space."""

    adds_space = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        surfaces = pa.array(load_piece_model(path).surfaces)
        self._shared = spark.sparkContext.broadcast(
            (SentencePieceProcessor(model_file=path), surfaces)
        )

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._shared.value[0].encode(text), np.uint32)

    def surfaces(self) -> pa.BinaryArray:
        return self._shared.value[1]


def _is_standard_bpe(config: dict) -> bool:
    """Return whether the config has the standard pre-tokenizer, merges in token id order and no extra options."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    unsupported = [config[name] for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        token["lstrip"] or token["rstrip"] or not token["special"]
        for token in config["added_tokens"]
    ]
    return merged_ids == sorted(merged_ids) and not any(
        [*unsupported, pre_tokenizer["add_prefix_space"], model["dropout"]]
    )

"""Load the vocabulary and merge rules of a byte-level BPE tokenizer from its JSON definition."""

import json
from collections.abc import Callable
from functools import cached_property
from itertools import product
from pathlib import Path
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tidemart.llm.common.arrays import to_binary_array, to_numpy, from_binary_array

# Token ids are packed into binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

Built = TypeVar("Built")


class Vocabulary:
    """The id-to-bytes mapping, BPE merge rules, and `added` tokens that are matched verbatim."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        ids = config["model"]["vocab"]
        char_to_byte = _bytes_by_character()
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.byte_ids = [
            ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self.merge_ranks = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self.merged_ids = [ids[a + b] for a, b in merges]

        id_to_bytes = {
            idx: bytes(map(char_to_byte.get, token)) for token, idx in ids.items()
        }
        id_to_bytes |= {idx: token for token, idx in self.added.items()}
        token_bytes = [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(token) for token in token_bytes])

    def __len__(self) -> int:
        return len(self.spellings)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, token_offsets = from_binary_array(
            self.spellings.take(pa.array(ids, mask=ids >= len(self)))
        )
        texts = to_numpy(to_binary_array(data, token_offsets[offsets]))
        return [text.decode(errors="replace") for text in texts]


class TokenizerDefinition:
    """A tokenizer's JSON `text` and a cache of the objects built from it.

    When broadcast, it stays cached on a worker only as long as successive tasks keep using it.
    """

    def __init__(self, text: str):
        self.text, self._built = text, {}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.text)

    def built(self, factory: Callable[[Self], Built]) -> Built:
        if factory not in self._built:
            self._built[factory] = factory(self)
        return self._built[factory]


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Validate and broadcast a `TokenizerDefinition`, so executors don't need the file."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))
    return spark.sparkContext.broadcast(TokenizerDefinition(definition))


def _bytes_by_character() -> dict[str, int]:
    """Map vocabulary characters to bytes: printable bytes use Latin-1, the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    bpe_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    contents = [token["content"] for token in added]
    checks = {
        "is not plain BPE": model["type"] != "BPE" or any(map(model.get, bpe_options)),
        "normalises its text": config["normalizer"],
        "doesn't split by the byte-level pattern alone": pre_tok.get("type")
        != "ByteLevel"
        or pre_tok.get("add_prefix_space")
        or not pre_tok.get("use_regex", True),
        "has added tokens that depend on their neighbours": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        ),
        "has added tokens that can overlap": any(
            map(_tokens_overlap, product(contents, repeat=2))
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"The tokenizer {' and '.join(errors)}")


def _tokens_overlap(tokens: tuple[str, str]) -> bool:
    first, second = tokens
    is_substring = first != second and second in first
    return is_substring or any(
        second.startswith(first[i:]) for i in range(1, len(first))
    )

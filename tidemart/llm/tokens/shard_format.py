"""Binary format of a shard: a group of complete documents whose token ids share one grammar.

All numbers are little-endian. A file contains any number of concatenated shards.

    header    the 8 bytes of MAGIC, then as uint64 the alphabet size and the counts of documents,
              rules and top-level symbols
    keys      int64 per document
    ends      int64 per document: its exclusive end offset in the shard's tokens
    lengths   uint32 per rule: the number of tokens it expands to
    symbols   each rule's pair, then the top-level symbols: first the low 16 bits of every symbol
              as uint16, then one bitmap for each additional bit that the largest symbol needs
    has_key   a validity bitmap marking the documents with a non-null key
    checksum  uint32: the CRC-32 of all preceding bytes of the shard
"""

import io
import struct
import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tidemart.llm.common.arrays import to_numpy
from tidemart.llm.tokens.grammar import Grammar

MAGIC = b"REPAIR01"
HEADER = struct.Struct("<8s4Q")
CHECKSUM = struct.Struct("<I")


@dataclass(frozen=True)
class Shard:
    """Compressed documents, where document `keys[i]` spans tokens `[bounds[i], bounds[i + 1])`."""

    keys: pa.Array
    bounds: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        counts = (
            grammar.alphabet,
            len(self.keys),
            len(grammar.rules),
            len(grammar.sequence),
        )
        symbols = np.concatenate([grammar.rules.ravel(), grammar.sequence])
        sections = [
            to_numpy(self.keys.fill_null(0)).astype("<i8"),
            self.bounds[1:].astype("<i8"),
            grammar.lengths.astype("<u4"),
            symbols.astype("<u2"),
            *(
                np.packbits(symbols & (1 << bit) > 0)
                for bit in _high_bits(grammar.alphabet + len(grammar.rules))
            ),
            np.packbits(to_numpy(self.keys.is_valid())),
        ]
        content = b"".join([HEADER.pack(MAGIC, *counts), *sections])
        return content + CHECKSUM.pack(zlib.crc32(content))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        content = data[: -CHECKSUM.size]
        checksum = data[-CHECKSUM.size :]
        if (
            not content.startswith(MAGIC)
            or CHECKSUM.pack(zlib.crc32(content)) != checksum
        ):
            raise ValueError("Not a token shard, or a damaged one")
        stream = io.BytesIO(content)

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(stream.read(count * np.dtype(dtype).itemsize), dtype)

        def read_bitmap(count: int) -> np.ndarray:
            return np.unpackbits(read_array("u1", (count + 7) // 8), count=count)

        _, alphabet_size, n_documents, n_rules, n_top_level = HEADER.unpack(
            stream.read(HEADER.size)
        )
        keys = read_array("<i8", n_documents)
        end_offsets = read_array("<i8", n_documents)
        lengths = read_array("<u4", n_rules)
        symbols = read_array("<u2", 2 * n_rules + n_top_level).astype(np.uint32)
        for bit in _high_bits(alphabet_size + n_rules):
            symbols |= read_bitmap(len(symbols)).astype(np.uint32) << bit
        pairs, sequence = np.split(symbols, [2 * n_rules])
        grammar = Grammar(alphabet_size, pairs.reshape(-1, 2), lengths, sequence)
        return cls(
            pa.array(keys, mask=read_bitmap(n_documents) == 0),
            np.append(0, end_offsets),
            grammar,
        )


def _high_bits(n_symbols: int) -> range:
    return range(16, (n_symbols - 1).bit_length())

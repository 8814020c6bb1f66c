"""Directly addressable codes (Brisaboa, Ladra and Navarro, Information Processing & Management, 2013).

Each id is replaced by its frequency rank, which is split into chunks, least significant bits first. Level ``k`` holds
chunk ``k`` of the ranks that are long enough, plus a continuation bitmap. The number of set bits before a chunk is
the position of its continuation in the next level, and a rank directory provides that count in constant time.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from unbasket.llm import ragged

# Chunk widths in bits: each divides 8 and they sum to 32. Most tokens in a text are among its 256 most frequent.
LEVEL_BITS = (8, 4, 4, 8, 8)

# Number of 64-bit bitmap words per block. The rank directory has one entry per block.
_BLOCK_WORDS = 4


class Level(NamedTuple):
    bits: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    @classmethod
    def pack(cls, bits: int, chunks: np.ndarray, continues: np.ndarray) -> "Level":
        columns = _pad_to_multiple(chunks, 8 // bits).reshape(-1, 8 // bits).T
        packed = np.bitwise_or.reduce(
            [column << np.uint8(bits * index) for index, column in enumerate(columns)]
        )
        bitmap = _pad_to_multiple(
            np.packbits(continues, bitorder="little"), 8 * _BLOCK_WORDS
        ).view("<u8")
        block_popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(
            bits,
            packed,
            bitmap,
            ragged.lengths_to_offsets(block_popcounts)[:-1].astype("<u4"),
        )

    def unpack(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``count`` chunks and the positions of those that continue in the next level."""
        columns = [
            self.chunks >> np.uint8(shift) & np.uint8(2**self.bits - 1)
            for shift in range(0, 8, self.bits)
        ]
        continues = np.unpackbits(
            self.continues.view(np.uint8), count=count, bitorder="little"
        )
        return np.stack(columns, axis=1).ravel()[:count], np.flatnonzero(
            continues.view(bool)
        )

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        return self.chunks[positions * self.bits // 8] >> (
            positions * self.bits % 8
        ) & (2**self.bits - 1)

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.continues.view(np.uint8)[positions // 8] >> (positions % 8) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        blocks, bit_offsets = np.divmod(positions, 64 * _BLOCK_WORDS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.continues.reshape(-1, _BLOCK_WORDS)[blocks] & ~(
            np.uint64(2**64 - 1) << prefix_bits
        )
        return self.ranks[blocks] + np.bitwise_count(words).sum(axis=1, dtype=np.int64)


class Codes(NamedTuple):
    """An encoded sequence of ``length`` ids. ``symbols`` lists the distinct ids, most frequent first."""

    length: int
    symbols: np.ndarray
    levels: list[Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "Codes":
        symbols, counts = np.unique(ids, return_counts=True)
        symbols = symbols[np.argsort(-counts, kind="stable")].astype("<u4")
        rank_by_id = np.zeros(
            int(symbols.max(initial=0)) + 1, np.min_scalar_type(len(symbols) + 256)
        )
        rank_by_id[symbols] = np.arange(len(symbols))
        remaining, levels = rank_by_id[ids], []
        for bits in LEVEL_BITS:
            chunks = (remaining & (2**bits - 1)).astype(np.uint8)
            remaining = remaining >> bits
            levels.append(Level.pack(bits, chunks, remaining > 0))
            remaining = remaining[remaining > 0]
        return cls(len(ids), symbols, levels)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at ``positions``, reading only their chunks, bitmap blocks and rank directory entries."""
        values = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(positions) << shift
            continues = level.continues_at(positions)
            positions = level.rank(positions[continues])
            pending = pending[continues]
            shift = shift + level.bits
        return self.symbols[values]

    def decode(self) -> np.ndarray:
        """Decode all ids. Continuations are stored in order, so a sequential read doesn't need the rank directories."""

        def decode_from_level(depth: int, count: int) -> np.ndarray:
            level = self.levels[depth]
            chunks, continued_positions = level.unpack(count)
            values = chunks.astype(np.uint32)
            if len(continued_positions):
                values[continued_positions] |= (
                    decode_from_level(depth + 1, len(continued_positions)) << level.bits
                )
            return values

        return self.symbols[decode_from_level(0, self.length)]

    def to_arrays(self) -> dict[str, np.ndarray]:
        arrays = {"length": np.array([self.length], "<i8"), "symbols": self.symbols}
        for depth, level in enumerate(self.levels):
            arrays |= {
                f"{name}{depth}": getattr(level, name) for name in Level._fields[1:]
            }
        return arrays | {
            "bits": np.array([level.bits for level in self.levels], np.uint8)
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "Codes":
        levels = [
            Level(bits, *(arrays[f"{name}{depth}"] for name in Level._fields[1:]))
            for depth, bits in enumerate(arrays["bits"].tolist())
        ]
        return cls(int(arrays["length"][0]), arrays["symbols"], levels)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))

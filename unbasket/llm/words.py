"""Executor-side word splitting and feature hashing for batches of texts."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from unbasket.llm import ragged

SPACE = 0x20

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHAR_BATCH_SIZE = 2**17


def word_rule(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table for :func:`split_words`. ``separators`` is a regex for one ASCII character."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


class Words(NamedTuple):
    """The words of a batch of texts, packed into ``data`` with one space after each word.

    Word ``i`` begins at ``starts[i]`` in ``data``, and ends at byte offset ``ends[i]`` in its original text.
    Text ``t`` contains the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_array(self) -> pa.Array:
        return ragged.as_binary(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        """Compute a cheap hash of each word from its length and its first, middle and last bytes."""
        first = self.starts[:-1]
        last = self.starts[1:] - 2
        hashes = (last - first).astype(np.uint32)
        for indices in (first, (first + last) // 2, last):
            hashes = _mix_hashes(hashes << np.uint32(8) ^ self.data[indices])
        return hashes


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Split texts into words using a :func:`word_rule` table. Null texts produce no words."""
    raw, bounds = ragged.utf8_buffers(texts)
    translated = np.frombuffer(
        np.insert(raw, bounds[1:], SPACE).tobytes().translate(rule), np.uint8
    )
    bounds = bounds + np.arange(len(bounds))
    in_word = translated != SPACE
    ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
    offsets = np.searchsorted(ends, bounds)
    in_word[ends] = True
    data = translated[in_word]
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(data, starts, ends - np.repeat(bounds[:-1], np.diff(offsets)), offsets)


class Subwords(NamedTuple):
    """Hashes text features into ``2**bits`` buckets.

    The features are words, their character n-grams of length 3 to ``longest`` (with a boundary marker at both ends
    of the word), and optionally word bigrams.
    """

    bits: int
    longest: int
    word_pairs: bool

    def features(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all features in batches of bounded size, as bucket indices and each text's offsets into them."""
        word_hashes = []
        for batch in ragged.slice_by_size(np.diff(words.starts), _CHAR_BATCH_SIZE):
            text = (
                b" "
                + words.data[
                    words.starts[batch.start] : words.starts[batch.stop]
                ].tobytes()
            )
            chars = np.frombuffer(
                text.decode(errors="replace").encode("utf-32-le"), "<u4"
            )
            in_word = chars != SPACE
            space_indices = np.flatnonzero(~in_word)
            text_starts = space_indices[
                np.clip(words.offsets - batch.start, 0, len(space_indices) - 1)
            ]
            hashes = _mix_hashes(chars[:-1] * _HASH_MULTIPLIER + chars[1:])
            in_one_word = np.ones(len(hashes), bool)
            for ngram_size in range(3, self.longest + 1):
                hashes = _mix_hashes(hashes[:-1] + chars[ngram_size - 1 :])
                in_one_word = in_one_word[:-1] & in_word[ngram_size - 2 : -1]
                ngram_starts = np.flatnonzero(in_one_word)
                yield self._buckets(hashes[ngram_starts]), np.searchsorted(
                    ngram_starts, text_starts
                )
                if ngram_size == 3:
                    word_hashes.append(
                        np.add.reduceat(
                            hashes * in_one_word, space_indices[:-1], dtype=np.uint32
                        )
                    )
        word_hashes = _mix_hashes(np.concatenate(word_hashes))
        yield self._buckets(word_hashes), words.offsets
        if self.word_pairs:
            prev_hashes = np.roll(word_hashes, 1)
            prev_hashes[words.offsets[:-1][words.counts > 0]] = 1
            # Subtracting the hashes maps every bigram of two identical words to the same bucket.
            yield self._buckets(word_hashes - prev_hashes), words.offsets

    def sums(self, words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each text, the sum of the ``weights`` columns indexed by its features, and the feature count."""
        sums = np.zeros((len(weights), len(words.counts)))
        counts = np.zeros_like(words.counts)
        for buckets, offsets in self.features(words):
            sums += ragged.list_sums(weights.take(buckets, axis=1), offsets, np.float64)
            counts += np.diff(offsets)
        return sums.T, counts

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint32(32 - self.bits)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint32(15))


def softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)

"""Executor-side tokenisation. Words repeat often, so each worker tokenises a word once and caches the result."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from unbasket.llm import ragged

MAX_CACHE_BYTES = 32 * 2**20
_MAX_ADDITIONS = 256

# Limit the input per call, as a tokenizer's encodings take about 100 times the memory of their text.
_CALL_BYTES = 2**16

# Covers every boundary type in split_fragments, next to characters that tokenizers are known to merge across it.
_PROBE_TEXT = (
    "It's a test, isn't it.\nYes:  12 345.\n\n  New York...\t(é) --\n x,y.z _ ? !\n"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at word ends, returning the fragments and each text's offsets into them.

    Splits occur before a space or line feed not preceded by whitespace, and between a-z and a comma or full stop.
    """
    data, bounds = ragged.utf8_buffers(texts)
    before, after = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    # In UTF-8, all non-ASCII whitespace starts with the byte C2 (two-byte sequences) or E1 to E3 (three-byte).
    is_split[2:] &= data[:-1] != 0xC2
    is_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_split[1:-1] |= (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    is_split[bounds] = True
    split_points = np.flatnonzero(is_split)
    return ragged.as_binary(data, split_points), np.searchsorted(split_points, bounds)


def _apply_in_batches(
    compute: Callable[[list[str]], list], texts: pa.Array, value_type: pa.DataType
) -> pa.Array:
    return ragged.map_slices(
        lambda batch: pa.array(compute(ragged.as_strings(batch)), value_type),
        texts,
        _CALL_BYTES,
    )


class FragmentCache:
    """Caches the per-fragment results of the batch function ``compute``, up to ``MAX_CACHE_BYTES``."""

    def __init__(self, compute: Callable[[list[str]], list], value_type: pa.DataType):
        self._compute = compute
        self._value_type = value_type
        self._known = pa.schema(
            {"fragment": pa.binary(), "value": value_type}
        ).empty_table()

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for all fragments of the texts, and each text's offsets into them."""
        fragments, offsets = split_fragments(texts)
        fragments = fragments.dictionary_encode()
        values = self._values_of(fragments.dictionary)
        # Arrow's allocator would otherwise retain freed scratch memory, which is several times the size of the cache.
        pa.default_memory_pool().release_unused()
        return values.take(fragments.indices), offsets

    def _values_of(self, unique_fragments: pa.Array) -> pa.Array:
        matches = pc.index_in(self._known["fragment"], value_set=unique_fragments)
        hit_indices = matches.drop_null().to_numpy()
        is_miss = np.ones(len(unique_fragments), bool)
        is_miss[hit_indices] = False
        misses = unique_fragments.filter(is_miss)
        cached_values = self._known["value"].filter(matches.is_valid())
        new_values = _apply_in_batches(self._compute, misses, self._value_type)
        self._remember(pa.record_batch([misses, new_values], self._known.schema))
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_arrays([*cached_values.chunks, new_values]).take(order)

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache ``entries``. When full, evict the newer half of the batches, since frequent fragments appear early."""
        batches = [*self._known.to_batches(), entries]
        while (
            len(batches) > _MAX_ADDITIONS
            or sum(batch.nbytes for batch in batches) > MAX_CACHE_BYTES
        ):
            del batches[len(batches) // 2 :]
        self._known = pa.Table.from_batches(filter(len, batches), entries.schema)


class TextEncoder:
    """Encodes whole texts using a ``tokenizers`` definition. Special tokens in the input are treated as plain text.

    Tokenizers whose tokens span word boundaries bypass the cache, so they give the correct ids but run more slowly.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 32-bit token ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self._cache:
            id_lists, offsets = self._cache.look_up(texts)
        else:
            id_lists = _apply_in_batches(
                self._encode_each, texts, pa.list_(pa.uint32())
            )
            offsets = np.arange(len(texts) + 1)
        token_ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()[offsets].astype(np.int64)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> FragmentCache | None:
        cache = FragmentCache(self._encode_each, pa.list_(pa.uint32()))
        cached_ids = cache.look_up(pa.array([_PROBE_TEXT]))[0].flatten().to_pylist()
        return (
            cache
            if self._tokenizer.pre_tokenizer
            and [cached_ids] == self._encode_each([_PROBE_TEXT])
            else None
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

"""WordPiece counts in linear time (Song, Salcianu, Song, Dopson and Zhou: Fast WordPiece Tokenization, EMNLP 2021).

Greedy longest-match tokenisation has to backtrack whenever a longer match fails. Here each node of the vocabulary trie
stores how many pieces would be emitted at that point and the node where matching resumes. Each word is therefore
scanned once from left to right, without materialising any pieces.
"""

from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from unbasket.llm import ragged
from unbasket.llm.frames import add_columns, broadcast_model
from unbasket.llm.tokens import FragmentCache

CONTINUATION = "##"

# Split on whitespace, treating each punctuation mark or ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

# Trie roots for word-initial pieces and continuation pieces.
_BEGIN, _CONTINUE = 0, 1


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    SentencePiece pieces with the space marker are word-initial and the rest are continuations. Single-character
    pieces serve as both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = [model.id_to_piece(piece_id) for piece_id in piece_ids]
    word_pieces = {
        piece[1:] if piece.startswith("▁") else CONTINUATION + piece for piece in pieces
    }
    return sorted(
        word_pieces.union(piece for piece in pieces if len(piece) == 1) - {""}
    )


class LongestMatchAutomaton:
    """A trie whose nodes have ``children`` by character, a ``failure`` link, and that link's piece count (``pops``)."""

    def __init__(self, pieces: Iterable[str]):
        self.children, terminals = [{}, {}], set()
        for piece in pieces:
            node = _CONTINUE if piece.startswith(CONTINUATION) else _BEGIN
            for char in piece.removeprefix(CONTINUATION):
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            terminals.add(node)

        self.failure, self.pops = [None] * len(self.children), [0] * len(self.children)
        queue = deque([_BEGIN, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                self.failure[node], self.pops[node] = (
                    (_CONTINUE, 1) if node in terminals else self._link(parent, char)
                )
                queue.append(node)

    def count_pieces(self, word: str) -> int | None:
        """Count the pieces in a non-empty word, or return None if greedy matching cannot tokenise it."""
        children, node, count = self.children, _BEGIN, 0
        for char in word:
            if char in children[node]:
                node = children[node][char]
                continue
            node, pops = self._link(node, char)
            if node is None:
                return None
            count += pops
        while node not in (_CONTINUE, None):
            node, count = self.failure[node], count + self.pops[node]
        return None if node is None else count

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        counts, offsets = self._cache.look_up(texts)
        n_words, n_tokens, n_unknown = ragged.list_sums(
            counts.flatten().to_numpy().reshape(-1, 3).T, offsets, np.int64
        )
        return ragged.as_struct(n_words=n_words, n_tokens=n_tokens, n_unknown=n_unknown)

    def _link(self, node: int, char: str) -> tuple[int | None, int]:
        """Follow failure links until ``char`` matches, and return the next node and the number of pieces popped."""
        pops = 0
        while self.failure[node] is not None:
            node, pops = self.failure[node], pops + self.pops[node]
            if char in self.children[node]:
                return self.children[node][char], pops
        return None, 0

    @cached_property
    def _cache(self) -> FragmentCache:
        return FragmentCache(self._count_fragments, pa.list_(pa.int32(), 3))

    def _count_fragments(self, fragments: list[str]) -> list[tuple[int, int, int]]:
        piece_counts = (
            list(map(self.count_pieces, _WORD.findall(fragment)))
            for fragment in fragments
        )
        return [
            (len(counts), sum(count or 1 for count in counts), counts.count(None))
            for counts in piece_counts
        ]


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each ``text``, using the WordPiece vocabulary ``pieces``.

    A word that greedy matching cannot tokenise counts as one unknown token. There is no limit on word length, and the
    text is not normalised. All counts are 0 for null, empty and blank texts.
    """
    automaton = broadcast_model(docs.sparkSession, LongestMatchAutomaton(pieces))
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return add_columns(
        docs,
        schema,
        lambda texts: ragged.map_slices(automaton.value.count_texts, texts),
        "text",
    )

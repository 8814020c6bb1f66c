"""Tests that tokenization with a fragment cache produces the same ids as tokenizing the full text."""

from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, plain_ids, generate_text
from tests.support import generate_all_strings
from unbasket.llm import tokens
from unbasket.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from unbasket.llm.tokens import FragmentCache, TextEncoder, vocabulary_path


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_splitting_into_fragments_preserves_token_ids(name):
    whitespace_texts = [
        f"a{chr(code_point)}{separator}b"
        for code_point in range(0x3001)
        if chr(code_point).isspace()
        for separator in (" ", "\n", "  ")
    ]
    encoder = TextEncoder(vocabulary_path(name))
    for texts in (
        EDGE_CASE_TEXTS,
        [],
        generate_all_strings("s' \n.é 1", 4),
        whitespace_texts,
        EDGE_CASE_TEXTS,
    ):
        assert encode_to_lists(encoder, texts) == [
            plain_ids(name, text) for text in texts
        ]


def test_cache_computes_each_fragment_once():
    computed = []
    cache = FragmentCache(
        lambda fragments: computed.extend(fragments) or fragments, pa.string()
    )
    for _ in range(2):
        values, offsets = cache.look_up(pa.array(["to be, or not to be.", None, "to"]))
        assert "".join(
            values.to_pylist()
        ) == "to be, or not to be.to" and offsets.tolist() == [0, 8, 8, 9]
    assert computed == ["to", " be", ",", " or", " not", " to", "."]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 2000)
    encoder = TextEncoder(vocabulary_path(BYTE_TOKENIZER))
    for text in (generate_text(seed % 3, 500) for seed in range(6)):
        assert encode_to_lists(encoder, [text]) == [plain_ids(BYTE_TOKENIZER, text)]


def test_falls_back_to_full_text_when_tokenizer_crosses_word_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_TOKENIZER))
    fixed_width_splitter = pre_tokenizers.Split(Regex(".{1,7}"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [fixed_width_splitter, pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert encode_to_lists(TextEncoder(path), [generate_text(1, 90), None]) == [
        tokenizer.encode(generate_text(1, 90)).ids,
        [],
    ]

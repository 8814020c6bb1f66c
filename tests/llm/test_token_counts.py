"""Tests for token counts from the longest-match automaton against full WordPiece tokenization."""

import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    create_partitioned_df,
    make_edge_case_documents,
    read_parquet_rows,
)
from tests.support import generate_all_strings, assert_same_rows
from unbasket.llm.__main__ import main
from unbasket.llm.queries import WORD_PIECES
from unbasket.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from unbasket.llm.tokens import vocabulary_path


def reference_token_counts(pieces, docs):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    for (doc_id, _), encoding in zip(
        docs, tokenizer.encode_batch([text or "" for _, text in docs])
    ):
        yield doc_id, len(set(encoding.word_ids)), len(
            encoding.ids
        ), encoding.ids.count(0)


def test_short_word_counts_match_reference_for_random_vocabularies():
    rng = random.Random(0)
    words = generate_all_strings("abc", 6)[1:]
    candidates = [
        prefix + text
        for text in generate_all_strings("abc", 4)[1:]
        for prefix in ("", "##")
    ]
    for _ in range(40):
        pieces = [
            piece for piece in candidates if rng.random() < 0.8 / len(piece.lstrip("#"))
        ]
        expected = [
            None if n_unknown else n_tokens
            for _, _, n_tokens, n_unknown in reference_token_counts(
                pieces, list(enumerate(words))
            )
        ]
        assert list(map(LongestMatchAutomaton(pieces).count_pieces, words)) == expected


def test_handles_worst_case_input_for_greedy_backtracking():
    automaton = LongestMatchAutomaton(["a", "##a", "##" + "a" * 5000 + "b", "##", ""])
    assert automaton.count_pieces("a" * 500_000) == 500_000
    assert automaton.count_pieces("a" * 6000 + "b") == 1001


def test_counts_tokens_in_edge_case_documents(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text(
        "\n".join(read_word_pieces(vocabulary_path(WORD_PIECES))), encoding="utf-8"
    )
    pieces = read_word_pieces(str(tmp_path / "pieces.txt"))
    # Shorten the longest word, which would take the reference tokenizer minutes to process.
    docs = [
        (doc_id, text and text.replace("x" * 100, "x"))
        for doc_id, text in make_edge_case_documents()
    ]
    counts_df = count_tokens(create_partitioned_df(spark, docs), pieces)
    assert_same_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"),
        reference_token_counts(pieces, docs),
    )
    assert not count_tokens(create_partitioned_df(spark, []), []).count()


def test_cli_counts_match_reference_on_sample_corpus(spark, sample, output):
    main(["word_piece_counts", sample, "--result-dir", output])
    docs = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(sample, "documents")
    ]
    assert_same_rows(
        spark.read.parquet(output),
        reference_token_counts(read_word_pieces(vocabulary_path(WORD_PIECES)), docs),
    )

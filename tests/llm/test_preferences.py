"""Tests for preference formatting against a reference that renders one pair at a time. All chat turns are synthetic."""

import random
from itertools import takewhile

from tests.brute_force.study import group_by_key
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    plain_ids,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows
from unbasket.llm.preferences import format_preferences
from unbasket.llm.queries import BYTE_TOKENIZER
from unbasket.llm.tokens import vocabulary_path

TURN_SCHEMA = "pair_id bigint, turn bigint, role string, text string"
START, END, NEWLINE = 50257, 50258, 198


def plain_rendering(messages):
    text, ids, loss_mask = "", [], []
    for role, content in messages:
        header = [START, *plain_ids(BYTE_TOKENIZER, role), NEWLINE]
        body = [*plain_ids(BYTE_TOKENIZER, content), END]
        text += f"<|im_start|>{role}\n{content}<|im_end|>\n"
        ids += [*header, *body, NEWLINE]
        loss_mask += [False] * len(header) + [role == "assistant"] * len(body) + [False]
    return text, ids, loss_mask


def reference_pairs(chosen, rejected):
    grouped_turns = [
        group_by_key(
            (pair_id, (turn is None, turn, role or "", text or ""))
            for pair_id, turn, role, text in rows
        )
        for rows in (chosen, rejected)
    ]
    for pair_id in {*grouped_turns[0], *grouped_turns[1]} - {None}:
        chosen_turns, rejected_turns = (
            [turn[2:] for turn in sorted(set(by_pair.get(pair_id, [])))]
            for by_pair in grouped_turns
        )
        n_shared = len(
            list(
                takewhile(
                    lambda turns: turns[0] == turns[1],
                    zip(chosen_turns, rejected_turns),
                )
            )
        )
        prompt, chosen_response, rejected_response = map(
            plain_rendering,
            (
                chosen_turns[:n_shared],
                chosen_turns[n_shared:],
                rejected_turns[n_shared:],
            ),
        )
        yield pair_id, 0, n_shared, prompt[0], chosen_response[0], rejected_response[
            0
        ], prompt[1], *chosen_response[1:], *rejected_response[1:], any(
            chosen_response[2]
        ) and any(
            rejected_response[2]
        )


def formatted(spark, chosen, rejected, **options):
    turn_dfs = (
        create_partitioned_df(spark, rows, TURN_SCHEMA) for rows in (chosen, rejected)
    )
    return format_preferences(*turn_dfs, vocabulary_path(BYTE_TOKENIZER), **options)


def make_conversation(pair_id, *texts):
    return [
        (pair_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def test_prompt_is_common_prefix_and_loss_mask_selects_assistant_turns(spark):
    row = formatted(
        spark,
        make_conversation(1, "Hi", "Hello", "Bye"),
        make_conversation(1, "Hi", "No", "Bye"),
    ).first()
    assert row.prompt == "<|im_start|>user\nHi<|im_end|>\n" and row.is_usable
    assert (
        row.rejected
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    target_ids = [
        token
        for token, is_target in zip(row.chosen_ids, row.chosen_mask, strict=True)
        if is_target
    ]
    assert target_ids == [*plain_ids(BYTE_TOKENIZER, "Hello"), END]


def test_edge_case_pairs_match_reference(spark):
    shared_rows = [
        *make_conversation(1, "equal", "sides"),
        *make_conversation(2, "a", "b"),
        (None, 0, "user", "no pair"),
    ]
    shared_rows += [
        (6, None, "user", "last"),
        (6, 0, None, None),
        (6, 0, "user", "tie"),
        (6, 0, "user", "tie"),
    ]
    chosen = [
        *shared_rows,
        *make_conversation(2, "a", "b", "c", "d"),
        *make_conversation(3, "one", "side"),
        (6, 5, "assistant", "x"),
    ]
    chosen += [
        *make_conversation(4, *EDGE_CASE_TEXTS, generate_text(0, 150_000)),
        *make_conversation(5, "differs", "at once"),
    ]
    rejected = [
        *shared_rows,
        *make_conversation(4, *EDGE_CASE_TEXTS, ""),
        *make_conversation(5, "Differs", "at once"),
    ]
    rejected += [(6, 7, "assistant", "x")]
    result_df = formatted(spark, chosen, rejected)
    assert_same_rows(result_df, reference_pairs(chosen, rejected))
    assert result_df.where("pair_id = 4").first().prompt_ids.count(END) == len(
        EDGE_CASE_TEXTS
    )
    assert not formatted(spark, [], []).count()


def test_concatenated_parts_match_unsplit_conversation(spark):
    rng, chosen, rejected = random.Random(0), [], []
    for pair_id in range(40):
        texts = [f"turn {turn}" for turn in range(rng.randrange(1, 30))]
        chosen += make_conversation(pair_id, *texts)
        modified_texts = [rng.choice([text] * 12 + ["other"]) for text in texts]
        rejected += make_conversation(
            pair_id, *modified_texts[: rng.choice([8, 30, 30])]
        )
    actual = collect_rows(formatted(spark, chosen, rejected, turns_per_part=4))
    parts_by_pair = group_by_key((row[0], row[2:-1]) for row in sorted(actual))
    assert max(map(len, parts_by_pair.values())) > 5
    for pair_id, _, *expected, _ in reference_pairs(chosen, rejected):
        n_shared, *columns = zip(*parts_by_pair[pair_id])
        assert [
            sum(n_shared),
            *map("".join, columns[:3]),
            *(sum(column, []) for column in columns[3:]),
        ] == expected

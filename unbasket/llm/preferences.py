"""Format preference pairs for training: a prompt, plus chosen and rejected completions with their loss masks.

The prompt is the longest common prefix of the two conversations' turns. It is rendered and tokenised once.
Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. The two special tokens use the first two ids after
the tokenizer's vocabulary, so input text cannot inject a turn boundary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.llm import ragged
from unbasket.llm.frames import broadcast_model
from unbasket.llm.tokens import TextEncoder
from unbasket.operators.lookups import join_lookup, materialise_lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1024

_SIDES = ("chosen", "rejected")
_SCHEMA = """
    pair_id bigint, part bigint, n_shared_turns int, prompt string, chosen string, rejected string,
    prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>
"""


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs from two tables of turns, each with ``pair_id``, a ``turn`` number, ``role`` and ``text``.

    Output rows have ``pair_id``, ``part``, ``n_shared_turns``, the rendered ``prompt``, ``chosen`` and ``rejected``,
    and the ``..._ids`` of each. Both completions have a ``..._mask`` that is true for the assistant's text and end
    token. ``is_usable`` is true if both masks select a token; it is false if the sides are identical or one is missing.

    Turns numbered below ``turns_per_part`` form part 0. Longer conversations are split into multiple parts so that no
    task has to hold one in full. Concatenating a column's parts in order gives the complete result.

    A null role or text is treated as empty, and rows are deduplicated. Turns with the same number are ordered by role
    and text, turns with a null number sort last in part 0, and turns with a null ``pair_id`` are dropped.
    """
    turns = _prepare_turns(chosen, "chosen", turns_per_part).unionByName(
        _prepare_turns(rejected, "rejected", turns_per_part)
    )
    pairs_df = _find_shared_prefix(turns)
    multipart_ids = materialise_lookup(
        turns.where(f"turn < 0 OR turn >= {turns_per_part}")
        .select("pair_id")
        .distinct()
    )
    if multipart_ids.n_rows:
        multipart_df = _find_shared_prefix(
            join_lookup(
                turns, multipart_ids, ["pair_id"], "left_semi", spread_by="part"
            )
        )
        divergence_df = (
            multipart_df.where("chosen != rejected")
            .groupBy("pair_id")
            .agg(F.min("part").alias("fork"))
        )
        pairs_df = join_lookup(
            pairs_df, divergence_df, ["pair_id"], "left", spread_by="part"
        )
        pairs_df = pairs_df.withColumn(
            "n_shared", F.expr("IF(part > fork, 0, n_shared)")
        )

    section_exprs = {"prompt": "slice(chosen, 1, n_shared)"} | {
        s: f"slice({s}, n_shared + 1, size({s}))" for s in _SIDES
    }
    sections_df = pairs_df.selectExpr(
        "pair_id",
        "part",
        "n_shared",
        *(f"{expr} AS {name}" for name, expr in section_exprs.items()),
    )
    encoder = broadcast_model(chosen.sparkSession, TextEncoder(tokenizer_path))

    def render_and_tokenize(batches):
        for batch in batches:
            row_bytes = sum(_text_bytes(batch[name]) for name in section_exprs)
            for rows in (
                batch[chunk]
                for chunk in ragged.slice_by_size(row_bytes, ragged.SLICE_BYTES)
            ):
                columns = {
                    "pair_id": rows["pair_id"],
                    "part": rows["part"],
                    "n_shared_turns": rows["n_shared"],
                }
                columns |= {
                    name: _render_conversations(rows[name]) for name in section_exprs
                }
                columns["prompt_ids"], _ = _tokenize_conversations(
                    encoder.value, rows["prompt"]
                )
                for side in _SIDES:
                    columns[f"{side}_ids"], columns[f"{side}_mask"] = (
                        _tokenize_conversations(encoder.value, rows[side])
                    )
                yield pa.record_batch(columns)

    is_usable = F.array_contains("chosen_mask", True) & F.array_contains(
        "rejected_mask", True
    )
    return sections_df.mapInArrow(render_and_tokenize, _SCHEMA).withColumn(
        "is_usable", is_usable
    )


def _prepare_turns(df: DataFrame, side: str, turns_per_part: int) -> DataFrame:
    return df.where("pair_id IS NOT NULL").selectExpr(
        "bigint(pair_id) AS pair_id",
        "bigint(turn) AS turn",
        f"coalesce((turn - pmod(turn, {turns_per_part})) div {turns_per_part}, 0) AS part",
        f"'{side}' AS side",
        "struct(coalesce(role, '') AS role, coalesce(text, '') AS text) AS message",
    )


def _find_shared_prefix(turns: DataFrame) -> DataFrame:
    """Collect each side's ordered messages per pair and part, and add ``n_shared``, their common prefix length."""
    messages_template = "sort_array(collect_set(IF(side = '{0}', struct(turn IS NULL, turn, message), NULL))).message AS {0}"
    matches_expr = "array_append(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    return (
        turns.groupBy("pair_id", "part")
        .agg(*(F.expr(messages_template.format(side)) for side in _SIDES))
        .withColumn(
            "n_shared", F.expr(f"int(array_position({matches_expr}, false)) - 1")
        )
    )


def _offsets(conversations: pa.ListArray) -> np.ndarray:
    return ragged.lengths_to_offsets(conversations.value_lengths().to_numpy())


def _text_bytes(conversations: pa.ListArray) -> np.ndarray:
    turn_bytes = pc.binary_length(conversations.flatten().field("text")).to_numpy()
    return ragged.list_sums(turn_bytes, _offsets(conversations), np.int64)


def _render_conversations(conversations: pa.ListArray) -> pa.Array:
    roles, texts = (
        column.cast(pa.string()) for column in conversations.flatten().flatten()
    )
    turns = pc.binary_join_element_wise(
        TURN_START, roles, "\n", texts, TURN_END, "\n", ""
    )
    return pc.binary_join(ragged.as_lists(turns, _offsets(conversations)), "")


def _tokenize_conversations(
    encoder: TextEncoder, conversations: pa.ListArray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return token ids and loss masks. Roles and texts are encoded separately, so no token crosses a mask boundary."""
    roles, texts = conversations.flatten().flatten()
    token_ids, offsets = encoder.encode(
        pa.concat_arrays([roles, texts, pa.array(["\n"], texts.type)])
    )
    token_ids = np.append(
        token_ids, [encoder.vocabulary_size, encoder.vocabulary_size + 1]
    ).astype(np.int32)
    offsets = np.append(offsets, offsets[-1] + [1, 2])

    # Each turn consists of six encoded segments.
    role_idx, text_idx = np.arange(2 * len(roles)).reshape(2, -1)
    newline_idx, start_idx, end_idx = 2 * len(roles) + np.arange(3)
    segments = np.column_stack(
        np.broadcast_arrays(
            start_idx, role_idx, newline_idx, text_idx, end_idx, newline_idx
        )
    )
    loss_mask = np.outer(
        pc.equal(roles, TRAINED_ROLE).to_numpy(False),
        [False, False, False, True, True, False],
    )
    lengths = np.diff(offsets)[segments]
    conversation_offsets = ragged.lengths_to_offsets(lengths.sum(axis=1))[
        _offsets(conversations)
    ]
    return (
        ragged.as_lists(
            token_ids[ragged.concat_ranges(offsets[segments].ravel(), lengths.ravel())],
            conversation_offsets,
        ),
        ragged.as_lists(
            np.repeat(loss_mask.ravel(), lengths.ravel()), conversation_offsets
        ),
    )

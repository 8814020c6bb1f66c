"""Pack documents into training sequences by best-two-fit (Friesen and Langston, SIAM J. Discrete Math., 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced with the
best-fitting pair of unpacked pieces, if that leaves less unused capacity.

Pieces of equal length are interchangeable, so the bin packing is planned once for the whole corpus from its length
histogram. Tasks then rank the pieces of each length and use the rank to look up their slot. The result matches the
sequential algorithm run on all pieces, regardless of partitioning.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.sql import identifier, literal_list
from unbasket.llm import ragged
from unbasket.llm.frames import broadcast_model
from unbasket.llm.tokens import TextEncoder
from unbasket.operators.lookups import local_frame
from unbasket.storage import materialise

# Approximate number of equal-sized salted groups used for ranking, which spread a skewed length across tasks.
RANK_GROUPS = 8192

_SLOT_SCHEMA = "size int, first_rank bigint, end_rank bigint, uses int, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document's ``text``, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and only their first piece may be short. Output rows have
    ``doc_id``, a zero-based ``piece`` index, the ``start`` offset in the document, ``length``, and the token ``ids``
    as little-endian unsigned 32-bit integers. Null or empty text yields only ``eos_id``. Each input row is treated
    as a separate document, even if its ``doc_id`` is null or duplicated.
    """
    encoder = broadcast_model(docs.sparkSession, TextEncoder(tokenizer_path))

    def tokenize_and_split(batches):
        for batch in batches:
            for chunk in ragged.text_slices(batch["text"]):
                token_ids, offsets = encoder.value.encode(batch["text"][chunk], eos_id)
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = ragged.parent_indices(piece_counts)
                piece_indices = ragged.concat_ranges(0, piece_counts)
                stops = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                starts = np.maximum(stops - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": starts,
                        "length": stops - starts,
                        "ids": ragged.as_binary(
                            token_ids, ragged.lengths_to_offsets(stops - starts)
                        ),
                    }
                )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_two_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` (contiguous from 0) and the ``offset`` within that sequence.

    Both columns are null if the length is null or outside 1 to ``capacity``. Rows of equal length are assigned in
    content hash order. Sequences with the same combination of lengths have adjacent ids, so shuffle them before
    training. ``pieces`` is computed once and shuffled once.
    """
    size_col = F.expr(f"int(IF(length BETWEEN 1 AND {capacity}, length, 0)) AS size")
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = F.xxhash64(
        *(
            identifier(name)
            for name, data_type in pieces.dtypes
            if "map<" not in data_type
        )
    )
    items_df = materialise(
        pieces.select(F.struct("*").alias("item"), size_col, row_hash.alias("draw"))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in items_df.groupBy("size").count().collect():
        histogram[length] = count

    # Safe to broadcast: the number of slots is bounded by the capacity, regardless of corpus size.
    slots_df = F.broadcast(
        local_frame(pieces.sparkSession, _plan_slots(histogram), _SLOT_SCHEMA).alias(
            "slot"
        )
    )
    join_condition = F.expr(
        "ranked.size = slot.size AND rank >= first_rank AND rank < end_rank"
    )
    packed_df = (
        _rank_within_size(items_df, histogram)
        .alias("ranked")
        .join(slots_df, join_condition, "left")
    )
    return packed_df.selectExpr(
        "item.*",
        "first_sequence + (rank - first_rank) div uses AS sequence_id",
        "first_offset + (rank - first_rank) % uses * slot.size AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Group packed pieces by ``sequence_id``, concatenating ``ids`` and collecting ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_sequences(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and its repeat count, given counts for lengths 0..capacity."""
    remaining = np.concatenate([[0], histogram[1:]])
    capacity = len(histogram) - 1
    while remaining.any():
        available, free_space, greedy_pattern = remaining.copy(), capacity, Counter()
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            length = int(candidate_lengths[-1])
            greedy_pattern[length] = min(int(available[length]), free_space // length)
            available[length] -= greedy_pattern[length]
            free_space -= greedy_pattern[length] * length
        shortest = min(greedy_pattern)
        pair = _find_best_fit_pair(available, free_space + shortest)
        pattern = (
            greedy_pattern - Counter([shortest]) + Counter(pair)
            if sum(pair) > shortest
            else greedy_pattern
        )
        # The pattern repeats as long as every piece considered while building it is still available.
        repeats = min(
            (int(remaining[length]) - max(count, greedy_pattern[length])) // count + 1
            for length, count in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum within ``free_space``. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((longer > shorter) | (available[shorter] > 1), shorter + longer, 0)
    return (
        (int(shorter[sums.argmax()]), int(longer[sums.argmax()])) if sums.any() else ()
    )


def _plan_slots(histogram: np.ndarray) -> Iterator[tuple]:
    """Yield ``_SLOT_SCHEMA`` rows, each mapping a rank range of one length to positions in a pattern's sequences."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_size(items_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each item's zero-based ``rank`` among items of the same size."""
    salt_counts = np.maximum(
        np.ceil(histogram * (RANK_GROUPS / max(histogram.sum(), 1))), 1
    ).astype(int)
    salted_df = items_df.selectExpr(
        "*", f"pmod(draw, array({literal_list(salt_counts)})[size]) AS salt"
    )
    # Safe to collect: at most RANK_GROUPS rows, plus one per size.
    group_offsets, running_counts = [], Counter()
    for size, salt, count in sorted(
        salted_df.groupBy("size", "salt").count().collect()
    ):
        group_offsets.append((size, salt, running_counts[size]))
        running_counts[size] += count
    offsets_df = local_frame(
        items_df.sparkSession, group_offsets, "size int, salt bigint, n_earlier bigint"
    )
    return salted_df.join(F.broadcast(offsets_df), ["size", "salt"]).selectExpr(
        "item",
        "size",
        "n_earlier + row_number() OVER (PARTITION BY size, salt ORDER BY draw) - 1 AS rank",
    )

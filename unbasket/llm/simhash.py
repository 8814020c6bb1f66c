"""SimHash near-duplicate detection, with candidates from Golay-code fuzzy hashing (Berkovich and El-Qawasmeh, 2000).

The Golay code is perfect: every 23-bit word decodes to exactly one of its 4096 codewords. A word's *fuzzy keys* are
the indices of the codewords that it and its 23 one-bit neighbours decode to, giving either one or six keys. Two words
within Hamming distance 2 share a neighbour, and therefore a key.

A fingerprint has three segments, so two bit flips leave at least one intact. A bucket key combines one segment's exact
bits with a fuzzy key of the next 23 bits. Every near-duplicate pair therefore shares a bucket, where it is found by a
self-join and verified by its full Hamming distance. Oversized buckets use an exact method that avoids the self-join.
"""

from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.llm import ragged
from unbasket.llm.frames import add_columns
from unbasket.llm.words import split_words, word_rule
from unbasket.operators.graphs import connected_components
from unbasket.operators.lookups import join_lookup, local_frame, materialise_lookup
from unbasket.storage import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets with more distinct fingerprints than this are excluded from the self-join.
MAX_JOINED_BUCKET = 16

# The generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CODE_BITS = 23
_CHECK_BITS = 11

# The lowest bit and the width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

_WORD_RULE = word_rule(rb"[\x20\x09-\x0D]", fold_case=True)
_SHINGLE_BATCH_SIZE = 2**15


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank texts get fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = split_words(texts, _WORD_RULE)
        data = words.data.tobytes()
        lengths = np.minimum(words.counts, shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        first_words = ragged.concat_ranges(words.offsets[:-1], counts)
        offsets = ragged.lengths_to_offsets(counts)
        starts = words.starts[first_words]
        stops = words.starts[first_words + np.repeat(lengths, counts)] - 1
        bit_counts = np.zeros((8, 8, len(texts)), np.int64)
        for base in range(0, len(first_words), _SHINGLE_BATCH_SIZE):
            batch = slice(base, base + _SHINGLE_BATCH_SIZE)
            shingles = [
                data[start:stop]
                for start, stop in zip(starts[batch].tolist(), stops[batch].tolist())
            ]
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                "<u8",
                len(shingles),
            )
            by_byte = hashes.view(np.uint8).reshape(-1, 8).T.copy()
            bounds = np.clip(offsets - base, 0, len(hashes))
            for bit in range(8):
                bit_counts[:, bit] += ragged.list_sums(
                    by_byte >> bit & 1, bounds, np.uint16
                )
        majority = np.packbits(
            2 * bit_counts.reshape(64, -1).T > counts[:, None],
            axis=1,
            bitorder="little",
        )
        return ragged.as_struct(
            fingerprint=np.ascontiguousarray(majority).view("<i8").ravel()
        )

    return add_columns(
        docs,
        "fingerprint bigint",
        lambda texts: ragged.map_slices(compute_simhash, texts),
        "text",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster rows by ``text``, returning each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``is_first`` flags that document, with ties broken by the lowest text hash.
    Texts without words form a regular group. Null ids are included and sort last. Rows that share an id are connected
    only if their texts are.
    """
    fingerprinted = add_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialise(
        fingerprinted.selectExpr("doc_id", "xxhash64(text) AS text_hash", "fingerprint")
    )
    sort_key = "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash)"
    # Deduplicate so that later steps process one row per fingerprint.
    deduped = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.expr(f"min({sort_key}) AS own"), F.expr("count(*) AS n")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(deduped, max_distance)
    ).toDF("fingerprint", "component")
    grouped = materialise(
        deduped.join(components, "fingerprint", "left")
        .where("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "own", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical = grouped.groupBy("component").agg(F.min("own").alias("head"))
    assignments = join_lookup(
        grouped, canonical, ["component"], spread_by="fingerprint"
    ).select("fingerprint", "head")
    return join_lookup(
        fingerprints, assignments, ["fingerprint"], "left", spread_by="doc_id"
    ).selectExpr(
        *fingerprints.columns,
        "coalesce(head.doc_id, doc_id) AS component_id",
        f"head IS NULL OR head = {sort_key} AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified copy of the first row of each group from :func:`near_duplicate_groups`."""
    row_key = F.expr("concat_ws(' ', doc_id, text_hash)").alias("row_key")
    duplicate_keys = materialise_lookup(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(row_key)
        .agg(F.bool_or("is_first").alias("stays"), F.count("*").alias("n_rows"))
        .where("NOT stays OR n_rows > 1")
        .select("row_key", "stays")
    )
    keyed = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS row"
    ).select(row_key, "row")
    deduped = join_lookup(keyed, duplicate_keys, ["row_key"], "left_anti")
    if (repeated_keys := materialise_lookup(duplicate_keys.rows.where("stays"))).n_rows:
        deduped = deduped.union(
            join_lookup(keyed, repeated_keys, ["row_key"], "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return deduped.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance``."""
    if max_distance not in (0, 1, 2):
        raise ValueError("Golay keys find every link only up to a distance of 2 bits.")
    keys = _bucket_keys(fingerprints)
    shared_buckets = keys.groupBy("bucket").count().where("count > 1")
    members = materialise(
        join_lookup(keys, shared_buckets, ["bucket"], spread_by="fingerprint")
    )
    joinable = members.where(f"count <= {MAX_JOINED_BUCKET}").select(
        "bucket", "fingerprint"
    )
    pairs = (
        joinable.toDF("bucket", "a")
        .join(joinable.toDF("bucket", "b"), "bucket")
        .where("a < b")
        .drop("bucket")
    )
    oversized = (
        members.where(f"count > {MAX_JOINED_BUCKET}").select("fingerprint").distinct()
    )
    return pairs.union(_edges_by_midpoint(oversized)).where(
        f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    )


def decoding_table() -> list[tuple[int, int]]:
    """Return (syndrome, correction) rows. XORing a word's upper 12 bits with a correction gives one of its fuzzy keys.

    A neighbour is at most three bits from its codeword, so the table covers error patterns of up to four bits.
    """
    syndromes = [_syndrome(1 << bit) for bit in range(_CODE_BITS)]
    errors = (
        bits for weight in range(5) for bits in combinations(range(_CODE_BITS), weight)
    )
    return [
        (
            reduce(xor, (syndromes[i] for i in bits), 0),
            sum(1 << i for i in bits) >> _CHECK_BITS,
        )
        for bits in errors
    ]


def _syndrome(word: int) -> int:
    """Return the remainder of ``word`` divided by the generator polynomial."""
    while word >> _CHECK_BITS:
        word ^= _GENERATOR << (word.bit_length() - _GENERATOR.bit_length())
    return word


def _bucket_keys(fingerprints: DataFrame) -> DataFrame:
    """Expand each ``fingerprint`` into one row per ``bucket`` it belongs to (16 on average)."""

    def bits_sql(offset: int, width: int) -> str:
        return f"(shiftrightunsigned(fingerprint, {offset}) | shiftleft(fingerprint, {64 - offset})) & {2**width - 1}"

    segments = ", ".join(
        f"({bits_sql(offset, width)}) * {len(_SEGMENTS)} + {index}, {bits_sql(offset + width, _CODE_BITS)}"
        for index, (offset, width) in enumerate(_SEGMENTS)
    )
    masks = (
        sum((_syndrome(1 << bit) >> row & 1) << bit for bit in range(_CODE_BITS))
        for row in range(_CHECK_BITS)
    )
    syndrome = " + ".join(
        f"(bit_count(word & {mask}) & 1) * {2**row}" for row, mask in enumerate(masks)
    )
    corrections = local_frame(
        fingerprints.sparkSession, decoding_table(), "syndrome int, correction int"
    )
    return (
        fingerprints.selectExpr(
            "fingerprint", f"stack({len(_SEGMENTS)}, {segments}) AS (exact, word)"
        )
        .selectExpr("*", f"{syndrome} AS syndrome")
        .join(F.broadcast(corrections), "syndrome")
        .selectExpr(
            f"shiftleft(exact, {_CODE_BITS - _CHECK_BITS}) | (shiftright(word, {_CHECK_BITS}) ^ correction) AS bucket",
            "fingerprint",
        )
    )


def _edges_by_midpoint(fingerprints: DataFrame) -> DataFrame:
    """Return edges that connect all fingerprints within Hamming distance 2, using 65 rows per fingerprint.

    Any such pair is within one bit of a common midpoint. The fingerprints around a midpoint (at most 65) are all
    within two bits of each other, so it is enough to connect each to the one nearest the midpoint.
    """
    flip_masks = (
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    return (
        fingerprints.selectExpr("fingerprint", f"explode({flip_masks}) AS flip")
        .selectExpr(
            "fingerprint", "flip != 0 AS is_flipped", "fingerprint ^ flip AS midpoint"
        )
        .selectExpr(
            "first(fingerprint) OVER (PARTITION BY midpoint ORDER BY is_flipped, fingerprint) AS a",
            "fingerprint AS b",
        )
    )

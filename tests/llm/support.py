"""Small test corpora and a reference tokeniser for checking operator output."""

import random
import struct
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from unbasket.llm.tokens import vocabulary_path
from unbasket.operators.lookups import local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two words",
    "  padded,  and\n\nbroken.\r\nUp  \n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße é ́",
    "no  break  em　\n wide\u0085 next\x1c sep \x00 nul",
    "日本語の文。🙂🙂 it's they'll 1,234.5 a.b,c...",
    "a text that names <|endoftext|> and <|im_end|>",
    "x" * 30_000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "size",
    "rank",
    "item",
    "row",
    "n_words",
    "score",
    "shard",
    "fingerprint",
    "_earlier",
    "_key",
    "a.b",
]


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "zé"),
):
    """Generate deterministic synthetic text from random syllables and punctuation."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents():
    """Return ``(doc_id, text)`` rows with nulls, duplicates, boundary IDs and a very long document."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, generate_text(n, 5 + 7 * n)) for n in range(30)),
        (200, generate_text(0, 150_000)),
    ]
    id_edge_cases = [
        (104, "another text of that id"),
        (None, "no id"),
        (-(2**63), "a"),
        (2**63 - 1, "a"),
    ]
    return [*rows, rows[15], rows[15], *id_edge_cases]


def create_partitioned_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with up to three partitions and extra columns to test for name collisions."""
    return (
        local_frame(spark, rows, schema)
        .selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))
        .coalesce(3)
    )


def read_parquet_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def tokenizer_of(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def plain_ids(name, text):
    return tokenizer_of(name).encode(text or "", add_special_tokens=False).ids


def encode_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)

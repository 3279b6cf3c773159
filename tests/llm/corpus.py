"""Small synthetic corpora and helpers for tests."""

import os
import random
from pathlib import Path

import duckdb

from tests.support import sort_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba be bi do du fa ge ha ki lo me nu pa ra se ti vo we ya zu ré ßo".split()

# Edge cases: null, empty and whitespace-only text, unusual characters and control tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two   WORDS\n",
    "İstanbul ΟΔΟΣ e\u0301 \u0301x no\xa0break\u2003wide \x1c \x00 \x01 🏠🏠 漢字かな",
    "<s> </s> <unk> <0x41> <|endoftext|> it's 1234",
]


def prose(rng: random.Random, num_words: int) -> str:
    syllables = (rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_random_word(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def query_duckdb(sql: str, folder: str, *tables: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return sort_rows(connection.sql(sql).fetchall())


def find_component_representatives(count: int, is_linked) -> list[int]:
    """Return the smallest index in each item's connected component, by checking all pairs."""
    roots = list(range(count))
    for j in range(count):
        for i in range(j):
            low, high = sorted((roots[i], roots[j]))
            if low != high and is_linked(i, j):
                roots = [low if root == high else root for root in roots]
    return roots


def hamming_distance(a: int, b: int) -> int:
    return ((int(a) ^ int(b)) % 2**64).bit_count()

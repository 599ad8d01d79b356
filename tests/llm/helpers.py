"""Helpers for building small corpora with many duplicates and edge cases. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, create_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc variant digest token count first finding spans words hash shard host blob key _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ONE",
    "é É ß 漢字 😀 a b",
    "... !!!",
    "x" * 300,
    "nul\0byte",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocab_size
        )
    return words


def assign_ids(texts, seed: int = 0) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random id. Ids are unordered and may be negative or exceed 32 bits."""
    texts = list(texts)
    return list(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def create_documents_df(spark, rows, num_partitions: int = 3):
    return create_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS], "1 AS `a.b`"
    )


def write_tables(source_dir, **tables) -> str:
    """Write each table, given as a dictionary of columns, to a Parquet file."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), Path(source_dir) / f"{name}.parquet")
    return str(source_dir)


def assert_matches_sql(df, source_dir: str, sql: str) -> None:
    """Assert that ``df`` matches a SQL query over the tables in ``source_dir``, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings", "benchmark", "labels"):
            if (path := Path(source_dir) / f"{table}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)

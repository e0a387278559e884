"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cubeloom.sources.scratch import create_local_dataframe

EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    "",
    " \t\n",
    "one",
    "ONE",
    "é 中文 😀 x",
    "a\0b",
    "x" * 20_000,
)

_SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiouéö"]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a low probability of repeated 5-grams."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Key the texts by unique random IDs, including negative and very large values."""
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True))


def documents(
    spark: SparkSession, texts: dict[int, str | None], *conflicting_cols: str
) -> DataFrame:
    """Create a documents DataFrame, with optional extra columns to test column name collisions."""
    docs_df = create_local_dataframe(
        spark, list(texts.items()), "doc_id long, text string"
    )
    return docs_df.select("*", *(lit("extra").alias(name) for name in conflicting_cols))


def generated(test_data: Path, table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(test_data / scale / f"{table}.parquet").to_pylist()


def load_generated_texts(
    test_data: Path, scale: str = "sf0.001"
) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in generated(test_data, "documents", scale)
    }

"""Synthetic text data and reference helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic edge cases: null, empty and whitespace-only text, all separator types, and multiple Unicode scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  one\tONE\n\none\r\none\n",
    "no break em\u0085next\x1cfile\x00nul ​",
    "İstanbul ΟΔΟΣ Straße é é ǅ 漢字かな 👩‍👩‍👧 ١٢٣ ½",
    "a # b * c $ d % e & f | g < h > i",
    "x" * 70_000,
    "la " * 400,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "group",
    "key",
    "size",
    "score",
    "kept",
    "version",
    "others",
    "cut",
    "bucket",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
_FUNCTION_WORDS = "the of and to a in is it on as".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    def random_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return [random_word() for _ in range(count)]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    sentences = (
        " ".join(random_words(rng, rng.randint(6, 16))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return one row per edge-case text, plus a duplicate row and a row with a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "a text without an id"),
    ]

"""Synthetic documents, including edge cases that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "id",
    "variant",
    "score",
    "keep",
    "digest",
    "fingerprint",
    "removed",
    "size",
    "group",
    "shard",
    "hash",
    "draw",
    "start",
    "count",
    "n_removed",
    "_hash",
    "_salt",
    "a.b",
)
_SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "vé", "zu", "an", "or")


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate deterministic pseudo-words from random syllables."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text with nine words per sentence and two sentences per line."""
    words = generate_words(seed, num_words)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\n\r\n"),
    (9_004, "x"),
    (9_005, "\x00\x00 ÀÉ 漢字 🙂\u00a0?"),
    (9_006, generate_text("very long", 30_000)),
    (9_007, generate_text("repeated row", 120)),
    (9_007, generate_text("repeated row", 120)),
    (9_008, generate_text("one id", 120)),
    (9_008, generate_text("two texts", 120)),
    (None, generate_text("no id", 120)),
    (None, None),
    (-5, generate_text("negative id", 120)),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ids and texts in three partitions, plus ``CONFLICTING_COLUMNS``."""
    df = create_small_df(spark, rows, "doc_id long, text string").coalesce(3)
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders ids with nulls last."""
    return doc_id is None, doc_id or 0

"""Helpers for building small test corpora. All words, pages and credentials are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def make_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def make_text(num_words: int, seed: int) -> str:
    return " ".join(make_words(num_words, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new, unique words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCS_SCHEMA, *enumerate(texts))


# Null and blank texts, a null id, a duplicate row, an id with two texts, and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, make_text(30, seed=1)),
    (5, make_text(30, seed=2)),
    (5, make_text(30, seed=2)),
    (6, make_text(30, seed=3)),
    (6, "Ünï 日本語 \N{GRINNING FACE} nul\0byte"),
    (7, make_text(60_000, seed=4)),
]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def create_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    return with_conflicting_columns(
        table(spark, DOCS_SCHEMA, *EDGE_CASE_ROWS), *conflicting_columns
    )


def reference_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels

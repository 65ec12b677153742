"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.corpus import CORPUS_SCHEMAS
from fareloom.sources.tables import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "document",
    "row",
    "copies",
    "kept",
    "size",
    "score",
    "position",
    "node",
    "_slice",
    "a.b",
]


def generate_text(
    seed: object, n_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu pel dan"
) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = []
    for i in range(n_words):
        word = "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        words.append({0: word.capitalize(), 9: f"{word}."}.get(i % 10, word))
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], seed: object = "x") -> str:
    """Replace the words at ``positions`` with random ones."""
    words = text.split()
    for position in positions:
        words[position] = "".join(
            random.Random(f"{seed} {position}").choices("cfghjqwxy", k=7)
        )
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls in each column, empty and very long texts, duplicate rows and a duplicate ID."""
    duplicate_row = (first_id + 6, generate_text("twice", 80), "en", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "en", "web"),
        (first_id + 2, " \t\r\n", "en", None),
        (first_id + 3, "12 345 !?", None, "web"),
        (first_id + 4, generate_text("long", 60_000), "en", "web"),
        (first_id + 5, "é" * 150_000 + "\x00😀", "en", "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 7, generate_text("one id", 70), "en", "web"),
        (first_id + 7, generate_text("two texts", 70), "en", "web"),
        (None, generate_text("no id", 90), "en", "web"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding columns to test name collisions."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    df = create_local_df(spark, padded_rows, CORPUS_SCHEMAS["documents"]).repartition(
        partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def run_sql(statement: str, **tables: DataFrame) -> list[dict]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

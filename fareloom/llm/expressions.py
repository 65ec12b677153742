"""Shared column expressions for text and arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# For word counts, a word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in ``text`` that match a regex character class, given without its brackets.

    This is fastest when matches are rare.
    """
    return F.length(F.regexp_replace(text, f"[^[{character_class}]]+", "")).cast(
        "bigint"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def prefix_scan(
    counts: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, over an array of counts.

    Uses recursive doubling (Hillis-Steele), because appending one element at a time takes quadratic time.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def build_steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    return let(
        counts, lambda values: F.aggregate(build_steps(values), values, apply_step)
    )

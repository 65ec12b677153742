"""Quality filtering: fixed base rules, then robust outlier rejection within each language and source.

Distributions differ between sources, and low-quality documents would bias an ordinary mean. Each document's
statistics are therefore compared with a minimum covariance determinant estimate for its own stratum. Only DataFrame
functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.corpus import row_key, text_or_empty, exclude_rows
from fareloom.llm.expressions import WORD_PATTERN, count_characters, let, split_words
from fareloom.llm.robust import MinimumCovarianceDeterminant, chi_square_quantile
from fareloom.operators.keyed import broadcast_if_small
from fareloom.session import checkpoint, materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

# Maps each transformed statistic to its standard deviation floor. Square roots and logarithms make the statistics
# approximately normal. Length is excluded because it does not indicate low quality.
STATISTICS = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.07,
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50

    false_alarm_rate: float = 1e-4
    """Expected fraction of a normally distributed stratum that exceeds the distance threshold."""

    min_stratum: int = 30
    """A (language, source) stratum with fewer distinct documents falls back to its language's pooled estimate."""


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document's ``text`` relative to documents with the same ``lang`` and ``source``.

    Returns, per row: ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, the squared Mahalanobis ``distance``, ``kept``
    and ``row_key``. Documents that fail a base rule, including null and empty texts, have no distance and are excluded
    from fitting. Duplicates count once in an estimate, and duplicate rows get the same result. A null language or
    source is treated as a regular value, null ids are allowed, and empty input returns no rows. Texts are not
    truncated.
    """
    counts = materialize(count_text_features(documents), "quality-counts")
    too_short = F.col("n_words") < max(1, rules.min_words)
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, STATISTICS)))
    source_stratum = F.struct("lang", "source", F.lit(False).alias("pooled"))
    pooled_stratum = F.struct(
        "lang", F.lit(None).cast("string").alias("source"), F.lit(True).alias("pooled")
    )

    samples = materialize(
        counts.filter(~base_failed).select("lang", "source", *COUNT_COLUMNS).distinct(),
        "quality-sample",
    )
    stratum_sizes = samples.groupBy(source_stratum.alias("own")).count()
    large_strata = broadcast_if_small(
        stratum_sizes.filter(F.col("count") >= rules.min_stratum).select("own")
    )

    def with_stratum_and_features(df: DataFrame) -> DataFrame:
        return df.join(large_strata, source_stratum == F.col("own"), "left").withColumn(
            "vector", feature_vector
        )

    estimator = MinimumCovarianceDeterminant(floors=list(STATISTICS.values()))
    both_strata = F.explode(F.array_compact(F.array("own", pooled_stratum))).alias(
        "stratum"
    )
    estimates = estimator.fit(
        checkpoint(with_stratum_and_features(samples).select(both_strata, "vector"))
    )
    stratified = with_stratum_and_features(counts).withColumn(
        "stratum", F.coalesce("own", pooled_stratum)
    )
    max_distance = chi_square_quantile(1 - rules.false_alarm_rate, len(STATISTICS))
    return estimator.with_distance(
        stratified.join(estimates, "stratum", "left")
    ).select(
        "row_key.doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        "distance",
        (~base_failed & (F.col("distance") <= max_distance)).alias("kept"),
        "row_key",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return exclude_rows(
        documents,
        row_key("lang", "source"),
        evaluate_quality(documents, rules).filter(~F.col("kept")),
    )


def count_text_features(documents: DataFrame) -> DataFrame:
    """Return ``row_key``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` for every row.

    Only lines that contain a word are counted. ``n_repeat_words`` is the number of words covered by a trigram that
    occurs more than once in the text.
    """
    text = F.col("text")
    stratum_columns = [F.col(name).cast("string") for name in ("lang", "source")]
    tokenized = documents.select(
        row_key("lang", "source"), *stratum_columns, text_or_empty()
    ).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_characters(text, "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeat_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": count_characters(text, r"\p{Lu}"),
        "n_non_letters": count_characters(text, r"^\p{L}\p{M}\s"),
    }
    return tokenized.select(
        "row_key",
        "lang",
        "source",
        *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS],
    )


def _count_repeat_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by at least one repeated n-gram.

    Sorting makes equal n-grams adjacent. A fast first pass sorts all n-grams as packed integers (32 bits of hash, 32
    bits of position). The few with a duplicate hash are then sorted by their words for an exact comparison.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_matches(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda x, i: key(x).isin(
                    *[key(F.get(ordered, i + offset)) for offset in (-1, 1)]
                ),
            )

        return let(F.sort_array(entries), keep_adjacent_matches)

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - ngram_size), pack_ngram
    )
    candidates = find_duplicates(packed_ngrams, lambda packed: F.shiftright(packed, 32))
    repeated = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda entry: entry.window
    )
    return F.when(
        F.size(words) > ngram_size,
        let(F.sort_array(repeated.start), count_covered_words),
    ).otherwise(0)

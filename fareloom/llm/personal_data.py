"""Personal data (PII) detection using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

High-recall patterns generate candidate spans. Regex, gazetteer and context labelers each vote for a candidate, vote
against it, or abstain. Expectation-maximisation estimates each labeler's accuracy from their agreement across the
corpus. The resulting soft labels train a span classifier, which also uses the candidate's kind and context features.

Texts are processed with DataFrame functions only and are never shuffled. Fitting needs only a count per vote
combination, and the number of combinations is fixed.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.corpus import document_id, text_or_empty
from fareloom.llm.expressions import let, prefix_scan, total
from fareloom.llm.logistic import fit_logistic, logit, sigmoid
from fareloom.llm.span_kinds import IMPERSONAL_WORDS, KINDS, SpanKind, any_word_pattern

LABELERS = ("strict_form", "noise", "gazetteer", "words_before", "words_after")
CONTEXT_FEATURES = ("quoted", "after_label", "opens_sentence")

_CONTEXT_CHARS = 40

# Context words that, respectively, precede a non-personal number, follow a person, and follow a non-personal value.
_CATALOGUE_WORDS = "build checksum commit figure hash invoice isbn md5 order release serial sha sku version".split()
_PERSONAL_VERBS = [
    "asked",
    "died",
    "lives",
    "replied",
    "said",
    "says",
    "told",
    "was born",
    "works",
    "wrote",
]
_UNITS = "bytes dollars eur gb inc kg km license ltd mb units usd".split()

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_NO_VOTE_PROBABILITY = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    accuracies: dict[str, float]
    """Estimated accuracy of each labeler when it does not abstain."""

    coefficients: tuple[float, ...]
    """Log-odds weights, in order: positive labeler votes, negative labeler votes, context features, span kinds."""

    def probability(self, candidate: Column) -> Column:
        votes = [candidate.votes[i] for i in range(len(LABELERS))]
        features = [vote == 1 for vote in votes] + [vote == -1 for vote in votes]
        features += [candidate.settings[i] for i in range(len(CONTEXT_FEATURES))]
        features += [candidate.kind == kind.name for kind in KINDS]
        log_odds = total(
            feature.cast("int") * weight
            for feature, weight in zip(features, self.coefficients, strict=True)
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit a classifier on the unlabelled candidates in ``documents``, falling back to the priors if there are none.

    A candidate with no positive votes is assumed not to be PII. Each combination is weighted by the square root of its
    count, so that a heavily duplicated page can't dominate the fit.
    """
    candidates = (
        _with_candidates(documents)
        .select(F.inline_outer("candidates"))
        .filter("kind is not null")
    )
    vote_counts = sorted(
        candidates.groupBy("kind", "votes", "settings").count().collect()
    )
    votes = np.array([row.votes for row in vote_counts]).reshape(-1, len(LABELERS))
    context_features = np.array([row.settings for row in vote_counts]).reshape(
        -1, len(CONTEXT_FEATURES)
    )
    kinds = np.array(
        [[row.kind == kind.name for kind in KINDS] for row in vote_counts]
    ).reshape(-1, len(KINDS))
    weights = np.sqrt([row["count"] for row in vote_counts])

    accuracies = estimate_accuracies(votes, weights)
    soft_labels = sigmoid(
        votes @ logit(accuracies)
        + logit(_NO_VOTE_PROBABILITY) * ~(votes == 1).any(axis=1)
    )
    features = np.hstack([votes == 1, votes == -1, context_features, kinds]).astype(
        float
    )
    vote_logits = logit(accuracies)
    bias = logit(_NO_VOTE_PROBABILITY)
    prior = np.concatenate(
        [
            vote_logits - bias,
            bias / 2 - vote_logits,
            np.zeros(len(CONTEXT_FEATURES)),
            np.full(len(KINDS), bias),
        ]
    )
    coefficients = fit_logistic(features, soft_labels, weights, prior)
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())), tuple(coefficients.tolist())
    )


def estimate_accuracies(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by EM over rows of votes (1, -1, or 0 to abstain), assuming independent errors."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(1000):
        pii_probability = sigmoid(votes @ logit(accuracies))[:, None]
        expected_correct = weights @ (
            (votes == 1) * pii_probability + (votes == -1) * (1 - pii_probability)
        )
        updated = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            weights @ (votes != 0) + _PRIOR_VOTES
        )
        if np.allclose(updated, accuracies, rtol=0, atol=1e-9):
            break
        accuracies = updated
    return accuracies


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Detect and redact personal data in the full ``text`` of every row.

    Returns ``doc_id``, ``spans`` and the ``redacted`` text. A span has ``kind``, ``start`` and ``end`` (code points,
    end exclusive), the classifier's ``probability`` and ``base``. Spans are ordered by kind, as in ``KINDS``, then by
    start; spans of different kinds may overlap. A span of a base kind is reported if and only if it passes strict
    format validation. Other kinds are reported if their probability is at least ``threshold``.

    A null text is treated as empty and has no spans. Duplicate rows and null ids pass through, and empty input returns
    no rows.
    """

    def classify_candidate(candidate: Column) -> Column:
        fields = [
            candidate[name].alias(name) for name in ("kind", "start", "end", "base")
        ]
        span = F.struct(*fields, classifier.probability(candidate).alias("probability"))
        is_strict_match = candidate.votes[LABELERS.index("strict_form")] == 1
        return let(
            span,
            lambda s: F.when(
                F.when(s.base, is_strict_match).otherwise(s.probability >= threshold), s
            ),
        )

    spans = F.array_compact(F.transform("candidates", classify_candidate))
    annotated = _with_candidates(documents).withColumn("spans", spans)
    return annotated.select(
        "doc_id",
        "spans",
        _redact_spans(F.col("text"), F.col("spans")).alias("redacted"),
    )


def _with_candidates(documents: DataFrame) -> DataFrame:
    text = F.col("text")
    texts = documents.select(document_id(), text_or_empty())
    texts = texts.withColumns({"digit": text.rlike("[0-9]"), "at": text.contains("@")})
    return texts.select(
        "doc_id", "text", _build_candidates_column().alias("candidates")
    )


@cache
def _build_candidates_column() -> Column:
    """Build the candidate extraction expression. Cached because building it takes thousands of JVM calls."""
    text = F.col("text")
    search_texts = [
        F.when(F.col(kind.needs), text).otherwise("") if kind.needs else text
        for kind in KINDS
    ]
    return F.concat(*map(_extract_candidates, search_texts, KINDS))


def _extract_candidates(text: Column, kind: SpanKind) -> Column:
    """Extract the matches of ``kind`` with their votes. Offsets and context come from the gaps between matches."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def to_candidate(end: Column, i: Column) -> Column:
            before = F.lower(F.right(gaps[i], F.lit(_CONTEXT_CHARS)))
            after = F.lower(F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)))
            context = F.array(before, matches[i], after)
            return let(
                context, lambda ctx: _build_candidate(kind, ctx[0], ctx[1], ctx[2], end)
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas), to_candidate)

    def process_matches(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, kind.pattern)),
            lambda gaps: build_candidates(matches, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), process_matches)


def _build_candidate(
    kind: SpanKind, before: Column, value: Column, after: Column, end: Column
) -> Column:
    def vote(positive: Column | bool, negative: Column | bool) -> Column:
        return F.when(F.lit(negative), -1).when(F.lit(positive), 1).otherwise(0)

    def preceded_by(pattern: str) -> Column:
        return before.rlike(
            rf"{pattern}[^\p{{L}}\p{{N}}]*(?:(?:at|is|me|no|number|on|to|us|was)\P{{L}}+){{0,2}}$"
        )

    def followed_by(words: list[str]) -> Column:
        return after.rlike(rf"^\x20{any_word_pattern(words)}")

    in_longer_number = before.rlike(r"[0-9][./-]$") | after.rlike(r"^[./-][0-9]")
    is_repetitive = value.rlike(r"^(\S++)\x20\1(?!\S)|^\D*+(\d)(?:\D*+\2)++$")
    lowered = F.lower(value)
    votes = {
        "strict_form": (
            F.when(kind.check(value), 1).otherwise(-1) if kind.check else F.lit(0)
        ),
        "noise": vote(False, in_longer_number | is_repetitive),
        "gazetteer": vote(
            lowered.rlike(kind.known) if kind.known else False,
            lowered.rlike(any_word_pattern(IMPERSONAL_WORDS)),
        ),
        "words_before": vote(
            preceded_by(any_word_pattern([kind.cues])),
            preceded_by(any_word_pattern(_CATALOGUE_WORDS)),
        ),
        "words_after": vote(followed_by(_PERSONAL_VERBS), followed_by(_UNITS)),
    }
    context_features = {
        "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
        "after_label": before.rlike("[:=][\\x20\"']*$"),
        "opens_sentence": before.rlike(r"(?:^|[.!?]\s|\n)\z"),
    }
    return F.struct(
        F.lit(kind.name).alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        F.lit(kind.base).alias("base"),
        F.array(*[votes[name] for name in LABELERS]).alias("votes"),
        F.array(*[context_features[name] for name in CONTEXT_FEATURES]).alias(
            "settings"
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged under the first span's kind.

    The text is sliced in a fixed-width encoding, so seeking to an offset doesn't require a scan from the start.
    """

    def join_segments(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    def redact(sorted_spans: Column) -> Column:
        inputs = F.struct(
            prefix_scan(sorted_spans.end, F.greatest).alias("reached"),
            F.encode(text, "UTF-32").alias("points"),
        )
        return let(inputs, lambda x: join_segments(sorted_spans, x.reached, x.points))

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(sortable_spans), redact)
    ).otherwise(text)

"""Vectorised tokenisation and word hashing for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from fareloom.llm.batches import (
    hash_ranges,
    hash_windows,
    counts_to_offsets,
    to_utf8_bytes,
)

# Inclusive Unicode code point ranges of the major scripts. Letters outside these ranges are classified as "other".
SCRIPT_RANGES = {
    "other": [],
    "latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}

# Character classes: word separator (GAP), digit, or the script of a letter or combining mark.
GAP, DIGIT, FIRST_SCRIPT = 0, 1, 2
N_CLASSES = FIRST_SCRIPT + len(SCRIPT_RANGES)
_HAN = FIRST_SCRIPT + list(SCRIPT_RANGES).index("han")
_PLANES_WITH_LETTERS = 4


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. Each word is a range in ``symbols``, the concatenated lower-cased texts."""

    symbols: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    classes: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.text_starts) - 1

    @cached_property
    def offsets(self) -> np.ndarray:
        """Word offsets per text: text ``i`` contains the words in the slice ``offsets[i]:offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        itemsize = self.symbols.itemsize
        return hash_ranges(
            self.symbols.tobytes(), self.starts * itemsize, self.ends * itemsize
        )

    def grams(self, n: int, max_skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of each n-gram. N-grams never cross text boundaries.

        Up to ``max_skip`` words may be skipped before the last word. Skipped words do not affect the hash.
        """
        if n == 1:
            return np.arange(len(self.starts)), self.hashes
        prefix_hashes = hash_windows(self.hashes, n - 1)
        start_indices = []
        hashes = []
        for last_offset in range(n - 1, n + max_skip):
            start_indices.append(
                np.flatnonzero(self.owners[:-last_offset] == self.owners[last_offset:])
            )
            hashes.append(
                prefix_hashes[start_indices[-1]]
                ^ self.hashes[start_indices[-1] + last_offset]
            )
        return np.concatenate(start_indices), np.concatenate(hashes)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split the UTF-8 bytes of each text on ASCII whitespace, lower-casing only A to Z."""
    encoded = to_utf8_bytes(texts)
    symbols = np.frombuffer(b" ".join([b"", *encoded, b""]).lower(), np.uint8)
    in_word = (symbols != 0x20) & ((symbols < 0x09) | (symbols > 0x0D))
    return Words(
        symbols, _text_starts(encoded), *_find_class_runs(in_word.view(np.uint8))
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split code points into runs of digits or same-script letters. Each Han character is a separate word."""
    decoded = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    classes, lower_case, is_mark = _character_tables()
    starts, ends, word_classes = _find_class_runs(classes.take(code_points))
    # A combining mark attaches to the preceding letter, so it can't start a word.
    words_with_leading_mark = np.flatnonzero(is_mark[code_points[starts]])
    if len(words_with_leading_mark):
        non_marks = np.flatnonzero(~is_mark.take(code_points))
        starts[words_with_leading_mark] = non_marks[
            np.searchsorted(non_marks, starts[words_with_leading_mark])
        ]
    non_empty = starts < ends
    return Words(
        lower_case.take(code_points),
        _text_starts(decoded),
        starts[non_empty],
        ends[non_empty],
        word_classes[non_empty],
    )


def tokenize_alphabetic(texts: pa.Array) -> Words:
    """Split texts with ``tokenize_alphanumeric`` and drop the numeric tokens."""
    words = tokenize_alphanumeric(texts)
    is_alpha = words.classes != DIGIT
    return replace(
        words,
        starts=words.starts[is_alpha],
        ends=words.ends[is_alpha],
        classes=words.classes[is_alpha],
    )


def _text_starts(texts: list[bytes] | list[str]) -> np.ndarray:
    return counts_to_offsets([len(text) + 1 for text in texts]) + 1


def _find_class_runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and class of each non-separator run. ``classes`` must start and end with ``GAP``."""
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _HAN)) + 1
    )
    run_classes = classes[boundaries]
    word_runs = np.flatnonzero(run_classes != GAP)
    return boundaries[word_runs], boundaries[word_runs + 1], run_classes[word_runs]


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class, lower-case code point and combining-mark flag."""
    characters = [chr(code_point) for code_point in range(_PLANES_WITH_LETTERS << 16)]
    categories = np.full(sys.maxunicode + 1, "C")
    categories[: len(characters)] = [
        unicodedata.category(character)[0] for character in characters
    ]
    lower_case = np.arange(len(categories), dtype=np.uint32)
    lower_case[: len(characters)] = [
        ord(character.lower()[0]) for character in characters
    ]
    classes = np.full(len(categories), FIRST_SCRIPT, np.uint8)
    for script, ranges in enumerate(SCRIPT_RANGES.values(), FIRST_SCRIPT):
        for first, last in ranges:
            classes[first : last + 1] = script
    classes[(categories != "L") & (categories != "M")] = GAP
    classes[categories == "N"] = DIGIT
    return classes, lower_case, categories == "M"

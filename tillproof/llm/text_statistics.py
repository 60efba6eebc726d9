"""Language-independent, document-level statistics for distinguishing prose from low-quality text."""

import math
import unicodedata
from collections.abc import Iterable

import numpy as np

CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "other_letter",
    "digit",
    "space",
    "full_stop",
    "comma",
    "exclamation",
    "other_punctuation",
    "symbol",
    "other",
)
STATISTICS = (
    "log_characters",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stuttered_word_share",
    "distinct_pair_share",
    "log_lines",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)
SHORT_WORD_LENGTH = 3
_CLASS_OF_CHARACTER = {
    ".": "full_stop",
    ",": "comma",
    "!": "exclamation",
    "\n": "space",
}
# Keyed by Unicode general category, falling back to the category's first letter.
_CLASS_OF_CATEGORY = {
    "Ll": "lower_case",
    "Lu": "upper_case",
    "L": "other_letter",
    "M": "other_letter",
    "N": "digit",
    "Z": "space",
    "P": "other_punctuation",
    "S": "symbol",
}


def _character_class_index(character: str) -> int:
    category = unicodedata.category(character)
    category_class = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(_CLASS_OF_CHARACTER.get(character, category_class))


# Code points beyond the lookup table are clipped to its last entry, which is "other".
_CHARACTER_CLASS_INDICES = np.array(
    [_character_class_index(chr(code)) for code in range(0x10000)], np.uint8
)


def text_statistics(texts: Iterable[str | None]) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Null or empty texts produce all zeros."""
    return np.array([_compute_statistics(text or "") for text in texts]).reshape(
        -1, len(STATISTICS)
    )


def _compute_statistics(text: str) -> list[float]:
    words = text.split()
    return [
        *_character_statistics(text),
        *_word_statistics(words),
        *_line_statistics(text, len(words)),
    ]


def _character_statistics(text: str) -> list[float]:
    classes = _CHARACTER_CLASS_INDICES.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    counts = np.bincount(classes, minlength=len(CHARACTER_CLASSES))
    return [math.log1p(len(text)), *(counts / max(len(text), 1)).tolist()]


def _word_statistics(words: list[str]) -> list[float]:
    count = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    frequencies = _run_lengths(np.sort(hashes))
    return [
        math.log1p(len(words)),
        lengths.sum() / count,
        lengths.max(initial=0),
        np.count_nonzero(lengths <= SHORT_WORD_LENGTH) / count,
        len(frequencies) / count,
        frequencies.max(initial=0) / count,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / count,
        len(_run_lengths(np.sort(3 * hashes[1:] + hashes[:-1]))) / max(count - 1, 1),
    ]


def _line_statistics(text: str, word_count: int) -> list[float]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    count = max(len(lines), 1)
    punctuated_count = sum(line.endswith((".", "!", "?", '"', "。")) for line in lines)
    return [
        math.log1p(len(lines)),
        word_count / count,
        len(set(lines)) / count,
        punctuated_count / count,
    ]


def _run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[1:] - boundaries[:-1]

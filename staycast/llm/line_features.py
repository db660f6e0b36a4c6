"""Per-line text features used by the quality rules."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm import runs
from staycast.llm.words import Words, text_bytes

REPEAT_WINDOW = 8

# Character classes counted in every word.
CHARACTER_CLASSES = {
    "symbols": "#*$%&|<>",
    "exclamations": "!?",
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
}

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "letterless_words",
    "stuttered_words",
    "repeated_words",
    "ends_sentence",
)


@dataclass(frozen=True)
class LineFeatures:
    """Features of every line with at least one word, concatenated in text order."""

    per_text: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    repeated_words: np.ndarray
    is_duplicate: np.ndarray
    features: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return runs.sums(values, self.per_text)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features of each line."""
    line_lists = pc.split_pattern(texts, "\n")
    all_lines = line_lists.flatten()
    lines_per_text = pc.list_value_length(line_lists).to_numpy()
    words = Words.of(all_lines)
    has_words = words.counts > 0
    n_words = words.counts[has_words]
    n_nonblank_lines = runs.sums(has_words, lines_per_text)

    def sum_per_line(vocab_values: np.ndarray) -> np.ndarray:
        return runs.sums(vocab_values[words.codes], n_words)

    n_chars = sum_per_line(pc.utf8_length(words.vocabulary).to_numpy())
    class_counts = {
        name: sum_per_line(_count_bytes(words.vocabulary, class_chars.encode()))
        for name, class_chars in CHARACTER_CLASSES.items()
    }
    n_letters = _count_bytes(
        words.vocabulary, string.ascii_letters.encode() + bytes(range(128, 256))
    )
    n_repeated = runs.sums(
        _in_repeated_window(words.codes, runs.sums(n_words, n_nonblank_lines)), n_words
    )
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[runs.bounds(n_words)[:-1]] = False
    last_words = words.vocabulary.take(words.codes[runs.bounds(n_words)[1:] - 1])
    is_duplicate = _flag_duplicate_lines(all_lines.filter(has_words), n_nonblank_lines)
    # Smooth the ratios so that a single character cannot dominate them on short lines.
    features = {
        "bias": np.ones(len(n_words)),
        "log_words": np.log(n_words) / 4,
        "log_word_length": np.log(n_chars / n_words) / 2,
        **{
            name: np.sqrt(count / (n_chars + 20))
            for name, count in class_counts.items()
        },
        "letterless_words": sum_per_line(n_letters == 0) / (n_words + 2),
        "stuttered_words": runs.sums(repeats_previous, n_words) / (n_words + 2),
        "repeated_words": n_repeated / n_words,
        "ends_sentence": pc.match_substring_regex(last_words, r"[.?!。][\pP]?$"),
    }
    return LineFeatures(
        per_text=n_nonblank_lines,
        numbers=runs.ranges(0, lines_per_text)[has_words],
        words=n_words,
        chars=n_chars,
        symbols=class_counts["symbols"],
        repeated_words=n_repeated,
        is_duplicate=is_duplicate,
        features=np.column_stack(
            [np.asarray(features[name], float) for name in FEATURES]
        ),
    )


def _count_bytes(words: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = text_bytes(words)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return runs.sums(is_target[data], np.diff(offsets))


def _flag_duplicate_lines(lines: pa.Array, lines_per_text: np.ndarray) -> np.ndarray:
    """Return a mask of lines that duplicate an earlier line in the same text."""
    keys = (
        runs.run_ids(lines_per_text) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(codes: np.ndarray, words_per_text: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by a window that occurs more than once in the same text.

    Windows are sorted by hash so that duplicates are adjacent, then compared word by word.
    """
    text_ids = runs.run_ids(words_per_text)
    hashes = runs.splitmix64((text_ids * len(codes) + codes).astype(np.uint64))
    width = 1
    while width < REPEAT_WINDOW:
        hashes = runs.splitmix64(hashes[:-width]) + hashes[width:]
        width = 2 * width
    starts = runs.ranges(
        runs.bounds(words_per_text)[:-1],
        np.maximum(words_per_text - REPEAT_WINDOW + 1, 0),
    )
    starts = starts[np.argsort(hashes[starts])]
    hash_matches = np.flatnonzero(np.diff(hashes[starts]) == 0)
    left = starts[hash_matches]
    right = starts[hash_matches + 1]
    is_match = text_ids[left] == text_ids[right]
    for offset in range(REPEAT_WINDOW):
        is_match &= codes[left + offset] == codes[right + offset]
    is_repeat_start = np.zeros(len(codes), bool)
    is_repeat_start[left[is_match]] = is_repeat_start[right[is_match]] = True
    is_covered = is_repeat_start.copy()
    for offset in range(1, REPEAT_WINDOW):
        is_covered[offset:] |= is_repeat_start[:-offset]
    return is_covered

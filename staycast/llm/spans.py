"""Extract normalised text spans for detecting toxic terms, including obfuscated ones."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm import runs
from staycast.llm.words import Words

MAX_SPAN_LENGTH = 32
MIN_SPACED_LETTERS = 3


@dataclass(frozen=True)
class Spans:
    """The distinct spans of each text, dictionary-encoded as indices into ``strings``.

    A span is a lowercased word with non-letters removed, so "I.d-i0ot" becomes "idiot". The parts
    of a word split on non-letters are also spans, as are runs of single letters such as
    "i d i o t". Spans longer than ``MAX_SPAN_LENGTH`` are split into overlapping windows.
    """

    strings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spans":
        words = Words.of(texts)
        text_idx = runs.run_ids(words.counts)
        letters, is_compound, parts = _letters_and_parts(words.vocabulary)

        parts_per_word = np.zeros(len(letters), np.int64)
        parts_per_word[is_compound] = pc.list_value_length(parts).to_numpy()
        compound_idx = np.flatnonzero(parts_per_word.astype(bool)[words.codes])
        n_parts = parts_per_word[words.codes[compound_idx]]
        part_codes = runs.ranges(
            runs.bounds(parts_per_word)[words.codes[compound_idx]], n_parts
        )
        joined_text_idx, joined_words = _join_spaced_letters(
            letters, words.codes, text_idx
        )

        strings = pa.concat_arrays([letters, joined_words, parts.flatten()])
        joined_codes = len(letters) + np.arange(len(joined_words))
        codes = np.concatenate(
            [words.codes, joined_codes, len(letters) + len(joined_words) + part_codes]
        )
        text_idx = np.concatenate(
            [text_idx, joined_text_idx, np.repeat(text_idx[compound_idx], n_parts)]
        )
        strings, codes, text_idx = _split_long_strings(strings, codes, text_idx)

        encoded = strings.dictionary_encode()
        pairs = np.sort(text_idx << 32 | encoded.indices.to_numpy()[codes])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        counts = np.bincount(pairs >> 32, minlength=len(texts))
        return cls(encoded.dictionary, pairs & 0xFFFFFFFF, counts)


def _letters_and_parts(words: pa.Array) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
    """Return each word's letters, a mask of the words split on non-letters, and their parts."""
    words = pc.utf8_lower(pc.ascii_trim(words, string.punctuation + string.digits))
    is_compound = pc.invert(pc.utf8_is_alpha(words))
    parts = pc.split_pattern_regex(words.filter(is_compound), r"[^\pL\pM]+")
    letters = pc.replace_with_mask(words, is_compound, pc.binary_join(parts, ""))
    return letters, is_compound.to_numpy(zero_copy_only=False), parts


def _join_spaced_letters(
    letters: pa.Array, codes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and the concatenated letters of each run of single-letter words."""
    single_letter_idx = np.flatnonzero((pc.utf8_length(letters).to_numpy() == 1)[codes])
    starts = np.flatnonzero(
        np.diff(single_letter_idx + text_idx[single_letter_idx], prepend=-2) > 1
    )
    lengths = np.diff(starts, append=len(single_letter_idx))
    long_enough = lengths >= MIN_SPACED_LETTERS
    starts = single_letter_idx[starts[long_enough]]
    lengths = lengths[long_enough]
    letter_runs = runs.to_lists(
        letters.take(codes[runs.ranges(starts, lengths)]), lengths
    )
    return text_idx[starts], pc.binary_join(letter_runs, "")


def _split_long_strings(
    strings: pa.Array, codes: np.ndarray, text_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Replace occurrences of strings longer than ``MAX_SPAN_LENGTH`` with their sliding windows."""
    is_long = pc.utf8_length(strings).to_numpy() > MAX_SPAN_LENGTH
    if not is_long.any():
        return strings, codes, text_idx
    width, stride = MAX_SPAN_LENGTH // 3, 3
    windows = [
        [
            span[start : start + width]
            for start in range(0, len(span) - width + stride, stride)
        ]
        for span in strings.filter(is_long).to_pylist()
    ]
    first_codes = np.arange(len(strings))
    window_counts = np.ones(len(strings), np.int64)
    window_counts[is_long] = list(map(len, windows))
    first_codes[is_long] = len(strings) + runs.bounds(window_counts[is_long])[:-1]
    strings = pa.concat_arrays(
        [pc.if_else(is_long, "", strings), pa.array(windows).flatten()]
    )
    return (
        strings,
        runs.ranges(first_codes[codes], window_counts[codes]),
        np.repeat(text_idx, window_counts[codes]),
    )

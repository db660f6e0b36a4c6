"""Tokenise a batch of texts and hash its tokens and n-grams to 64-bit keys."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staycast.llm import runs
from staycast.llm.words import Words

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = b"\n"


@dataclass(frozen=True)
class Tokens:
    """Lowercased words plus one end token per text, dictionary-encoded as indices into ``keys``."""

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = [
            *words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            END,
        ]
        keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        codes = np.insert(words.codes, runs.bounds(words.counts)[1:], len(keys) - 1)
        return cls(keys, codes, words.counts + 1)

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each entry in ``keys``."""
        return np.bincount(self.codes, minlength=len(self.keys))

    def previous(self, values: np.ndarray, at_start: object) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``at_start`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[runs.bounds(self.counts)[:-1]] = at_start
        return shifted

    def longer_ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each token, for n from 2 to ``order``."""
        ngrams = unigrams = self.keys[self.codes]
        for length in range(2, order + 1):
            ngrams = runs.splitmix64(self.previous(ngrams, at_start=length)) + unigrams
            yield ngrams

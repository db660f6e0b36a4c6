"""Encode batches of texts as token ids, tokenising each distinct word only once."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from staycast.llm import runs
from staycast.llm.words import byte_strings, text_bytes

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 400_000
_WORD_BATCH_SIZE = 4_000

_BYTES = np.arange(256)
_IS_BLANK = np.isin(_BYTES, list(b" \t\n\r"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_ASCII_BREAK = (_BYTES < 128) & ~_IS_ALPHANUMERIC
# In UTF-8, all Unicode whitespace starts with a control byte, a space, or one of these four bytes.
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """A caching encoder that exactly matches a ``tokenizers`` definition, without special tokens.

    A plain byte-level tokenizer never merges across certain byte pairs, so texts are split at those
    boundaries and the token ids of each word are cached. Other tokenizers receive the full texts.
    Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._cuts_words = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the count per text."""
        if not self._cuts_words:
            return _unpack(self._ask(texts.to_pylist()))
        data, text_bounds = text_bytes(texts)
        word_bounds = _word_bounds(data, text_bounds)
        words = byte_strings(data, word_bounds).dictionary_encode()
        ids, tokens_per_word = _unpack(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids, runs.sums(
            tokens_per_word, np.diff(np.searchsorted(word_bounds, text_bounds))
        )

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(packed, None))
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            batch_idx = cache_misses[start : start + _WORD_BATCH_SIZE]
            encoded = self._ask(
                [word.decode(errors="replace") for word in words[batch_idx]]
            )
            packed[batch_idx] = encoded.to_numpy(zero_copy_only=False)
        if len(self._known) < WORD_CACHE_SIZE:
            cacheable_idx = cache_misses[
                np.diff(text_bytes(vocabulary)[1])[cache_misses] <= 32
            ]
            self._known.update(zip(words[cacheable_idx], packed[cacheable_idx]))
        return pa.array(packed, pa.binary())

    def _ask(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        bounds = (
            runs.bounds(np.fromiter(map(len, ids), np.int64, len(ids)))
            * ID_TYPE.itemsize
        )
        return byte_strings(np.fromiter(chain.from_iterable(ids), ID_TYPE), bounds)


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(packed)
    return data.view(ID_TYPE), np.diff(bounds) // ID_TYPE.itemsize


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer always splits, regardless of context.

    It splits between an ASCII letter or digit and a following non-alphanumeric ASCII byte, and
    before the last whitespace byte preceding a visible character. It also splits after that
    whitespace byte unless it is a space.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    byte, next_byte = data[:-1], data[1:]
    is_last_blank = _IS_BLANK.take(byte) & _STARTS_VISIBLE.take(next_byte)
    # Trailing whitespace must not be paired with the first character of the next text.
    is_last_blank[text_bounds[(text_bounds > 0) & (text_bounds < len(data))] - 1] = (
        False
    )
    is_boundary[1:-1] = _IS_ALPHANUMERIC.take(byte) & _IS_ASCII_BREAK.take(next_byte)
    is_boundary[1:-1] |= is_last_blank & (byte != ord(" "))
    is_boundary[:-2] |= is_last_blank
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)

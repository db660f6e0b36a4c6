"""Vectorised tokenisation of Arrow text batches, so tasks avoid per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20
_ROW_BYTES = 32


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in order, in chunks of about ``max_bytes``. Nulls become empty strings."""
    texts = texts.fill_null("").cast(pa.string())
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES) // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches with :func:`chunk_texts`, yielding each slice with its ``text`` column."""
    for batch in batches:
        start = 0
        for texts in chunk_texts(batch["text"], max_bytes):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace only, returning all words in order and each text's word count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    if pc.any(is_blank := pc.equal(trimmed, "")).as_py():
        trimmed = pc.if_else(is_blank, None, trimmed)
    tokens = pc.ascii_split_whitespace(trimmed)
    return tokens.flatten(), pc.list_value_length(tokens).fill_null(
        0
    ).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, stored as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

"""Vectorised work on the words of many texts, for use inside tasks.

Texts repeat their words, so anything that depends on one word alone is computed once for
each distinct word of a slice of texts and then spread over all places with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` (null: empty) in consecutive slices of about ``most`` bytes, which bounds memory."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, separator: str | None = " ") -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word offsets of each text, the code of each word, and the distinct words that codes point to.

    ``separator`` None splits at runs of white space and keeps no empty words.
    """
    if separator is None:
        parts = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    else:
        parts = pc.split_pattern(texts, separator)
    offsets = np.asarray(parts.offsets, dtype=np.int64)
    words = parts.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    if separator is None:  # a blank text gives one empty word
        real = np.asarray(pc.not_equal(words, ""), dtype=bool)
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        words = words.filter(pa.array(real))
    coded = words.dictionary_encode()
    return offsets, np.asarray(coded.indices, dtype=np.int64), coded.dictionary


def spread(offsets: np.ndarray, codes: np.ndarray, values: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the int32 values (packed in bytes) of each code; the new offsets, and all values."""
    flat = np.frombuffer(b"".join(values), np.int32)
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    starts = np.cumsum(sizes) - sizes
    counts = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], counts)
    return ends[offsets], flat[at]


def int_lists(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """One list<int32> array of the (offsets, values) of consecutive slices."""
    if not parts:
        return pa.array([], pa.list_(pa.int32()))
    return pa.concat_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                             for offsets, values in parts])

"""NumPy views of Arrow columns, and vectorized word hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column. Null lists are treated as empty."""
    sizes = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), sizes_to_offsets(np.asarray(sizes))


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Invert `flatten_list_array`. uint64 hashes are viewed as int64, as Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)


def encode_utf8(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the bytes and offsets. Nulls count as empty."""
    joined = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = sizes_to_offsets(np.asarray(pc.binary_length(joined)))
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices totalling about `target_size`. Oversized rows are kept whole."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values in an array of row indices."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Yield `texts` in chunks of about `chunk_bytes`, so intermediate arrays fit in the CPU cache."""
    return (
        texts[chunk]
        for chunk in slice_by_size(
            np.asarray(pc.binary_length(texts).fill_null(0)), chunk_bytes
        )
    )


def find_words(
    texts: pa.Array, separators: str = string.whitespace
) -> tuple[np.ndarray, ...]:
    """Tokenize `texts`, returning ASCII-lowercased bytes, word starts and ends, and per-text word offsets."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data, offsets = encode_utf8(texts, after=b" ")
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data != SPACE, prepend=False)).reshape(-1, 2).T.copy()
    )
    return data, starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of `data`, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + chunk_offsets, sizes[span_ids] - chunk_offsets),
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, lowercase A-Z, and return the word hashes and per-text offsets."""
    data, starts, ends, offsets = find_words(texts)
    return hash_spans(data, starts, ends), offsets

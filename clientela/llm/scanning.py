"""Vectorised text splitting and hashing within a task, using NumPy on UTF-8 byte buffers."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Process text in chunks of roughly this many bytes to bound task memory.
CHUNK_BYTES = 4 << 20
WHITESPACE = b" \t\n\v\f\r"
LONG_WORD_BYTES = 32
# Tile size, in elements, for multi-pass operations, so the working set stays in the CPU cache.
STRIP = 1 << 14
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Byte spans of words in ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = self.data + bytes(8)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(mix64(lengths.astype(np.uint64)) ^ prefixes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            part = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ part)
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with about ``chunk_bytes`` of ``text``, without splitting any row."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = _offsets(batch["text"])[:-1] // chunk_bytes
            for start, end in pairwise(run_bounds(chunk_ids).tolist()):
                yield batch.slice(start, end - start)
                pa.default_memory_pool().release_unused()
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Return freed memory to the OS, since workers outlive tasks and glibc would retain it."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets, including the final end offset."""
    offsets = _offsets(texts)
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def _offsets(texts: pa.Array) -> np.ndarray:
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        texts.buffers()[1], offset_dtype, texts.offset + len(texts) + 1
    )
    return offsets[texts.offset :].astype(np.int64)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split(data: bytes, offsets: np.ndarray, separators: bytes = WHITESPACE) -> Words:
    """Split each text into non-empty words on any byte in ``separators``."""
    is_word_byte = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values.flatten()
    for start in range(0, len(mixed), STRIP):
        tile = mixed[start : start + STRIP]
        tile ^= tile >> 30
        tile *= np.uint64(0xBF58476D1CE4E5B9)
        tile ^= tile >> 27
        tile *= np.uint64(0x94D049BB133111EB)
        tile ^= tile >> 31
    return mixed.reshape(values.shape)


def rolling_hash(
    hashes: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15
) -> np.ndarray:
    """Hash each sliding window of ``width`` values in ``hashes``, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for start in range(0, n_windows, STRIP):
        tile = window_hashes[start : start + STRIP]
        for offset in range(start, start + width):
            tile *= np.uint64(base)
            tile += hashes[offset : offset + len(tile)]
    return mix64(window_hashes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, plus the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct ``values``."""
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of ``values`` between adjacent ``bounds``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)

"""Vectorized helpers for operators that process Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate number of text bytes a task processes at a time, regardless of batch size.
CHUNK_BYTES = 4_000_000

# SplitMix64 finalizer multipliers and increment.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# UTF-8 byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

Batches = Iterator[pa.RecordBatch]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order of occurrence."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    tokens, bounds = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_bounds(is_word)[bounds]
    )


def split_normalized_words(texts: pa.Array) -> EncodedWords:
    """Apply ``BYTE_NORMALIZATION_TABLE`` and split into words. The input must not contain nulls."""
    data, bounds = to_utf8_bytes(texts)
    buffers = map(
        pa.py_buffer, (bounds, data.tobytes().translate(BYTE_NORMALIZATION_TABLE))
    )
    return split_words(pa.LargeStringArray.from_buffers(len(texts), *buffers))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def map_in_chunks(
    texts: pa.Array,
    func: Callable[[pa.Array], pa.Array],
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply ``func`` to about ``chunk_bytes`` of whole texts at a time, giving a value per text."""
    chunks = iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
    return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])


def iter_text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Yield batch slices with about ``chunk_bytes`` of ``text`` each, never splitting a row."""
    for batch in batches:
        offsets = sizes_to_bounds(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(find_run_bounds(offsets // chunk_bytes)):
            yield batch.slice(start, end - start)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list array and the offsets delimiting each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of values. ``left`` must already contain hashes."""
    return mix64(left * _GOLDEN_GAMMA + right)

"""NumPy and Arrow helpers for processing a task's rows in size-limited batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Fibonacci hashing multiplier: the odd integer nearest 2^64 / golden ratio. Mixes low bits into high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Estimated per-row overhead, so that batches of very short texts also stay small.
_ROW_BYTES = 256


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each batch at the row that reaches or exceeds `target_bytes`.

    Arrow's memory pool retains freed memory, so it is released to the OS after each full batch.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
                pa.default_memory_pool().release_unused()
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def unpack_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, which count elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return a view of each full 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words. `data` holds each word followed by one space.

    Word `i` spans bytes `bounds[i]` to `bounds[i + 1]`; text `t` spans words `offsets[t]` to `offsets[t + 1]`.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split UTF-8 texts on ASCII whitespace. `lower` lowercases ASCII letters only."""
        raw_bytes, text_offsets = unpack_strings(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        keep_mask = (raw_bytes != SPACE) & ((raw_bytes < 9) | (raw_bytes > 13))
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        data = (
            raw_bytes + ((raw_bytes >= 65) & (raw_bytes <= 90)) * np.uint8(32)
            if lower
            else raw_bytes.copy()
        )
        data[word_ends], keep_mask[word_ends] = SPACE, True
        data = data[keep_mask]
        return cls(
            data,
            np.append(0, np.flatnonzero(data == SPACE) + 1),
            np.searchsorted(word_ends, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's code and the vocabulary indexed by code."""
        dict_array = pack_binary(self.data, self.bounds).dictionary_encode()
        return dict_array.indices.to_numpy(), drop_last_byte(dict_array.dictionary)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the n-gram for each start word index and positive length, with a space after every word."""
        data, bounds = unpack_strings(
            pack_binary(self.data, self.bounds).take(ranges(starts, lengths))
        )
        return pack_binary(data, bounds[lengths_to_offsets(lengths)])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        sizes = np.diff(self.bounds)
        chunk_counts = (sizes + 7) >> 3
        chunk_offsets = 8 * ranges(np.zeros_like(chunk_counts), chunk_counts)
        excess_bits = 8 * np.maximum(
            chunk_offsets + 8 - np.repeat(sizes, chunk_counts), 0
        ).astype(np.uint64)
        chunks = sliding_uint64(np.pad(self.data, (0, 8)))[
            np.repeat(self.bounds[:-1], chunk_counts) + chunk_offsets
        ]
        chunk_hashes = mix64(
            (chunks << excess_bits >> excess_bits)
            + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        return np.diff(
            np.append(np.uint64(0), np.cumsum(chunk_hashes))[
                lengths_to_offsets(chunk_counts)
            ]
        )


def drop_last_byte(values: pa.Array) -> pa.Array:
    """Remove the last byte of each binary value. All values must be non-empty."""
    data, offsets = unpack_strings(values)
    return pack_binary(
        np.delete(data, offsets[1:] - 1), offsets - np.arange(len(offsets))
    )


def count_pairs(
    group_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group ID, code) pairs and their counts."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) << 32 | codes, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts

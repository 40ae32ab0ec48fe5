"""Exact next-byte counts for each context, stored in a table that grows with the corpus.

A gram is a (predictor, context, next byte) tuple. The table is partitioned into segments by context and is
never broadcast. Each text shard sends every distinct gram to its segment once and receives the log odds,
so a frequent context costs no more than a rare one. Hashes are only used for routing, so counts stay exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from winledger.llm.batches import lengths_to_offsets, run_start_mask, mix64
from winledger.storage.scratch import ScratchTable

PAYLOAD_SCHEMA = "shard int, segment int, parcel binary"
# Log odds are quantized to multiples of 1/16.
LOG_ODDS_STEP = 1 / 16
# A shard has millions of grams, so process them in slices to keep intermediate arrays small.
SLICE_GRAMS = 1 << 16
# `value` holds a count in requests to a segment, and the log odds of the byte's eight bits in responses.
_GRAM_DTYPE = np.dtype(
    [("predictor", "u1"), ("context", "<u8"), ("byte", "u1"), ("value", "<i8")]
)
_KEY_BYTES = _GRAM_DTYPE.fields["value"][1]
_COLLISION = -1
# Contexts at or above this value cannot be packed into 64 bits with their predictor and next byte.
_LONG = 2**48
# Byte planes contain few repeated sequences, so use a cheap match search.
_COMPRESSION = dict(strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=6)
_SEGMENTS_PER_SHARD = 4


@dataclass(frozen=True)
class ContextCounts:
    """A table of gram counts, with one serialized payload (`parcel`) per non-empty `segment`."""

    table: ScratchTable
    segments: int

    @classmethod
    def of(cls, shard_counts_df: DataFrame, num_segments: int) -> "ContextCounts":
        """Aggregate the per-shard counts produced by `parcels`."""

        def merge_segment(rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "segment": rows["segment"][:1],
                    "parcel": [_serialize_grams(_merged(read_grams(rows)))],
                }
            )

        merged_df = _group_by_segment(shard_counts_df, num_segments).applyInArrow(
            merge_segment, "segment int, parcel binary"
        )
        return cls(ScratchTable(merged_df), num_segments)

    def answer(
        self, requests_df: DataFrame, num_shards: int, left_out: int = 0
    ) -> DataFrame:
        """Return the request payloads of `num_shards` shards with each gram's value replaced by its `log_odds`.

        When far more text is queried than was counted, segments are salted so that no task serves every shard.
        """

        def look_up_segment(request_rows: pa.Table, count_rows: pa.Table) -> pa.Table:
            payloads = list(_iter_payloads(request_rows))
            odds = log_odds(
                list(map(_deserialize_keys, payloads)), read_grams(count_rows), left_out
            )
            return pa.table(
                {
                    "shard": request_rows["shard"],
                    "parcel": pa.array(
                        map(_replace_values_with_odds, payloads, odds), pa.binary()
                    ),
                }
            )

        num_salts = math.ceil(2 * num_shards / self.segments)
        base_key = F.col("segment") * num_salts
        num_groups = self.segments * num_salts
        salted_requests_df = requests_df.withColumn(
            "segment", base_key + F.col("shard") % num_salts
        )
        salted_counts_df = self.table.rows.withColumn(
            "segment", F.explode(F.sequence(base_key, base_key + num_salts - 1))
        )
        cogrouped = _group_by_segment(salted_requests_df, num_groups).cogroup(
            _group_by_segment(salted_counts_df, num_groups)
        )
        return cogrouped.applyInArrow(look_up_segment, "shard int, parcel binary")


@dataclass(frozen=True)
class GramOddsReader:
    """Reads one shard's response `rows` from `ContextCounts.answer`, in batches of about `SLICE_GRAMS` grams."""

    rows: pa.Table

    def __len__(self) -> int:
        """Return the number of grams."""
        return (
            sum(
                zstandard.frame_content_size(payload[4:])
                for payload in _iter_payloads(self.rows)
            )
            // _KEY_BYTES
        )

    def pieces(self) -> Iterator[np.ndarray]:
        """Yield batches of grams with their decoded log odds."""
        buffer, size = [], 0
        for row_number, payload in enumerate(_iter_payloads(self.rows), 1):
            buffer.append(_deserialize_grams(payload))
            size += len(buffer[-1])
            if size >= SLICE_GRAMS or row_number == self.rows.num_rows:
                grams, buffer, size = _concat_grams(buffer), [], 0
                odds = grams["value"].copy()
                for shift in (8, 16, 32):
                    odds ^= odds << shift
                grams["value"] = odds
                yield grams


class GramIndex:
    """A hash index from distinct grams to 32-bit values other than -1. Only indexed grams may be looked up.

    Colliding grams all overflow into another table, until no slot is assigned two different values.
    """

    def __init__(
        self, contexts: np.ndarray, following: np.ndarray, values: np.ndarray
    ) -> None:
        self._tables, self._factors = [], []
        while len(values):
            collisions = self._add_table(contexts, following, values)
            contexts = contexts.take(collisions)
            following = following.take(collisions)
            values = values.take(collisions)

    def find(
        self, contexts: np.ndarray, following: np.ndarray, level: int = 0
    ) -> np.ndarray:
        """Look up the value of each (context, next byte) pair."""
        values = self._tables[level].take(self._places(contexts, following, level))
        if len(collisions := np.flatnonzero(values == _COLLISION)):
            values[collisions] = self.find(
                contexts.take(collisions), following.take(collisions), level + 1
            )
        return values

    def _add_table(
        self, contexts: np.ndarray, following: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Insert the grams into a new hash table and return the indices of those that collide."""

        def iter_slot_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            return (
                (self._places(contexts[span], following[span], -1), values[span])
                for span in slices(len(values))
            )

        table = np.zeros(1 << (3 * len(values)).bit_length(), np.int32)
        self._tables.append(table)
        self._factors.append(mix64(np.array([len(self._tables)], np.uint64))[0] | 1)
        for slots, batch_values in iter_slot_batches():
            table[slots] = batch_values
        for slots, batch_values in iter_slot_batches():
            table[slots.compress(table.take(slots) != batch_values)] = _COLLISION
        return np.flatnonzero(
            np.concatenate(
                [table.take(slots) == _COLLISION for slots, _ in iter_slot_batches()]
            )
        )

    def _places(
        self, contexts: np.ndarray, following: np.ndarray, level: int
    ) -> np.ndarray:
        slots = contexts * self._factors[level]
        slots += following
        slots *= self._factors[level]
        slots >>= 65 - len(self._tables[level]).bit_length()
        return slots.view(np.int64)


def slices(length: int, size: int = SLICE_GRAMS) -> Iterator[slice]:
    """Yield consecutive slices of `size` items that cover `length` items."""
    return (slice(start, start + size) for start in range(0, length, size))


def segment_count(num_shards: int) -> int:
    """Return the number of segments for `num_shards` shards. This affects load balancing, never results."""
    return _SEGMENTS_PER_SHARD * num_shards


def count_grams(
    contexts: Iterable[np.ndarray], following: np.ndarray, cumulative_counts: np.ndarray
) -> np.ndarray:
    """Count grams, given one array of contexts per predictor.

    Equal grams must be adjacent. `cumulative_counts` is `lengths_to_offsets` applied to their counts.
    """

    def count_for_predictor(
        predictor: int, predictor_contexts: np.ndarray
    ) -> np.ndarray:
        run_starts = np.flatnonzero(run_start_mask(predictor_contexts, following))
        grams = np.empty(len(run_starts), _GRAM_DTYPE)
        grams["predictor"], grams["context"], grams["byte"] = (
            predictor,
            predictor_contexts.take(run_starts),
            following.take(run_starts),
        )
        grams["value"] = np.diff(
            cumulative_counts.take(run_starts), append=cumulative_counts[-1]
        )
        return grams

    return _concat_grams(count_for_predictor(*item) for item in enumerate(contexts))


def parcels(
    shard_id: int, gram_batches: Iterable[np.ndarray], num_segments: int
) -> pa.Table:
    """Hash-partition a shard's distinct grams by context into one compressed payload per non-empty segment."""
    partitioned_batches, payloads = [], {}
    for grams in gram_batches:
        segment_ids = ((mix64(grams["context"]) >> 32) * num_segments >> 32).astype(
            np.min_scalar_type(num_segments)
        )
        bounds = lengths_to_offsets(np.bincount(segment_ids, minlength=num_segments))
        partitioned_batches.append(
            (grams.take(np.argsort(segment_ids, kind="stable")), bounds)
        )
    for segment in range(num_segments):
        if len(
            segment_grams := _concat_grams(
                grams[bounds[segment] : bounds[segment + 1]]
                for grams, bounds in partitioned_batches
            )
        ):
            payloads[segment] = _serialize_grams(segment_grams)
    key_columns = {
        "shard": np.full(len(payloads), shard_id, np.int32),
        "segment": np.array(list(payloads), np.int32),
    }
    return pa.table({**key_columns, "parcel": list(payloads.values())})


def read_grams(rows: pa.Table) -> np.ndarray:
    """Deserialize and concatenate the grams in the `parcel` column."""
    return _concat_grams(map(_deserialize_grams, _iter_payloads(rows)))


def log_odds(
    queries: list[np.ndarray], gram_counts: np.ndarray, left_out: int = 0
) -> list[np.ndarray]:
    """Return eight packed bytes per queried gram: the log odds of each bit, given the preceding bits.

    `left_out` occurrences of the gram itself are excluded from the counts. An unseen context gives even odds.
    """
    keys, inverse = _unique_with_inverse(_gram_keys([*queries, gram_counts]))
    *query_indices, count_indices = np.split(
        inverse, np.cumsum([len(part) for part in queries], dtype=int)
    )
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, count_indices, gram_counts["value"].copy())
    # When a context has only one next byte, all eight bits have the same odds.
    odds = _quantize_log_odds(counts, np.int64(0), left_out).view(np.uint8) * np.uint64(
        0x0101010101010101
    )
    is_run_start = run_start_mask(keys >> 8)
    ambiguous = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    odds[ambiguous] = _odds_by_bit(
        keys.take(ambiguous), counts.take(ambiguous), left_out
    )
    return [odds.view(np.int64).take(part) for part in query_indices]


def _odds_by_bit(
    keys: np.ndarray, counts: np.ndarray, left_out: int, bit: int = 7
) -> np.ndarray:
    """Compute the log odds of bits 0 to `bit`, one per byte, for ascending keys that end at that bit."""
    is_run_start = run_start_mask(keys >> 1)
    run_starts = np.flatnonzero(is_run_start)
    right_siblings = np.flatnonzero(~is_run_start)
    sibling_counts = np.zeros_like(counts)
    sibling_counts[right_siblings], sibling_counts[right_siblings - 1] = counts.take(
        right_siblings - 1
    ), counts.take(right_siblings)
    odds = _quantize_log_odds(counts, sibling_counts, left_out).view(
        np.uint8
    ) << np.uint64(8 * bit)
    if bit:
        prefix_odds = _odds_by_bit(
            keys.take(run_starts) >> 1,
            (counts + sibling_counts).take(run_starts),
            left_out,
            bit - 1,
        )
        odds |= prefix_odds.take(np.cumsum(is_run_start) - 1)
    return odds


def _quantize_log_odds(
    counts: np.ndarray, sibling_counts: np.ndarray, left_out: int
) -> np.ndarray:
    ratio = (np.maximum(counts - left_out, 0).astype(np.float32) + 0.25) / (
        sibling_counts.astype(np.float32) + 0.25
    )
    return np.rint(np.log(ratio) / LOG_ODDS_STEP).clip(-127, 127).astype(np.int8)


def _group_by_segment(df: DataFrame, num_segments: int) -> GroupedData:
    return df.repartitionById(
        math.ceil(num_segments / _SEGMENTS_PER_SHARD), "segment"
    ).groupBy("segment")


def _gram_keys(gram_batches: list[np.ndarray]) -> np.ndarray:
    """Build a 64-bit key per gram: the high bits identify (predictor, context) and the low byte is the next byte."""
    keys, following, predictors = (
        np.concatenate([batch[name] for batch in gram_batches])
        for name in ("context", "byte", "predictor")
    )
    long_indices = np.flatnonzero(keys >= _LONG)
    keys[long_indices] = _representative_indices(keys.take(long_indices)) + _LONG
    keys <<= 8
    keys |= following
    keys |= predictors << np.uint64(57)
    return keys


def _merged(grams: np.ndarray) -> np.ndarray:
    """Merge duplicate grams by summing their counts."""
    representatives = _representative_indices(_gram_keys([grams]))
    counts = np.zeros(len(grams), np.int64)
    np.add.at(counts, representatives, grams["value"].copy())
    unique_indices = np.flatnonzero(representatives == np.arange(len(representatives)))
    merged = grams.take(unique_indices)
    merged["value"] = counts.take(unique_indices)
    return merged


def _representative_indices(values: np.ndarray) -> np.ndarray:
    """Map each value to the index of one representative shared by all equal values.

    The representative is the entry that occupies the hash slot. Values displaced by a different one are rehashed.
    """
    values, bits = mix64(values), len(values).bit_length()
    slots = (values >> 64 - bits).view(np.int64)
    table = np.empty(1 << bits, np.int32)
    table[slots] = np.arange(len(values), dtype=np.int32)
    representatives = table.take(slots).astype(np.intp)
    if len(collisions := np.flatnonzero(values.take(representatives) != values)):
        representatives[collisions] = collisions.take(
            _representative_indices(values.take(collisions))
        )
    return representatives


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices. Deduplicates before sorting."""
    representatives = _representative_indices(values)
    ranks = np.empty(len(values), np.int32)
    unique_indices = np.flatnonzero(representatives == np.arange(len(representatives)))
    unique_indices = unique_indices.take(np.argsort(values.take(unique_indices)))
    ranks[unique_indices] = np.arange(len(unique_indices), dtype=np.int32)
    return values.take(unique_indices), ranks.take(representatives)


def _iter_payloads(rows: pa.Table) -> Iterator[memoryview]:
    return (memoryview(payload.as_buffer()) for payload in rows["parcel"])


def _concat_grams(gram_batches: Iterable[np.ndarray]) -> np.ndarray:
    buffer = bytearray()
    for batch in gram_batches:
        buffer += batch.view(np.uint8).data
    return np.frombuffer(buffer, _GRAM_DTYPE)


def _serialize_grams(grams: np.ndarray) -> bytes:
    """Serialize grams as the values offset, keys and values. Contexts are delta-encoded to compress better."""
    encoded = grams.take(np.argsort(grams["context"].copy()))
    encoded["context"][1:] = np.diff(encoded["context"].copy())
    count_bytes = int(grams["value"].max()).bit_length() // 8 + 1
    keys, values = map(
        _compress,
        np.split(_byte_planes(encoded)[: _KEY_BYTES + count_bytes], [_KEY_BYTES]),
    )
    return b"".join([(4 + len(keys)).to_bytes(4, "little"), keys, values])


def _replace_values_with_odds(parcel: memoryview, odds: np.ndarray) -> bytes:
    """Replace a payload's values with log odds, XOR-delta-encoded because adjacent bits usually have equal odds."""
    return b"".join(
        [parcel[: _values_offset(parcel)], _compress(_byte_planes(odds ^ odds << 8))]
    )


def _deserialize_grams(parcel: memoryview) -> np.ndarray:
    grams = _deserialize_keys(parcel)
    planes = _decompress(parcel[_values_offset(parcel) :]).reshape(-1, len(grams))
    for target, plane in zip(_byte_planes(grams)[_KEY_BYTES:], planes):
        target[:] = plane
    return grams


def _deserialize_keys(parcel: memoryview) -> np.ndarray:
    """Deserialize a payload's gram keys, leaving the values at zero."""
    planes = _decompress(parcel[4 : _values_offset(parcel)]).reshape(_KEY_BYTES, -1)
    grams = np.zeros(planes.shape[1], _GRAM_DTYPE)
    for target, plane in zip(_byte_planes(grams), planes):
        target[:] = plane
    grams["context"] = np.cumsum(grams["context"])
    return grams


def _values_offset(parcel: memoryview) -> int:
    return int.from_bytes(parcel[:4], "little")


def _byte_planes(items: np.ndarray) -> np.ndarray:
    """Return a transposed view in which row i holds byte i of every item."""
    return items.view(np.uint8).reshape(-1, items.itemsize).T


def _compress(planes: np.ndarray) -> bytes:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    compressor = zstandard.ZstdCompressor(compression_params=parameters).compressobj(
        size=planes.size
    )
    blocks = [
        compressor.compress(plane.copy())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def _decompress(frame: memoryview) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(frame), np.uint8)

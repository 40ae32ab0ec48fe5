"""Exact substring deduplication using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of the short
word n-grams in it. Equal windows share a minimiser, and adjacent windows usually do, so a run of them
is shuffled to its minimiser's bucket as one packed string, a super-k-mer. Each bucket then sorts its
windows by their words to group the duplicates (Deorowicz et al., "KMC 2", 2015).
Hashes are only used for partitioning and candidate selection, so collisions cannot affect the result.

Two optimizations keep buckets small. Each task deduplicates map-side: it sends a distinct string once,
for the smallest document id containing it, and marks it as a duplicate in the other documents. Hot
minimisers, found by sampling, are salted across all buckets; their unresolved windows are compared in a second pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.llm.batches import (
    GOLDEN_RATIO_64,
    SPACE,
    Words,
    lengths_to_offsets,
    rebatch_by_bytes,
    ranges,
    run_start_mask,
    mix64,
    unpack_strings,
)
from winledger.llm.columns import (
    document_id,
    join_document_results,
    text_bytes,
    text_variant,
    word_count,
    extract_word_ranges,
)
from winledger.llm.settings import SHUFFLE_CLEANUP_CONF
from winledger.operators.joins import lookup_join
from winledger.session import setting
from winledger.storage.scratch import ScratchTable, materialize, temporaries

_SENTINEL_ID = 2**63 - 1
# Super-k-mer record kinds: includes its text, reuses the previous record's text, or is a known duplicate.
_SPELLED, _AS_BEFORE, _SETTLED = 0, 1, 2
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("windows", "u1"),
        ("kind", "u1"),
        ("is_salted", "?"),
    ]
)
_MAX_WINDOWS = 128
_CHUNK_BYTES = 3 << 20
# Sample size per bucket, in bytes. A minimiser is frequent if its sampled bytes exceed half of this.
_SAMPLED_BUCKET_BYTES = 40_000
# Frequent minimisers are broadcast, so the frequency threshold is raised to keep their count within this limit.
_MAX_FREQUENT_MINIMISERS = 8_000_000


def remove_duplicate_spans(
    docs: DataFrame,
    window_words: int = 13,
    minimiser_words: int | None = None,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove each word covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row: its columns in the struct `document`, then `n_words`, `n_removed`
    and `kept_text`. Retained words keep their trailing whitespace; texts with nothing removed, including
    nulls, are unchanged. Windows are compared on the original input. Duplicates within one id, including
    duplicate rows, are kept. Null ids sort last. The last two arguments only affect performance.
    """
    with temporaries(), setting(docs.sparkSession, *SHUFFLE_CLEANUP_CONF):
        spans = find_duplicate_spans(
            docs, window_words, minimiser_words, bucket_bytes
        ).groupBy("doc_id", "variant")
        spans_by_doc = ScratchTable(
            spans.agg(
                F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")
            )
        )
    text = F.col("document.text")
    is_unchanged = F.isnull("cuts")
    n_words = word_count(F.coalesce(text, F.lit("")))
    docs_with_spans = join_document_results(docs, spans_by_doc.rows, "left").withColumn(
        "n_words", n_words
    )
    n_kept = F.aggregate("kept", F.lit(0), lambda acc, span: acc + span["length"])
    return docs_with_spans.withColumn(
        "kept", _complement_spans(F.col("cuts"), F.col("n_words").cast("int"))
    ).select(
        "document",
        "n_words",
        F.when(is_unchanged, 0).otherwise(F.col("n_words") - n_kept).alias("n_removed"),
        F.when(is_unchanged, text)
        .otherwise(extract_word_ranges(text, F.col("kept")))
        .alias("kept_text"),
    )


def _complement_spans(spans: Column, n_words: Column) -> Column:
    """Return the (`start`, `length`) ranges not covered by the sorted, possibly overlapping `spans`."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], n_words)
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    return F.filter(gaps, lambda gap: gap["length"] > 0)


def find_duplicate_spans(
    docs: DataFrame,
    window_words: int = 13,
    minimiser_words: int | None = None,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the word ranges (`doc_id`, `variant`, `start`, `end`) covered by duplicate windows.

    Ranges may overlap. By default, the minimiser length grows with the bucket count to keep buckets balanced.
    """
    if not 1 <= (minimiser_words or 1) <= window_words:
        raise ValueError("a minimiser needs between one word and a whole window")
    texts = docs.select(
        F.coalesce(document_id(), F.lit(_SENTINEL_ID)).alias("doc_id"),
        text_variant(),
        text_bytes(),
    )
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        vars(_build_partitioner(texts, window_words, minimiser_words, bucket_bytes))
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _SuperKmerPartitioner(**broadcast_config.value).parcels,
            rebatch_by_bytes(batches, _CHUNK_BYTES),
        )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _find_duplicates_in_bucket(bucket["parcel"].to_pylist(), window_words)

    # A row's shuffle output depends on the other rows in its batch, so sort to make task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc_id", "variant")
    buckets = sorted_texts.mapInArrow(
        partition_batches, "bucket long, parcel binary"
    ).groupBy("bucket")
    spans = materialize(
        buckets.applyInArrow(
            process_bucket,
            "doc_id long, variant long, start int, end int, window binary",
        )
    )
    unresolved = spans.filter("window IS NOT NULL")
    min_doc_ids = unresolved.groupBy("window").agg(F.min("doc_id").alias("least"))
    salted_duplicates = (
        lookup_join(unresolved, min_doc_ids, ["window"])
        .filter("doc_id > least")
        .drop("least")
    )
    duplicates = spans.filter("window IS NULL").union(salted_duplicates).drop("window")
    return duplicates.withColumn("doc_id", F.nullif("doc_id", F.lit(_SENTINEL_ID)))


@dataclass(frozen=True)
class _SuperKmerPartitioner:
    """Splits texts into super-k-mers and assigns them to buckets."""

    window_words: int
    minimiser_words: int
    buckets: int
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def super_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each super-k-mer's first word index, window count and minimiser."""
        windows_per_text = np.maximum(words.counts - self.window_words + 1, 0)
        window_starts = ranges(words.offsets[:-1], windows_per_text)
        ngram_hashes = _hash_ngrams(words.hashes(), self.minimiser_words)
        minimisers = _sliding_minimum(
            ngram_hashes, self.window_words - self.minimiser_words + 1
        )[window_starts]
        positions = window_starts - np.repeat(words.offsets[:-1], windows_per_text)
        run_starts = np.flatnonzero(
            run_start_mask(minimisers) | (positions % _MAX_WINDOWS == 0)
        )
        return (
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
            minimisers[run_starts],
        )

    def loads(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the minimiser and size in bytes of each super-k-mer in the batch."""
        words = Words.of(batch["text"])
        starts, window_counts, minimisers = self.super_kmers(words)
        sizes = (
            words.bounds[starts + window_counts + self.window_words - 1]
            - words.bounds[starts]
        )
        return pa.record_batch({"minimiser": minimisers.view(np.int64), "size": sizes})

    def parcels(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Serialize the batch's super-k-mers into one compressed payload per bucket."""
        batch = batch.sort_by("doc_id")
        words = Words.of(batch["text"])
        starts, window_counts, partition_keys = self.super_kmers(words)
        row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        variants = batch["variant"].to_numpy()[row_indices]

        strings = words.phrases(
            starts, window_counts + self.window_words - 1
        ).dictionary_encode()
        codes = strings.indices.to_numpy()
        first_indices = np.unique(codes, return_index=True)[1]
        kinds = np.where(doc_ids > doc_ids[first_indices][codes], _SETTLED, _AS_BEFORE)
        kinds[first_indices] = _SPELLED
        is_salted = np.searchsorted(self.frequent, partition_keys) < np.searchsorted(
            self.frequent, partition_keys, side="right"
        )
        headers = np.rec.fromarrays(
            [
                doc_ids,
                variants,
                starts - words.offsets[row_indices],
                window_counts,
                kinds,
                is_salted,
            ],
            _HEADER_DTYPE,
        )

        salts = mix64(doc_ids.view(np.uint64)) + codes.astype(np.uint64)
        partition_keys = mix64(
            np.where(
                kinds == _SETTLED,
                doc_ids.view(np.uint64),
                np.where(is_salted, salts, partition_keys),
            )
        )
        buckets = (partition_keys >> np.uint64(16)).astype(np.int64) % self.buckets
        order = np.lexsort((codes, buckets))
        unique_strings = strings.dictionary.take(codes[order][kinds[order] == _SPELLED])
        return _serialize_payloads(
            buckets[order], np.asarray(headers).take(order), unique_strings
        )


def _build_partitioner(
    texts: DataFrame, window_words: int, minimiser_words: int | None, bucket_bytes: int
) -> _SuperKmerPartitioner:
    """Choose the bucket count and find the frequent minimisers. Both affect load balancing only, not results."""
    text_size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    minimiser_words = minimiser_words or min(
        math.ceil(math.log(64 + text_size / bucket_bytes, 32)), window_words
    )
    windows_per_string = (window_words - minimiser_words + 2) / 2
    shuffle_bytes = (
        text_size * (windows_per_string + window_words - 1) / windows_per_string
    )
    partitioner = _SuperKmerPartitioner(
        window_words, minimiser_words, max(math.ceil(shuffle_bytes / bucket_bytes), 32)
    )

    def compute_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(partitioner.loads, rebatch_by_bytes(batches))

    sample_fraction = min(1.0, _SAMPLED_BUCKET_BYTES / bucket_bytes)
    sampled_sizes = texts.sample(sample_fraction, seed=0).mapInArrow(
        compute_sizes, "minimiser long, size long"
    )
    is_frequent = F.col("size") > sample_fraction * max(
        bucket_bytes / 2, 2 * shuffle_bytes / _MAX_FREQUENT_MINIMISERS
    )
    frequent_minimisers = (
        sampled_sizes.groupBy("minimiser")
        .agg(F.sum("size").alias("size"))
        .filter(is_frequent)
        .limit(_MAX_FREQUENT_MINIMISERS)
    )
    return replace(
        partitioner,
        frequent=np.sort(
            frequent_minimisers.toArrow()["minimiser"].to_numpy().view(np.uint64)
        ),
    )


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` consecutive values."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(length):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _serialize_payloads(
    buckets: np.ndarray, headers: np.ndarray, strings: pa.Array
) -> pa.RecordBatch:
    """Build one payload per bucket: a record count, the headers (as byte planes, which compress best) and the text."""
    data, offsets = unpack_strings(strings)
    bucket_offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
    text_offsets = offsets[
        lengths_to_offsets(headers["kind"] == _SPELLED)[bucket_offsets]
    ]
    planes = headers.view(np.uint8).reshape(-1, _HEADER_DTYPE.itemsize).T
    compress = zstandard.ZstdCompressor(level=5).compress
    payloads = [
        compress(
            int(row_end - row_start).to_bytes(4, "little")
            + planes[:, row_start:row_end].tobytes()
            + data[text_start:text_end].tobytes()
        )
        for row_start, row_end, text_start, text_end in zip(
            bucket_offsets, bucket_offsets[1:], text_offsets, text_offsets[1:]
        )
    ]
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_payloads(payloads: list[bytes]) -> tuple[np.ndarray, Words]:
    """Decompress the payloads and return their concatenated headers and words."""
    planes, texts = [], []
    for content in map(zstandard.ZstdDecompressor().decompress, payloads):
        size = int.from_bytes(content[:4], "little") * _HEADER_DTYPE.itemsize
        planes.append(
            np.frombuffer(content, np.uint8, size, 4).reshape(
                _HEADER_DTYPE.itemsize, -1
            )
        )
        texts.append(content[4 + size :])
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.append(0, np.flatnonzero(data == SPACE) + 1)
    return np.frombuffer(np.hstack(planes).T.tobytes(), _HEADER_DTYPE), Words(
        data, bounds, np.array([0, len(bounds) - 1])
    )


def _find_duplicates_in_bucket(payloads: list[bytes], window_words: int) -> pa.Table:
    """Return the confirmed duplicate spans, plus each unresolved salted window with its text in `window`."""
    headers, words = _deserialize_payloads(payloads)
    resolved = headers[headers["kind"] == _SETTLED]
    pending = headers[headers["kind"] != _SETTLED]
    window_counts = pending["windows"].astype(np.int64)
    has_text = pending["kind"] == _SPELLED
    window_starts = ranges(
        lengths_to_offsets(window_counts[has_text] + window_words - 1)[:-1],
        window_counts[has_text],
    )
    doc_ids = np.repeat(pending["doc_id"][has_text], window_counts[has_text])
    # Map each window of each pending header to its index among the windows of the deduplicated strings.
    window_indices = ranges(
        lengths_to_offsets(window_counts[has_text])[np.cumsum(has_text) - 1],
        window_counts,
    )
    is_duplicate = _flag_duplicate_windows(
        words.encoded()[0], window_starts, doc_ids, window_words
    )[window_indices]

    header_indices = np.repeat(np.arange(len(pending)), window_counts)
    window_offsets = ranges(np.zeros_like(window_counts), window_counts)
    duplicates = np.flatnonzero(is_duplicate)
    unresolved = np.flatnonzero(~is_duplicate & pending["is_salted"][header_indices])
    run_starts = np.flatnonzero(
        run_start_mask(
            header_indices[duplicates], duplicates - np.arange(len(duplicates))
        )
    )
    unresolved_texts = words.phrases(
        window_starts[window_indices[unresolved]],
        np.full(len(unresolved), window_words),
    )

    def build_spans(
        span_headers: np.ndarray,
        offset: ArrayLike,
        count: ArrayLike,
        window: pa.Array | None,
    ) -> pa.Table:
        start = (span_headers["start"] + offset).astype(np.int32)
        end = (start + count + (window_words - 1)).astype(np.int32)
        keys = {name: span_headers[name].copy() for name in ("doc_id", "variant")}
        return pa.table(
            {
                **keys,
                "start": start,
                "end": end,
                "window": window or pa.nulls(len(start), pa.binary()),
            }
        )

    duplicate_spans = build_spans(
        pending[header_indices[duplicates[run_starts]]],
        window_offsets[duplicates[run_starts]],
        np.diff(run_starts, append=len(duplicates)),
        None,
    )
    unresolved_spans = build_spans(
        pending[header_indices[unresolved]],
        window_offsets[unresolved],
        1,
        unresolved_texts,
    )
    return pa.concat_tables(
        [
            build_spans(resolved, 0, resolved["windows"], None),
            duplicate_spans,
            unresolved_spans,
        ]
    )


def _flag_duplicate_windows(
    codes: np.ndarray, window_starts: np.ndarray, doc_ids: np.ndarray, window_words: int
) -> np.ndarray:
    """Return a mask of the windows at `window_starts` that also occur with a smaller document id."""
    is_duplicate = np.zeros(len(window_starts), bool)
    hashes = _hash_ngrams(codes.astype(np.uint64), window_words)[window_starts]
    hash_order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[hash_order])
    candidates = hash_order[~(is_run_start & np.roll(is_run_start, -1))]
    if len(candidates):
        candidates = candidates[np.argsort(doc_ids[candidates])]
        window_codes = np.lib.stride_tricks.sliding_window_view(codes, window_words)[
            window_starts[candidates]
        ]
        keys = window_codes.view(f"V{codes.itemsize * window_words}").ravel()
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        is_duplicate[candidates] = (
            doc_ids[candidates] > doc_ids[candidates[first_indices]][group_ids]
        )
    return is_duplicate

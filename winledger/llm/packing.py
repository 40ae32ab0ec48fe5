"""Order-preserving packing of documents into training sequences, using dynamic programming.

Documents are concatenated in id order into one token stream. Ending a sequence at a document boundary
is free, at a sentence boundary incurs a small penalty, and inside a very long sentence incurs a large
one. Cut points minimize the sum of these penalties and the padding.

The stream is first partitioned at document boundaries into runs of similar size, each solved exactly
by one task. This costs at most one partially filled sequence per run. Runs depend only on the data, so
the result is independent of input partitioning, unless duplicates of a single row span several runs.
In that case, each task distributes its own duplicates across those runs.
"""

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.llm.batches import pack_binary, rebatch_by_bytes, ranges, unpack_strings
from winledger.llm.columns import SLICE_ROWS, document_id, text_or_empty
from winledger.llm.tokens import Encoder, read_tokenizer
from winledger.operators.ordering import apply_sliced_window

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_NULL_ID_SENTINEL = 2**63 - 1
# The start key of every run is broadcast, so runs grow beyond their target size to stay within this limit.
_MAX_RUNS = 10_000_000
_ROW_BYTES = 64
# Runs are range-partitioned by id and then text hash, so rows with the same id can span multiple runs.
_KEY_DTYPE = np.dtype([("rank", "<i8"), ("text_hash", "<i8")])


@dataclass(frozen=True)
class CutCosts:
    """Cut penalties, measured in padding tokens. Only sentences longer than `long_sentence` tokens are split."""

    between_sentences: int = 16
    inside_sentence: int = 128
    long_sentence: int = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 1024,
    eos_id: int = 0,
    costs: CutCosts = CutCosts(),
    run_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the span of a document within one sequence).

    `start` and `length` locate the piece within its document's `doc_tokens` token ids, which end with
    `eos_id`. `offset` is its position in the sequence; pieces are contiguous. `ids` holds the token ids as
    little-endian uint32 values. `sequence_id` increases monotonically but has gaps between runs.

    A null or empty text yields only the EOS token. Rows with the same id are packed consecutively, each
    in full, across as many tasks as needed. Rows with a null id come last. Empty input gives no pieces.
    """
    if max_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(
        document_id(),
        *_key_columns(),
        F.make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )
    tokenizer_definition = broadcast(read_tokenizer(tokenizer_path))
    run_boundaries = broadcast(_compute_run_boundaries(docs, run_bytes))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, duplicate_counts = None, Counter()
        for batch in rebatch_by_bytes(batches, 4 << 20):
            encoder = encoder or Encoder(tokenizer_definition.value)
            runs = _assign_runs(
                _extract_keys(batch),
                run_boundaries.value,
                duplicate_counts,
                TaskContext.get().partitionId(),
            )
            yield pa.record_batch(
                {
                    "run": runs,
                    "doc_id": batch["doc_id"],
                    **_tokenize(encoder, batch["text"], eos_id),
                }
            )

    def pack(run: pa.Table) -> pa.Table:
        return _pack_run(run, max_tokens, costs)

    tokenized = texts.mapInArrow(
        tokenize, "run long, doc_id long, ids binary, sentence_ends binary"
    )
    return tokenized.groupBy("run").applyInArrow(pack, PIECE_SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of each piece's token ids, after the `length` column."""
    return pieces.select(
        *pieces.columns[:3], F.crc32("ids").alias("ids_crc32"), *pieces.columns[3:]
    )


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `n_tokens`, `n_padding` and the padded `ids`.

    A sequence is padded to `max_tokens` unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        max_tokens
    )
    ids = F.rpad(
        "ids", (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        (padded_length - F.col("n_tokens")).alias("n_padding"),
        ids.alias("ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Find the minimum-cost path from the first to the last of ascending `positions`, in steps of at most `max_tokens`.

    Total padding is `max_tokens` per sequence minus the fixed token count, so each step costs
    `max_tokens` plus the penalty at its end position. The best predecessor is then the lowest-cost
    position in range, which a monotonic queue gives in constant time. Ties go to the later position.
    """
    queue = deque([(0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        predecessor = queue[0]
        cost = predecessor[0] + max_tokens + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, predecessor))
    cuts, step = [], queue[-1]
    while step:
        cuts.append(step[1])
        step = step[2]
    return cuts[::-1]


def _key_columns() -> list[Column]:
    return [
        F.coalesce(document_id(), F.lit(_NULL_ID_SENTINEL)).alias("rank"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _extract_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [rows[name].to_numpy() for name in _KEY_DTYPE.names], _KEY_DTYPE
        )
    )


def _compute_run_boundaries(docs: DataFrame, run_bytes: int) -> np.ndarray:
    """Return the sorted start keys of all runs. A key whose duplicates fill several runs appears once for each."""
    size, total = F.col("size"), F.col("total")
    row_sizes = docs.select(
        *_key_columns(),
        (F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES).alias("row_size"),
    )
    key_sizes = row_sizes.groupBy(*_KEY_DTYPE.names).agg(
        F.sum("row_size").alias("size"), F.max("row_size").alias("row_size")
    )
    with_offsets = apply_sliced_window(
        key_sizes,
        [],
        _KEY_DTYPE.names,
        SLICE_ROWS,
        running={"end": size},
        totals={"total": size},
    )
    run_size = F.greatest(F.lit(run_bytes), F.ceil(total / _MAX_RUNS))
    first_run, last_run = (
        F.floor((F.col("end") - F.col(size_col)) / run_size)
        for size_col in ("size", "row_size")
    )
    runs = with_offsets.withColumn(
        "run", F.explode(F.sequence(first_run, last_run))
    ).groupBy("run")
    return np.sort(
        _extract_keys(
            runs.agg(F.min(F.struct(*_KEY_DTYPE.names)).alias("key"))
            .select("key.*")
            .toArrow()
        )
    )


def _assign_runs(
    keys: np.ndarray,
    run_boundaries: np.ndarray,
    duplicate_counts: Counter,
    partition_id: int,
) -> np.ndarray:
    """Return the run index of each row.

    `duplicate_counts` tracks the task's duplicates per key, so a retry distributes them the same way
    even if rows arrive in a different order.
    """
    runs = np.searchsorted(run_boundaries, keys, side="right") - 1
    n_candidate_runs = runs + 1 - np.searchsorted(run_boundaries, keys)
    for row in np.flatnonzero(n_candidate_runs > 1):
        duplicate_counts[runs[row]] += 1
        runs[row] -= (
            hash((partition_id, duplicate_counts[runs[row]])) % n_candidate_runs[row]
        )
    return runs


def _tokenize(encoder: Encoder, texts: pa.Array, eos_id: int) -> dict[str, pa.Array]:
    """Return each text's token ids with `eos_id` appended, and the token offsets of its sentence ends."""
    ids, offsets, sentence_ends = encoder.encode(texts)
    sentence_offsets = np.searchsorted(sentence_ends, offsets)
    relative_ends = sentence_ends - np.repeat(offsets[:-1], np.diff(sentence_offsets))
    return {
        "ids": pack_binary(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        ),
        "sentence_ends": pack_binary(relative_ends.astype("<u4"), sentence_offsets),
    }


def _pack_run(run: pa.Table, max_tokens: int, costs: CutCosts) -> pa.Table:
    run = run.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids, doc_bounds = _unpack_uint32(run["ids"])
    sentence_ends, sentence_offsets = _unpack_uint32(run["sentence_ends"])
    sentence_bounds = sentence_ends + np.repeat(
        doc_bounds[:-1], np.diff(sentence_offsets)
    )
    positions, penalties = _candidate_cuts(
        doc_bounds, sentence_bounds, max_tokens, costs
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), max_tokens)
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_bounds, cuts)
    )
    return pa.table(
        {
            "doc_id": run["doc_id"].take(doc_indices),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": (run["run"][0].as_py() << 32) + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pack_binary(ids, piece_bounds),
        }
    )


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_strings(column.combine_chunks())
    return data.view("<u4"), offsets // 4


def _candidate_cuts(
    doc_bounds: np.ndarray,
    sentence_bounds: np.ndarray,
    max_tokens: int,
    costs: CutCosts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    bounds = np.sort(np.concatenate([doc_bounds, sentence_bounds]))
    lengths = np.diff(bounds)
    is_long = lengths > min(costs.long_sentence, max_tokens)
    cuts_by_type = [
        doc_bounds,
        sentence_bounds,
        ranges(bounds[:-1][is_long] + 1, lengths[is_long] - 1),
    ]
    penalties = np.repeat(
        [0, costs.between_sentences, costs.inside_sentence],
        list(map(len, cuts_by_type)),
    )
    positions, first_indices = np.unique(
        np.concatenate(cuts_by_type), return_index=True
    )
    return positions, penalties[first_indices]

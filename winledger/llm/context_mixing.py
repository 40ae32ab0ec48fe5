"""A byte-level language model using logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Every bit of a text is predicted from several contexts: the last few bytes and the current word prefix.
A mixer sums those predictions as log odds, with weights selected by the bit's position in its byte and
word. An adaptive probability map (APM), indexed by the previous byte, refines the sum.

Training makes two passes over all training text. The first counts the bytes that follow each context. In
the second, each shard trains the mixer and the APM online, predicting every chunk before updating on it;
the per-shard weights are then averaged and the APM counts summed. Scoring never updates the model, so a
document's score does not depend on which other documents are scored with it.

A byte's longest context contains all its other contexts. The text is therefore sorted and looked up by that
context alone, and per-predictor work is done once for each distinct longest gram in a shard.
"""

import contextlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from winledger.llm.batches import (
    SPACE,
    Words,
    sliding_uint64,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_start_mask,
)
from winledger.llm.columns import document_id, text_bytes
from winledger.llm.context_counts import (
    PAYLOAD_SCHEMA,
    LOG_ODDS_STEP,
    GramOddsReader,
    ContextCounts,
    GramIndex,
    parcels,
    segment_count,
    slices,
    count_grams,
)
from winledger.llm.vector_sums import (
    SEGMENT_SIZE,
    SEGMENT_SCHEMA,
    encode_segments,
    sum_segments,
    unpacked,
)
from winledger.operators.frames import union_all
from winledger.storage.scratch import ScratchTable, materialize

_END_BYTE = ord("\n")
_NUM_GATES = 8
_GATE_INDICES = np.arange(_NUM_GATES, dtype=np.uint8)[:, None]
# The mixer's output is quantized to multiples of 1/8 and clipped to [-12, 12].
_LEVELS_PER_UNIT, _TOP_LEVEL = 8, 96
_LEVEL_PROBABILITY = (
    1 / (1 + np.exp(-np.arange(-_TOP_LEVEL, _TOP_LEVEL + 1) / _LEVELS_PER_UNIT))
).astype(np.float32)
_LEVEL_ERROR = 1 - _LEVEL_PROBABILITY
_MAP_SHAPE = (256, 8, len(_LEVEL_PROBABILITY))
_MAP_ROWS = np.arange(256 * 8).reshape(256, 8) * _MAP_SHAPE[2]
_PORTION_BYTES, _STRETCH_BYTES = 1 << 18, 1 << 12
# Counting needs about eight bytes of memory per byte of text, so each shard is counted in blocks.
_BLOCK_BYTES, _PIECE_GRAMS = 3 << 20, 1 << 17
_LEARNING_RATE = 0.05
# Weights are summed in fixed point at this resolution, so the result is independent of summation order.
_WEIGHT_UNIT = 2.0**-16


@dataclass(frozen=True)
class Contexts:
    """The predictor contexts: the last n bytes for each n in `orders` (at most eight), plus the current word."""

    orders: tuple[int, ...] = (2, 4, 6)

    @property
    def count(self) -> int:
        """The number of predictors."""
        return len(self.orders) + 1

    def lengths(self, gates: np.ndarray) -> list[np.ndarray | int]:
        """Return each predictor's context length in bytes for the given gates."""
        return [*self.orders, gates + 1]

    def longest(self, gates: np.ndarray) -> np.ndarray:
        """Return the maximum context length across predictors for each gate."""
        return np.maximum(gates + 1, np.full_like(gates, max(self.orders, default=0)))


@dataclass(frozen=True)
class _StreamChunk:
    """Features for a chunk of bytes: each byte's per-predictor log odds, gate and previous byte (its APM row)."""

    log_odds: np.ndarray
    gates: np.ndarray
    previous: np.ndarray

    def inputs(self) -> np.ndarray:
        """Return the quantized log odds of the observed bits, with shape (predictor, byte, bit)."""
        return self.log_odds.T.copy()[..., None].view(np.int8).astype(np.float32)

    def levels(self, inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the observed bits' mixed log odds as indices into `_LEVEL_PROBABILITY`, with shape (byte, bit)."""
        scaled = (weights * (LOG_ODDS_STEP * _LEVELS_PER_UNIT)).astype(np.float32)
        mixed = np.einsum(
            "pij,pij->ij", scaled.take(self.gates, axis=1, mode="wrap"), inputs
        )
        np.rint(mixed, out=mixed).clip(-_TOP_LEVEL, _TOP_LEVEL, out=mixed)
        mixed += _TOP_LEVEL
        return mixed.astype(np.int32).astype(np.intp)

    def map_cells(self, levels: np.ndarray) -> np.ndarray:
        """Convert levels to indices into the flattened APM."""
        cells = _MAP_ROWS.take(self.previous, axis=0)
        cells += levels
        return cells

    def costs(self, weights: np.ndarray, bit_costs: np.ndarray) -> np.ndarray:
        """Return the coding cost of each byte, in bits."""
        costs = np.empty(len(self.gates), np.float32)
        for span in slices(len(costs), _STRETCH_BYTES):
            chunk = _StreamChunk(
                self.log_odds[span], self.gates[span], self.previous[span]
            )
            costs[span] = sum(
                bit_costs.take(chunk.map_cells(chunk.levels(chunk.inputs(), weights))).T
            )
        return costs


@dataclass(frozen=True)
class _Predictions:
    """Per-predictor log odds for a shard's distinct longest grams. `index` maps each gram to its row."""

    index: GramIndex
    log_odds: np.ndarray


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: context `counts`, mixer `weights` and APM-refined `bit_costs`.

    `shards` is the number of training shards. `tallies` optionally caches their gram counts for reuse in scoring.
    """

    contexts: Contexts
    counts: ContextCounts
    weights: np.ndarray
    bit_costs: Broadcast
    shard_bytes: int
    shards: int
    tallies: ScratchTable | None

    def training_shard(self) -> Column:
        """Return an expression for the ID of the shard in which a training document was counted."""
        return _shard_id(_shuffle_key(), self.shards)

    def discard(self) -> None:
        """Free the model's tables. The model cannot score afterwards."""
        self.counts.table.discard()
        if self.tallies:
            self.tallies.discard()

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes`, total `bits` and `bits_per_byte` for each row; see `measure`."""
        texts_df = docs_df.select(document_id(), text_bytes())
        scored_df = self.measure(
            texts_df, lambda batch, _: batch, "doc_id long, n_bytes long, bits double"
        )
        return scored_df.withColumn("bits_per_byte", F.col("bits") / F.col("n_bytes"))

    def measure(
        self,
        texts_df: DataFrame,
        postprocess: Callable[[pa.RecordBatch, Words], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Replace `text` with `n_bytes` and `bits`, then apply `postprocess` to each batch and its words.

        Each text is scored as its words, ASCII-lowercased and with one space each, followed by an end
        byte. A null or empty text is scored as the end byte alone. The result is materialized.

        `texts_df` may have a `shard` column holding `training_shard` for training rows and null for all others.
        """
        contexts = self.contexts
        weights = self.weights
        bit_costs = self.bit_costs

        def score_batch(rows: pa.RecordBatch, cost_index: GramIndex) -> pa.RecordBatch:
            words = Words.of(rows["text"], lower=True)
            stream, offsets = _to_byte_stream(words)
            raw_costs = _look_up(
                stream, offsets, contexts.longest(_compute_gates(stream)), cost_index
            )
            bits = raw_costs.view(np.float32).astype(np.float64)
            result = rows.drop_columns(["text", "shard"]).append_column(
                "n_bytes", pa.array(np.diff(offsets))
            )
            return postprocess(
                result.append_column(
                    "bits", pa.array(np.add.reduceat(bits, offsets[:-1]))
                ),
                words,
            )

        def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            cost_index = _build_cost_index(
                GramOddsReader(responses), contexts, weights, bit_costs.value
            )
            return pa.Table.from_batches(
                score_batch(rows, cost_index)
                for rows in rebatch_by_bytes(shard.to_batches())
            )

        def score_shard_range(shard_range: range) -> DataFrame:
            request_dfs = (
                [_filter_shards(self.tallies.rows, shard_range)]
                if shard_range.start < num_cached
                else []
            )
            if uncached_range := range(
                max(shard_range.start, num_cached), shard_range.stop
            ):
                request_dfs.append(
                    _tallies(sharded_df, uncached_range, contexts, self.counts.segments)
                )
            responses_df = self.counts.answer(union_all(request_dfs), len(shard_range))
            return materialize(
                _group_by_shard(sharded_df, shard_range)
                .cogroup(_group_by_shard(responses_df, shard_range))
                .applyInArrow(score_shard, schema)
            )

        num_cached = self.shards if self.tallies and "shard" in texts_df.columns else 0
        cached_shard_id = F.col("shard") if num_cached else F.lit(None)
        parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
        num_uncached = max(
            _shard_count(texts_df.filter(cached_shard_id.isNull()), self.shard_bytes),
            parallelism - num_cached,
        )
        sharded_df = texts_df.withColumn(
            "shard",
            F.coalesce(
                cached_shard_id, num_cached + _shard_id(_shuffle_key(), num_uncached)
            ),
        )
        return union_all(
            [
                score_shard_range(shard_range)
                for shard_range in _split_shard_ranges(
                    num_cached + num_uncached, parallelism
                )
            ]
        )


def train_mixer(
    docs_df: DataFrame,
    contexts: Contexts = Contexts(),
    shard_bytes: int = 16 << 20,
    keep_tallies: bool = False,
) -> ContextMixer:
    """Train a model on all texts. Each distinct context has its own counts, so the model grows with the corpus.

    Texts are sharded and ordered by a hash because online learning needs shuffled input; this also makes
    the model independent of the input's partitioning. With no training texts, every bit has a cost of one.
    `keep_tallies` caches the per-shard counts, trading disk for time when the same texts will be scored.
    """
    if not all(1 <= order <= 8 for order in contexts.orders):
        raise ValueError("a context holds between one and eight bytes")
    texts_df = docs_df.select(_shuffle_key().alias("draw"), text_bytes())
    num_shards = _shard_count(texts_df, shard_bytes)
    num_segments = segment_count(num_shards)

    def train_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        predictions = _build_predictions(GramOddsReader(responses), contexts)
        return pa.Table.from_batches(
            encode_segments(
                _learn_online(_iter_in_shuffle_order(shard), contexts, predictions)
            )
        )

    sharded_df = texts_df.withColumn("shard", _shard_id(F.col("draw"), num_shards))
    totals = np.zeros(
        1 + contexts.count * _NUM_GATES * 8 + math.prod(_MAP_SHAPE), np.int64
    )
    with contextlib.ExitStack() as cleanup:
        shard_counts = cleanup.enter_context(
            ScratchTable(
                _tallies(sharded_df, range(num_shards), contexts, num_segments)
            )
        )
        counts = ContextCounts.of(shard_counts.rows, num_segments)
        for shard_range in _split_shard_ranges(
            num_shards, docs_df.sparkSession.sparkContext.defaultParallelism
        ):
            # Use leave-one-out counts so that the target bit does not leak into the mixer's inputs.
            responses_df = counts.answer(
                _filter_shards(shard_counts.rows, shard_range),
                len(shard_range),
                left_out=1,
            )
            trained_df = (
                _group_by_shard(sharded_df, shard_range)
                .cogroup(_group_by_shard(responses_df, shard_range))
                .applyInArrow(train_shard, SEGMENT_SCHEMA)
            )
            for segment, packed in sum_segments(trained_df).collect():
                totals[segment * SEGMENT_SIZE :][:SEGMENT_SIZE] += unpacked(packed)
        if keep_tallies:
            cleanup.pop_all()
    steps, weight_sums, apm_counts = np.split(totals, [1, -math.prod(_MAP_SHAPE)])
    weights = weight_sums.reshape(-1, _NUM_GATES, 8) * _WEIGHT_UNIT / max(steps[0], 1)
    bit_costs = docs_df.sparkSession.sparkContext.broadcast(
        _refined_costs(apm_counts.reshape(_MAP_SHAPE))
    )
    return ContextMixer(
        contexts,
        counts,
        weights,
        bit_costs,
        shard_bytes,
        num_shards,
        shard_counts if keep_tallies else None,
    )


def _shuffle_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _shard_id(draw: Column, shards: int) -> Column:
    return F.pmod(draw, F.lit(shards)).cast("int")


def _shard_count(texts_df: DataFrame, shard_bytes: int) -> int:
    return math.ceil(
        (texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )


def _split_shard_ranges(shards: int, parallelism: int) -> list[range]:
    """Split shards into two jobs if they cannot all run at once, so the first job's shuffle files can be freed."""
    size = math.ceil(shards / parallelism / 2) * parallelism
    return [range(start, min(start + size, shards)) for start in range(0, shards, size)]


def _filter_shards(rows: DataFrame, shards: range) -> DataFrame:
    return rows.filter(F.col("shard").between(shards[0], shards[-1]))


def _group_by_shard(rows: DataFrame, shards: range) -> GroupedData:
    # Hash partitioning on shard ID would cause skew: some tasks would get several shards and a third would get none.
    return (
        _filter_shards(rows, shards)
        .repartitionById(len(shards), "shard")
        .groupBy("shard")
    )


def _iter_in_shuffle_order(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield batches ordered by shuffle key (`draw`). Sorting copies the text, so sort one of 16 buckets at a time."""
    buckets = shard["draw"].to_numpy() >> 60
    for bucket in np.unique(buckets):
        yield from shard.filter(buckets == bucket).sort_by("draw").to_batches()


def _to_byte_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts, each terminated by the end byte, and their offsets."""
    bounds = words.bounds[words.offsets]
    return np.insert(words.data, bounds[1:], _END_BYTE), bounds + np.arange(len(bounds))


def _iter_byte_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _to_byte_stream(Words.of(rows["text"], lower=True))
        for rows in rebatch_by_bytes(batches, _PORTION_BYTES)
    )


def _byte_history(stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the eight bytes preceding each byte, without crossing document boundaries.

    Bytes are remapped so that zero is the end byte, which no context contains. This keeps padding distinct from text.
    """
    history = sliding_uint64(np.pad(stream ^ _END_BYTE, (8, 0)))[:-1].copy()
    for position in range(8):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        history[indices] &= ~np.uint64(2 ** (64 - 8 * position) - 1)
    return history


def _compute_gates(stream: np.ndarray) -> np.ndarray:
    """Return each byte's gate: its position within its word, capped at `_NUM_GATES - 1`."""
    gates = np.zeros_like(stream)
    gates[1:] = ((stream != SPACE) & (stream != _END_BYTE))[:-1] * np.uint8(
        _NUM_GATES - 1
    )
    for step in (1, 2, 4):
        np.minimum(gates[step:], gates[:-step] + step, out=gates[step:])
    return gates


def _gates_from_history(history: np.ndarray) -> np.ndarray:
    """Return the gate of the byte that follows each history; see `_compute_gates`."""
    history_bytes = history.view(np.uint8)
    return 8 - _last_flag_position(
        (history_bytes == 0) | (history_bytes == SPACE ^ _END_BYTE)
    )


def _last_flag_position(flags: np.ndarray) -> np.ndarray:
    """Return the 1-based position of the last set flag in each group of eight, or 1 if none. Overwrites `flags`."""
    packed_flags = flags.view(np.uint64)
    for shift in (8, 16, 32):
        packed_flags |= packed_flags >> shift
    packed_flags |= 1
    return np.bitwise_count(packed_flags)


def _spare_bits(length: np.ndarray | int) -> np.ndarray | int:
    return 64 - 8 * length


def _last_bytes(history: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return history >> _spare_bits(length)


def _previous_byte(history: np.ndarray) -> np.ndarray:
    return history.view(np.uint8)[7::8] ^ _END_BYTE


def _look_up(
    stream: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, index: GramIndex
) -> np.ndarray:
    """Look up each byte in `index`, using its preceding context of the given length."""
    history = _byte_history(stream, offsets)
    values = np.empty(len(stream), np.int32)
    for span in slices(len(stream)):
        values[span] = index.find(
            _last_bytes(history[span], lengths[span]), stream[span]
        )
    return values


def _iter_history_blocks(
    streams: Iterable[tuple[np.ndarray, np.ndarray]], contexts: Contexts
) -> Iterator[dict[int, list]]:
    """Yield blocks of histories, grouped by next byte and masked to their longest context."""
    block, size = {}, 0
    for stream, offsets in streams:
        history = _byte_history(stream, offsets)
        unused_bits = _spare_bits(contexts.longest(_compute_gates(stream)))
        history >>= unused_bits
        history <<= unused_bits
        order = np.argsort(stream, kind="stable")
        history = history.take(order)
        bounds = np.append(
            0, np.searchsorted(stream, np.arange(256, dtype=np.uint8), "right", order)
        )
        for byte in np.flatnonzero(np.diff(bounds)).tolist():
            block.setdefault(byte, []).append(history[bounds[byte] : bounds[byte + 1]])
        size += len(stream)
        if size >= _BLOCK_BYTES:
            yield block
            block, size = {}, 0
    yield block


def _longest_grams(
    streams: Iterable[tuple[np.ndarray, np.ndarray]], contexts: Contexts
) -> Iterator[tuple]:
    """Yield the distinct longest grams in sorted batches of (next bytes, histories, cumulative counts)."""
    counts_by_byte, merged = {}, []
    for block in _iter_history_blocks(streams, contexts):
        while block:
            byte, histories = block.popitem()
            counts_by_byte.setdefault(byte, []).append(
                np.unique(np.concatenate(histories), return_counts=True)
            )
    for byte in sorted(counts_by_byte):
        history, counts = map(np.concatenate, zip(*counts_by_byte.pop(byte)))
        order = np.argsort(history, kind="stable")
        history = history.take(order)
        cumulative_counts = lengths_to_offsets(counts.take(order))
        run_starts = np.flatnonzero(run_start_mask(history))
        counts = np.diff(
            cumulative_counts.take(run_starts), append=cumulative_counts[-1]
        )
        merged.append(
            (np.full(len(run_starts), byte, np.uint8), history.take(run_starts), counts)
        )
        if (
            not counts_by_byte
            or sum(len(next_bytes) for next_bytes, *_ in merged) >= _PIECE_GRAMS
        ):
            next_bytes, history, counts = map(np.concatenate, zip(*merged))
            merged.clear()
            yield next_bytes, history, lengths_to_offsets(counts)


def _count_stream_grams(
    streams: Iterable[tuple[np.ndarray, np.ndarray]], contexts: Contexts
) -> Iterator[np.ndarray]:
    """Yield gram counts for the streams, a few next-byte values at a time.

    Histories sort by their most recent bytes first, so equal grams are already adjacent for every predictor.
    """
    for next_bytes, history, cumulative_counts in _longest_grams(streams, contexts):
        lengths = contexts.lengths(_gates_from_history(history))
        yield count_grams(
            (_last_bytes(history, length) for length in lengths),
            next_bytes,
            cumulative_counts,
        )


def _count_shard_grams(shard: pa.Table, contexts: Contexts, segments: int) -> pa.Table:
    """Count one shard's grams and partition them by segment."""
    return parcels(
        shard["shard"][0].as_py(),
        _count_stream_grams(_iter_byte_streams(shard.to_batches()), contexts),
        segments,
    )


def _tallies(
    dealt: DataFrame, shards: range, contexts: Contexts, segments: int
) -> DataFrame:
    return _group_by_shard(dealt, shards).applyInArrow(
        lambda shard: _count_shard_grams(shard, contexts, segments), PAYLOAD_SCHEMA
    )


def _longest_gram_gates(
    own: np.ndarray, predictors: np.ndarray, contexts: Contexts
) -> np.ndarray:
    """Return each gram's gate if its context (`own`) is the longest for its byte, otherwise `_NUM_GATES`."""
    max_order = max(contexts.orders, default=0)
    gates = np.full(len(own), _NUM_GATES, np.uint8)
    word_offsets = _last_flag_position(own.view(np.uint8) != 0) - 1
    gates -= (_NUM_GATES - word_offsets) * (
        (predictors == len(contexts.orders)) & (word_offsets >= max_order)
    )
    if max_order:
        # When the word context has the same length, the fixed-order gram represents both.
        word_offsets = _gates_from_history(own << _spare_bits(max_order))
        gates -= (_NUM_GATES - word_offsets) * (
            (predictors == contexts.orders.index(max_order))
            & (word_offsets < max_order)
        )
    return gates


def _split_longest_grams(
    gram_odds: GramOddsReader | np.ndarray, contexts: Contexts, odds_out: np.ndarray
) -> tuple[list[np.ndarray], list[tuple[GramIndex, np.ndarray]]]:
    """Return the longest grams' contexts, bytes and gates, plus (index, odds) for each predictor's other grams.

    The longest grams' odds are written to `odds_out`. Only the remaining minority of grams need an index.
    """
    columns = [
        *(np.empty(len(odds_out), dtype) for dtype in (np.uint64, np.uint8, np.uint8)),
        odds_out,
    ]
    shorter_grams, size = [[] for _ in range(contexts.count)], 0
    for grams in (
        gram_odds.pieces() if isinstance(gram_odds, GramOddsReader) else [gram_odds]
    ):
        predictors, gram_contexts, next_bytes, odds = (
            grams[name].copy() for name in ("predictor", "context", "byte", "value")
        )
        gates = _longest_gram_gates(gram_contexts, predictors, contexts)
        longest_indices = np.flatnonzero(gates < _NUM_GATES)
        for column, values in zip(columns, (gram_contexts, next_bytes, gates, odds)):
            column[size : size + len(longest_indices)] = values.take(longest_indices)
        size += len(longest_indices)
        for predictor, batches in enumerate(shorter_grams):
            shorter_indices = np.flatnonzero(
                (gates == _NUM_GATES) & (predictors == predictor)
            )
            batches.append(
                [
                    values.take(shorter_indices)
                    for values in (gram_contexts, next_bytes, odds)
                ]
            )
    for predictor in range(contexts.count):
        gram_contexts, next_bytes, odds = map(
            np.concatenate, zip(*shorter_grams[predictor])
        )
        shorter_grams[predictor] = (
            GramIndex(gram_contexts, next_bytes, np.arange(len(odds), dtype=np.int32)),
            odds,
        )
    return [column[:size] for column in columns[:-1]], shorter_grams


def _fill_gram_table(
    gram_odds: GramOddsReader | np.ndarray,
    contexts: Contexts,
    table: np.ndarray,
    transform: Callable[[_StreamChunk], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Fill one row of `table` per longest gram using `transform`, and return those grams' contexts and bytes.

    Until it is filled, a row holds the odds from the gram's own predictor. Unused rows are untouched and use no memory.
    """
    (longest_contexts, next_bytes, gates), shorter_grams = _split_longest_grams(
        gram_odds, contexts, table[:, 0]
    )
    predictor_by_gate = np.array(
        [np.argmax(contexts.lengths(gate)) for gate in range(_NUM_GATES)]
    )
    for span in slices(len(longest_contexts)):
        rows = table[: len(longest_contexts)][span]
        gram_predictors = predictor_by_gate.take(gates[span])
        history = longest_contexts[span] << _spare_bits(contexts.longest(gates[span]))
        odds = np.tile(rows[:, 0], (contexts.count, 1))
        for predictor, (length, (index, values)) in enumerate(
            zip(contexts.lengths(gates[span]), shorter_grams)
        ):
            lookup_indices = (
                np.flatnonzero(gram_predictors != predictor)
                if predictor in predictor_by_gate
                else slice(None)
            )
            if len(lookup_contexts := _last_bytes(history, length)[lookup_indices]):
                odds[predictor][lookup_indices] = values.take(
                    index.find(lookup_contexts, next_bytes[span][lookup_indices])
                )
        rows[:] = transform(_StreamChunk(odds.T, gates[span], _previous_byte(history)))
    return longest_contexts, next_bytes


def _build_predictions(
    gram_odds: GramOddsReader | np.ndarray, contexts: Contexts
) -> _Predictions:
    log_odds = np.empty((len(gram_odds), contexts.count), np.int64)
    longest_contexts, next_bytes = _fill_gram_table(
        gram_odds, contexts, log_odds, lambda chunk: chunk.log_odds
    )
    return _Predictions(
        GramIndex(
            longest_contexts,
            next_bytes,
            np.arange(len(longest_contexts), dtype=np.int32),
        ),
        log_odds,
    )


def _build_cost_index(
    gram_odds: GramOddsReader,
    contexts: Contexts,
    weights: np.ndarray,
    bit_costs: np.ndarray,
) -> GramIndex:
    """Index each longest gram's coding cost in bits, as float32. Scoring needs only costs, so odds are discarded."""

    def compute_costs(chunk: _StreamChunk) -> np.ndarray:
        return chunk.costs(weights, bit_costs).view(np.int32)[:, None]

    costs = np.empty((len(gram_odds), 1), np.int64)
    longest_contexts, next_bytes = _fill_gram_table(
        gram_odds, contexts, costs, compute_costs
    )
    costs = costs[: len(longest_contexts), 0].astype(np.int32)
    return GramIndex(longest_contexts, next_bytes, costs)


def _iter_stream_chunks(
    stream: np.ndarray,
    offsets: np.ndarray,
    contexts: Contexts,
    predictions: _Predictions,
) -> Iterator[_StreamChunk]:
    """Yield the stream in chunks that fit in the CPU cache."""
    # Rolling is safe: every text ends with the end byte, which also acts as the previous byte at each text's start.
    gates = _compute_gates(stream)
    previous_bytes = np.roll(stream, 1)
    gram_ids = _look_up(stream, offsets, contexts.longest(gates), predictions.index)
    for span in slices(len(stream), _STRETCH_BYTES):
        yield _StreamChunk(
            predictions.log_odds.take(gram_ids[span], axis=0),
            gates[span],
            previous_bytes[span],
        )


def _learn_online(
    batches: Iterable[pa.RecordBatch], contexts: Contexts, predictions: _Predictions
) -> np.ndarray:
    """Run one AdaGrad pass. Return a flat array of the step count, fixed-point weights times steps, and APM counts."""
    weights = np.full((contexts.count, _NUM_GATES, 8), 1 / contexts.count)
    squared_grad_sum = np.ones_like(weights)
    apm_counts = np.zeros(math.prod(_MAP_SHAPE), np.int64)
    steps = 0
    chunks = (
        chunk
        for stream in _iter_byte_streams(batches)
        for chunk in _iter_stream_chunks(*stream, contexts, predictions)
    )
    for steps, chunk in enumerate(chunks, 1):
        inputs = chunk.inputs()
        levels = chunk.levels(inputs, weights)
        np.add.at(apm_counts, chunk.map_cells(levels).ravel(), 1)
        inputs *= _LEVEL_ERROR.take(levels, mode="wrap")
        gradient = (
            (chunk.gates == _GATE_INDICES).astype(np.float32) @ inputs * LOG_ODDS_STEP
        )
        squared_grad_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return np.concatenate(
        [
            [steps],
            np.rint(weights.ravel() / _WEIGHT_UNIT).astype(np.int64) * steps,
            apm_counts,
        ]
    )


def _refined_costs(apm_counts: np.ndarray, prior_weight: int = 64) -> np.ndarray:
    """Return the cost in bits of each APM cell. The mirrored level holds the count for the opposite bit."""
    probabilities = (apm_counts + prior_weight * _LEVEL_PROBABILITY) / (
        apm_counts + apm_counts[..., ::-1] + prior_weight
    )
    return -np.log2(probabilities).astype(np.float32).ravel()

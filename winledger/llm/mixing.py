"""Mix sources to target weights by sampling blocks of words, using only DataFrame operations.

1. Each source's documents are concatenated and split into blocks with a fixed number of words.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's slots are numbered across shards. A per-epoch pseudorandom permutation maps slot
   numbers to block numbers, so blocks are sampled without replacement within an epoch.
4. Slots and blocks are joined on source and block number.

All randomness comes from seeded hashes, so reruns and task retries are deterministic. No step
collects a whole source into one task, and there is no limit on the number of sources.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.llm.columns import (
    SLICE_ROWS,
    document_id,
    let,
    join_document_results,
    text_variant,
    text_or_empty,
    word_count,
    extract_word_ranges,
)
from winledger.operators.joins import lookup_join
from winledger.operators.ordering import apply_sliced_window
from winledger.storage.scratch import ScratchTable, materialize

_DOCUMENT_KEY = ["source", "doc_id", "variant"]
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    - `sources`: each `source` with its `source_size`, `weight` and `target`. Sizes are in words.
    - `documents`: each distinct document with its `size` and its number of `copies` in the input.
    - `pieces`: document spans of `length` words from word `start`, with their assigned `shard` and `slot`.
      A slot holds one block; `offset` is the piece's position in it and `epoch` is zero-based.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source` per input row."""
        sampled_counts = self.pieces.groupBy(*_DOCUMENT_KEY, "copy").agg(
            F.sum("length").alias("taken")
        )
        doc_usage = lookup_join(
            _explode_copies(self.documents),
            sampled_counts,
            [*_DOCUMENT_KEY, "copy"],
            nulls_match=True,
        )
        return lookup_join(
            doc_usage, self.sources, ["source"], nulls_match=True
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Extract the sampled text from the mixture's input `docs`, as a `document` struct and `taken_text`.

        Returns one row per contiguous document span per epoch. Fully sampled documents keep their original text.
        """
        epoch_key = [*_DOCUMENT_KEY, "copy", "epoch"]
        running_window = (
            Window.partitionBy(*epoch_key)
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        skipped_words = (
            F.col("start") + F.col("length") - F.sum("length").over(running_window)
        )
        spans = (
            self.pieces.withColumn("skipped", skipped_words)
            .groupBy(*epoch_key, "size", "skipped")
            .agg(
                F.min("start").cast("int").alias("start"),
                F.sum("length").cast("int").alias("length"),
            )
        )
        joined = join_document_results(
            docs, spans, "inner", once_per=F.col("source").cast("string")
        )
        text = F.col("document.text")
        is_full_document = F.col("length") == F.col("size")
        sampled_text = F.when(is_full_document, text).otherwise(
            extract_word_ranges(text, F.array(F.struct("start", "length")))
        )
        same_source = (
            F.col("document.source").cast("string").eqNullSafe(F.col("source"))
        )
        return joined.filter(same_source).select(
            "document", sampled_text.alias("taken_text")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mixture:
    """Sample `budget` times the word count of `docs`, allocated across `source` values by weight.

    `weights` is either a mapping from source to weight (default 0) or a sequence that is cycled over the
    sources in name order. Each target is capped at `max_epochs` times the source size, and the excess is
    redistributed by weight. Each source contributes exactly its target, rounded to a whole word.

    A null source is treated as its own source and sorts last. Texts with no words are never sampled.
    Duplicate rows and rows with a null id are ordinary documents. Empty input gives an empty mixture.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or budget < 0:
        raise ValueError(
            "epochs and sizes must be positive, and the budget must not be negative"
        )
    doc_sizes = docs.select(
        F.col("source").cast("string"),
        document_id(),
        text_variant(),
        word_count(text_or_empty()).alias("size"),
    )
    documents = materialize(
        doc_sizes.groupBy(*_DOCUMENT_KEY, "size").agg(F.count("*").alias("copies"))
    )
    source_sizes = documents.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")
    )
    sources = materialize(
        _with_targets(_with_weights(source_sizes, weights), budget, max_epochs)
    )

    slots = _build_slots(sources, block_words, shard_blocks, seed)
    pieces = lookup_join(
        slots,
        _split_into_blocks(documents, block_words),
        ["source", "block"],
        "inner",
        nulls_match=True,
    )
    trimmed = pieces.withColumn(
        "length", F.least("length", F.col("words_left") - F.col("offset"))
    )
    columns = [
        "shard",
        "slot",
        "epoch",
        "block",
        "offset",
        *_DOCUMENT_KEY,
        "copy",
        "size",
        "start",
        "length",
    ]
    return Mixture(sources, documents, trimmed.filter("length > 0").select(*columns))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of `0 .. size - 1` determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size:
    each round pairs up the indices, and one hash per pair decides whether to swap them.
    """

    def apply_round(position: Column, round_number: Column) -> Column:
        def swap_or_not(partner: Column) -> Column:
            return F.when(
                F.xxhash64(key, round_number, F.greatest(position, partner)) < 0,
                partner,
            ).otherwise(position)

        return let(
            F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size),
            swap_or_not,
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("weights must be given, finite and not negative")
    weight_array = F.array(*[F.lit(float(value)) for value in values])
    if isinstance(weights, Mapping):
        source_names = F.array(
            *[F.struct(F.lit(name).cast("string").alias("source")) for name in weights]
        )
        source_index = (F.array_position(source_names, F.struct("source")) - 1).cast(
            "int"
        )
        return source_sizes.withColumn(
            "weight", F.coalesce(F.get(weight_array, source_index), F.lit(0.0))
        )
    with_null_flag = source_sizes.withColumn("unnamed", F.isnull("source"))
    ranked = apply_sliced_window(
        with_null_flag, [], ["unnamed", "source"], running={"rank": F.lit(1)}
    )
    return ranked.select(
        *source_sizes.columns,
        weight_array[(F.col("rank") - 1) % len(values)].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, using non-iterative water-filling.

    Sources saturate in order of cap / weight. For each source, assuming all earlier ones are saturated
    gives a candidate number of words per unit weight for the rest. The largest candidate is the true value.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * max_epochs
    ordered = apply_sliced_window(
        sources.withColumn(
            "fills_at", F.coalesce(F.try_divide(cap, weight), F.lit(math.inf))
        ),
        [],
        ["fills_at", "source"],
        running={"caps_so_far": cap, "weight_so_far": weight},
        totals={"all_words": size, "all_weight": weight},
    )
    remaining_words = F.col("all_words") * budget - (F.col("caps_so_far") - cap)
    remaining_weight = F.col("all_weight") - F.col("weight_so_far") + weight
    words_per_weight = (
        ordered.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return ordered.select(
        *sources.columns,
        F.least(cap.cast("double"), weight * words_per_weight).alias("target"),
    )


def _explode_copies(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per document copy and `block`."""
    n_words = F.col("size") * F.col("copies")
    sort_keys = ["doc_id", "variant", "size"]
    with_offsets = apply_sliced_window(
        documents.filter("size > 0"),
        ["source"],
        sort_keys,
        SLICE_ROWS,
        running={"upto": n_words},
    )
    blocks = F.expr(
        f"sequence(first DIV {block_words}, (first + size - 1) DIV {block_words})"
    )
    return (
        _explode_copies(with_offsets)
        .withColumn("first", F.expr("upto - size * (copies - copy)"))
        .withColumn("block", F.explode(blocks))
        .withColumn("start", F.expr(f"greatest(block * {block_words} - first, 0)"))
        .withColumn("offset", F.expr(f"first + start - block * {block_words}"))
        .withColumn("length", F.expr(f"least(size - start, {block_words} - offset)"))
        .select(*_DOCUMENT_KEY, "copy", "size", "block", "offset", "start", "length")
    )


def _build_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return each slot with its `shard`, `block` and `words_left`, the source's remaining target before the slot.

    A source's last block may be partial. It comes last in every epoch, so the number of words before a
    slot can be derived from the slot number and the final slot can be trimmed to the target.
    """
    quotas = (
        sources.selectExpr("source", "source_size", "bigint(round(target)) AS words")
        .filter("words > 0")
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) DIV {block_words}")
        )
        .withColumn(
            "in_last_pass",
            F.expr(f"(words % source_size + {block_words - 1}) DIV {block_words}"),
        )
        .withColumn("quota", F.expr("words DIV source_size * blocks + in_last_pass"))
    )
    index = F.col("slot") % F.col("blocks")
    full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted_index = let(
        F.xxhash64(F.lit(seed), "source", "epoch"),
        lambda key: permute_index(index, full_blocks, key),
    )
    assigned_slots = lookup_join(
        assign_slots_to_shards(quotas, shard_blocks, seed),
        quotas,
        ["source"],
        nulls_match=True,
    )
    return assigned_slots.withColumn("epoch", F.expr("slot DIV blocks")).select(
        "shard",
        "source",
        "slot",
        "epoch",
        F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        (
            F.col("words") - F.col("epoch") * F.col("source_size") - index * block_words
        ).alias("words_left"),
    )


def assign_slots_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each `slot` in `0 .. quota - 1`, given rows of `source` and a positive `quota`.

    Each shard draws `shard_blocks` independent samples with probabilities proportional to the quotas.
    Samples beyond a source's quota are discarded, and unassigned slots go to trailing overflow shards.
    """
    quota_ranges = apply_sliced_window(
        quotas.select("source", "quota"),
        [],
        ["source"],
        running={"upto": F.col("quota")},
    )
    total_slots = quota_ranges.agg(F.sum("quota")).first()[0] or 0
    n_shards = total_slots // shard_blocks

    # Each sample (`ticket`) falls in one quota range. Bucketing by `page` turns the range join into an equi-join.
    buckets = F.expr(
        f"explode(sequence((upto - quota) DIV {shard_blocks}, (upto - 1) DIV {shard_blocks}))"
    )
    samples = (
        quotas.sparkSession.range(n_shards * shard_blocks)
        .selectExpr(
            f"id DIV {shard_blocks} AS shard",
            f"pmod(xxhash64({seed}, id), {max(total_slots, 1)}) AS ticket",
        )
        .withColumn("page", F.expr(f"ticket DIV {shard_blocks}"))
        .join(materialize(quota_ranges.withColumn("page", buckets)), "page")
        .filter("ticket >= upto - quota AND ticket < upto")
    )
    sample_counts = materialize(
        samples.groupBy("source", "quota", "shard").agg(F.count("*").alias("drawn"))
    )
    sampled_slots = (
        apply_sliced_window(
            sample_counts,
            ["source"],
            ["shard"],
            SLICE_ROWS,
            running={"upto": F.col("drawn")},
        )
        .filter("upto - drawn < quota")
        .selectExpr(
            "shard",
            "source",
            "explode(sequence(upto - drawn, least(upto, quota) - 1)) AS slot",
        )
    )

    source_totals = sample_counts.groupBy("source").agg(F.sum("drawn").alias("drawn"))
    under_quota = (
        lookup_join(quota_ranges, source_totals, ["source"], nulls_match=True)
        .fillna(0, "drawn")
        .filter("drawn < quota")
    )
    shortfall = ScratchTable(
        under_quota, slots=F.expr("coalesce(sum(quota - drawn), 1)")
    )
    overflow_slots = shortfall.rows.selectExpr(
        "source", "upto", "explode(sequence(drawn, quota - 1)) AS slot"
    )
    overflow_shard = n_shards + (F.col("upto") + F.col("slot")) % math.ceil(
        shortfall.measures["slots"] / shard_blocks
    )
    return sampled_slots.unionByName(
        overflow_slots.select(overflow_shard.alias("shard"), "source", "slot")
    )

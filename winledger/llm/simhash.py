"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into `b` blocks. Two fingerprints within Hamming distance `d` match on at least
`b - d` blocks, so they share a bucket in the table keyed by those blocks (Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007). Only fingerprints in the same bucket are compared.

Exact duplicates share a fingerprint and are searched once. Skewed buckets are split into tiles of bounded
size, and each task emits one edge per fingerprint that it connects instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.llm.batches import Words, rebatch_by_bytes, ranges, drop_last_byte
from winledger.llm.columns import (
    document_id,
    join_document_results,
    text_bytes,
    text_variant,
)
from winledger.operators.frames import explode_variants
from winledger.operators.graphs import connected_components
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable, materialize

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
# The block count is increased until buckets average at most this many unrelated fingerprints.
_TARGET_COLLISIONS_PER_BUCKET = 64
_MEMBERS_AT_ONCE = 1 << 15
_PENDING_LINKS = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `variant`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest
    id in the connected component. `is_first` marks one text variant of that id. Texts without words have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. Null ids sort last,
    so `component_id` is null only if every id in the component is null.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words, seed))
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "variant")
    distinct = ScratchTable(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        count=F.count("*"),
    )
    edges = find_near_duplicate_edges(
        distinct.rows,
        max_distance,
        choose_block_count(distinct.measures["count"], max_distance),
        tile_rows,
    )
    # A retried task may emit different edges, so materialize them before a shuffle can mix output from two attempts.
    with ScratchTable(edges) as edge_table:
        components = connected_components(edge_table.rows).withColumnRenamed(
            "node", "fingerprint"
        )

    def with_component(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, ["fingerprint"]).withColumn(
            "component", F.coalesce("component", "fingerprint")
        )

    representatives = (
        with_component(distinct.rows)
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    return lookup_join(
        with_component(fingerprints), representatives, ["component"]
    ).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep one row per `find_near_duplicates` group, choosing the smallest id and preserving all columns."""
    representatives = (
        find_near_duplicates(docs, **settings)
        .filter("is_first")
        .select("doc_id", "variant")
    )
    return join_document_results(
        docs, representatives, "left_semi", once_per=document_id()
    ).select("document.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Return `doc_id`, `variant` and the 64-bit SimHash `fingerprint` (as a long) for each row.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, including duplicates.
    ASCII letters are lowercased first, and a text shorter than `shingle_words` forms a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            fingerprints = _compute_simhashes(
                Words.of(batch["text"], lower=True), shingle_words, seed
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    texts = docs.select(document_id(), text_variant(), text_bytes())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, variant long, fingerprint long"
    )


def _compute_simhashes(words: Words, shingle_words: int, seed: int) -> np.ndarray:
    num_texts = len(words.counts)
    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingles = drop_last_byte(
        words.phrases(
            ranges(words.offsets[:-1], shingle_counts),
            np.repeat(lengths, shingle_counts),
        )
    )
    digests = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(seed)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = np.repeat(256 * np.arange(num_texts), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + lane, minlength=256 * num_texts).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for lane in hash_bytes.T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def choose_block_count(fingerprint_count: int, max_distance: int) -> int:
    """Choose a block count that limits random bucket collisions. Affects only the search cost, not the result."""
    candidates = range(max_distance + 1, max_distance + 5)
    within_target = (
        b
        for b in candidates
        if fingerprint_count
        <= _TARGET_COLLISIONS_PER_BUCKET * 2 ** (64 * (b - max_distance) / b)
    )
    return next(within_target, candidates[-1])


def build_table_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of `num_blocks - max_distance` blocks."""
    if not 0 <= max_distance < num_blocks <= 64:
        raise ValueError(
            "there must be more blocks than differing bits, and at most 64"
        )
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = map(sum, combinations(block_masks, num_blocks - max_distance))
    return [mask - (mask >> 63 << 64) for mask in masks]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, num_blocks: int, tile_rows: int = 4096
) -> DataFrame:
    """Return edges (`node`, `neighbour`) between distinct `fingerprint` values.

    The edges yield the same connected components as the full set of pairs within `max_distance`.
    A bucket larger than `tile_rows` is hash-partitioned into slices, and each pair of slices forms a tile.
    """
    tables = [
        {
            "table": F.lit(table_id),
            "key": F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")),
        }
        for table_id, mask in enumerate(build_table_masks(num_blocks, max_distance))
    ]
    keyed = fingerprints.select("fingerprint", explode_variants(tables))
    slice_counts = keyed.groupBy("table", "key").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    salted = lookup_join(
        keyed, materialize(slice_counts.filter("slices > 1")), ["table", "key"]
    ).withColumns(
        {
            "own": F.pmod(F.xxhash64("fingerprint"), num_slices),
            "other": F.explode(F.sequence(F.lit(0), num_slices - 1)),
        }
    )
    tiles = salted.groupBy(
        "table", "key", F.least("own", "other"), F.greatest("own", "other")
    ).agg(F.collect_list("fingerprint").alias("members"))
    verify = partial(_verify_tiles, max_distance=max_distance)
    return (
        tiles.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(verify, "node long, neighbour long")
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        largest_first = np.argsort(-tile_sizes)
        chunk_ids = np.cumsum(tile_sizes[largest_first]) // _MEMBERS_AT_ONCE
        for tile_indices in np.split(
            largest_first, np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            fingerprints = batch["members"].take(tile_indices).flatten().to_numpy()
            distinct, nodes = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(distinct))
            for left, right in _find_close_pairs(
                fingerprints.view(np.uint64), tile_sizes[tile_indices], max_distance
            ):
                roots = _union_components(roots, nodes[left], nodes[right])
            is_non_root = roots != np.arange(len(distinct))
            yield pa.record_batch(
                {
                    "node": distinct[is_non_root],
                    "neighbour": distinct[roots[is_non_root]],
                }
            )


def _find_close_pairs(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of same-tile index pairs within `max_distance`. Tiles must be sorted by descending size."""
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    pair_buffer, num_buffered = [], 0
    for lag in range(1, tile_sizes.max(initial=0)):
        candidates = fingerprints[: tile_sizes[tile_sizes > lag].sum()]
        match_indices = np.flatnonzero(
            np.bitwise_count(candidates[:-lag] ^ candidates[lag:]) <= max_distance
        )
        match_indices = match_indices[match_indices + lag < tile_ends[match_indices]]
        pair_buffer.append(np.stack([match_indices, match_indices + lag]))
        num_buffered += len(match_indices)
        if num_buffered > _PENDING_LINKS:
            yield np.hstack(pair_buffer)
            pair_buffer, num_buffered = [], 0
    if pair_buffer:
        yield np.hstack(pair_buffer)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

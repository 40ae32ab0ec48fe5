"""Fuzzy name matching by edit distance, with exact results and no all-pairs comparison.

Both operators rely on the same property: two names within a small edit distance are equal once a few
substrings (gaps) are removed from each. Names are only compared if they match outside those gaps.
"""

from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.operators.frames import repartition_across_cores, union_all
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable, materialize

# Wildcard patterns are hashed in chunks of this many characters.
_CHUNK_LENGTH = 256

# More blocks make the retained text longer and more selective, at the cost of more rows per name.
_NUM_BLOCKS = 5

# A bucket is compared pairwise only if one side has at most this many entries, which keeps the number of
# comparisons linear in the bucket size. Oversized buckets are split further, never dropped.
_SMALL_SIDE_THRESHOLD = 16


class _GapPair(NamedTuple):
    """Two gaps, each defined by a half-open block range and how much longer it is in the probe name."""

    from_1: int
    to_1: int
    growth_1: int
    from_2: int = _NUM_BLOCKS
    to_2: int = _NUM_BLOCKS
    growth_2: int = 0


def find_one_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges (`node`, `neighbour`) with the same connected components as all `name` pairs one edit apart.

    Names must be distinct and non-empty. Each expands to patterns with one wildcard, on a character or between
    two. Names that share a pattern are all one edit apart, so linking each to the minimum name is sufficient.
    """
    patterns = _hash_wildcard_patterns(repartition_across_cores(names))
    join_keys = ["pattern", "checksum"]
    with ScratchTable(
        patterns.groupBy("pattern").count().filter("count > 1").drop("count")
    ) as shared_patterns:
        matched_df = materialize(
            lookup_join(patterns, shared_patterns.rows, ["pattern"], "left_semi")
        )
    min_names = matched_df.groupBy(*join_keys).agg(F.min("name").alias("neighbour"))
    return (
        lookup_join(matched_df, min_names, join_keys)
        .filter("name != neighbour")
        .selectExpr("name AS node", "neighbour")
    )


def _hash_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each pattern. `added` is 1 if the wildcard is an insertion, 0 if a substitution.

    The text outside a chunk is hashed once for all wildcards in that chunk, which keeps very long names cheap.
    """
    chunk_start = f"stretch * {_CHUNK_LENGTH}"
    outside_chunk = f"left(name, {chunk_start}), substr(name, {chunk_start} + {_CHUNK_LENGTH} - added + 1)"
    inside_chunk = "left(text, slot), substr(text, slot + 2 - added)"
    return (
        names.selectExpr("name", "explode(array(0, 1)) AS added")
        .selectExpr(
            "*",
            f"explode(sequence(0, (length(name) + added - 1) DIV {_CHUNK_LENGTH})) AS stretch",
        )
        .selectExpr(
            "name",
            "added",
            f"substr(name, {chunk_start} + 1, {_CHUNK_LENGTH} - added) AS text",
            f"xxhash64(1, {outside_chunk}) AS one_hash",
            f"xxhash64(2, {outside_chunk}) AS other_hash",
        )
        .selectExpr("*", "explode(sequence(0, length(text) + added - 1)) AS slot")
        .selectExpr(
            "name",
            f"xxhash64(one_hash, {inside_chunk}) AS pattern",
            f"xxhash64(other_hash, {inside_chunk}) AS checksum",
        )
    )


def find_nearest_within_two_edits(
    probe_df: DataFrame,
    reference_df: DataFrame,
    small_side_threshold: int = _SMALL_SIDE_THRESHOLD,
) -> DataFrame:
    """Return the `nearest` reference name in the same scope, and its edit `distance`, for each probe name.

    Both inputs must hold distinct (`scope`, `name`) pairs. Ties resolve to the minimum name. Probes with no
    match within two edits are omitted.
    """
    pairs = generate_candidate_pairs(probe_df, reference_df, small_side_threshold)
    matches = pairs.withColumn("distance", F.levenshtein("name", "nearest", 2)).filter(
        "distance >= 0"
    )
    best_matches = matches.groupBy("scope", "name").agg(
        F.min(F.struct("distance", "nearest")).alias("best")
    )
    return best_matches.select("scope", "name", "best.nearest", "best.distance")


def generate_candidate_pairs(
    probe_df: DataFrame,
    reference_df: DataFrame,
    small_side_threshold: int = _SMALL_SIDE_THRESHOLD,
) -> DataFrame:
    """Return (`scope`, `name`, `nearest`) candidates that include every probe's best match and scale linearly.

    Each reference name is divided into blocks. Two edits affect at most two blocks, so the name shares a
    bucket with the probe once those are removed. In an oversized bucket, such as when many names share a
    long prefix, the edits lie in the removed text (`rest`), so the same step is repeated on that text.
    """
    tagged_dfs = [
        probe_df.withColumn("is_listed", F.lit(False)),
        reference_df.withColumn("is_listed", F.lit(True)),
    ]
    entries = union_all(tagged_dfs).selectExpr(
        "scope",
        "name",
        "is_listed",
        "xxhash64(scope) AS bucket",
        "name AS rest",
        "bigint(NULL) AS listed_size",
    )
    resolved_dfs, has_oversized = [], True
    while has_oversized:
        split_df = _split_buckets_by_blocks(repartition_across_cores(entries))
        buckets = ScratchTable(
            _find_shared_buckets(split_df, small_side_threshold),
            is_crowded=F.bool_or("is_crowded"),
        )
        # Spark estimates exploded output at the size of its input, so `split_df` must not be eligible for broadcast.
        matched_df = materialize(
            lookup_join(split_df, buckets.rows, ["bucket"], "left_semi")
        )
        oversized_df = buckets.rows.filter("is_crowded")
        has_oversized = buckets.measures["is_crowded"]
        resolved_dfs.append(
            lookup_join(matched_df, oversized_df, ["bucket"], "left_anti")
            if has_oversized
            else matched_df
        )
        entries = lookup_join(
            matched_df, oversized_df, ["bucket"], "left_semi"
        ).distinct()

    entries = union_all(resolved_dfs)
    join_keys = ["scope", "bucket"]
    reference_df = entries.filter("is_listed")
    probe_df = repartition_across_cores(entries.filter("NOT is_listed"))
    is_short = F.col("listed_size") <= 2
    min_names = (
        _split_buckets_by_wildcards(reference_df.filter(is_short))
        .groupBy(*join_keys)
        .agg(F.min("name").alias("name"))
    )
    candidates = union_all([min_names, reference_df.filter(~is_short)]).select(
        *join_keys, F.col("name").alias("nearest")
    )
    return (
        _split_buckets_by_wildcards(probe_df)
        .join(candidates.hint("merge"), join_keys)
        .select("scope", "name", "nearest")
    )


def _split_buckets_by_wildcards(entries: DataFrame) -> DataFrame:
    """Split buckets by wildcard pattern where the reference names have at most two characters left in `rest`.

    A reference name keeps or masks each character, and a probe tries each of its own in both positions. The edits
    that match a probe to one reference name with a pattern match all of them, so the minimum name can represent them.
    """

    def explode_characters(position: int) -> str:
        characters = f"if(is_listed, array(substr(rest, {position}, 1)), regexp_extract_all(rest, '(?s)(.)'))"
        return f"explode(if(listed_size <= 2, array_union(array(''), {characters}), array('')))"

    patterns = entries.selectExpr("*", f"{explode_characters(1)} AS one").selectExpr(
        "*", f"{explode_characters(2)} AS other"
    )
    bucket_sql = (
        "if(listed_size <= 2, xxhash64(bucket, one, 0, other), bucket) AS bucket"
    )
    return patterns.selectExpr("scope", "name", bucket_sql)


def _find_shared_buckets(entries: DataFrame, small_side_threshold: int) -> DataFrame:
    """Return the buckets that contain both a probe and a reference name, flagging oversized ones as `is_crowded`.

    Refinement stops once `rest` is down to two characters; `_split_buckets_by_wildcards` handles those buckets.
    """
    bucket_sizes = entries.groupBy("bucket").agg(
        F.expr("least(count_if(is_listed), count_if(NOT is_listed)) AS smaller_side"),
        F.max("listed_size").alias("listed_size"),
    )
    return bucket_sizes.filter("smaller_side > 0").selectExpr(
        "bucket",
        f"smaller_side > {small_side_threshold} AND listed_size > 2 AS is_crowded",
    )


def _split_buckets_by_blocks(entries: DataFrame) -> DataFrame:
    """Emit one row per way of removing two blocks from `rest`, hashing the retained text into the bucket key.

    Block boundaries are based on the reference name's `rest`, which has `listed_size` characters. That length
    is not known for a probe, so every possible length difference is tried for each of its gaps.
    """

    def build_substr(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    probe_gaps = _cuts()
    reference_gaps = [
        pair for pair in probe_gaps if pair.growth_1 == pair.growth_2 == 0
    ]
    gaps_sql = f"if(is_listed, {_gap_pairs_to_sql(reference_gaps)}, {_gap_pairs_to_sql(probe_gaps)})"
    retained_text = f"left(rest, start_1), {build_substr('end_1', 'start_2')}, substr(rest, end_2 + 1)"
    return (
        entries.selectExpr(
            "*", f"inline({gaps_sql}) AS ({', '.join(_GapPair._fields)})"
        )
        .selectExpr("*", "length(rest) - growth_1 - growth_2 AS size")
        .selectExpr(
            "*",
            f"from_1 * size DIV {_NUM_BLOCKS} AS start_1",
            f"to_1 * size DIV {_NUM_BLOCKS} + growth_1 AS end_1",
            f"from_2 * size DIV {_NUM_BLOCKS} + growth_1 AS start_2",
            f"to_2 * size DIV {_NUM_BLOCKS} + growth_1 + growth_2 AS end_2",
        )
        .filter(
            "size >= 0 AND size = nvl(listed_size, size) AND end_1 >= start_1 AND end_2 >= start_2"
        )
        .selectExpr(
            "scope",
            "name",
            "is_listed",
            f"xxhash64(bucket, size, from_1, from_2, {retained_text}) AS bucket",
            f"concat({build_substr('start_1', 'end_1')}, {build_substr('start_2', 'end_2')}) AS rest",
            "end_1 - start_1 - growth_1 + end_2 - start_2 - growth_2 AS listed_size",
        )
    )


def _cuts() -> list[_GapPair]:
    """Enumerate the gap pairs. Adjacent blocks form a single gap, which also covers two edits within one block."""
    gap_pairs = []
    for first, second in combinations(range(_NUM_BLOCKS), 2):
        if second == first + 1:
            gap_pairs += [_GapPair(first, second + 1, delta) for delta in range(-2, 3)]
        else:
            length_deltas = product((-1, 0, 1), repeat=2)
            gap_pairs += [
                _GapPair(first, first + 1, delta_1, second, second + 1, delta_2)
                for delta_1, delta_2 in length_deltas
            ]
    return gap_pairs


def _gap_pairs_to_sql(gap_pairs: list[_GapPair]) -> str:
    return "array(" + ", ".join(f"struct{tuple(pair)}" for pair in gap_pairs) + ")"

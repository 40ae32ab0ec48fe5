"""Test SimHash fingerprints and near-duplicate components against a brute-force, all-pairs reference."""

import random

import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_texts,
    ordered,
    generate_text,
    split_words,
)
from winledger.llm import simhash
from winledger.operators.frames import create_literal_df


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, 300) for _ in range(12)]
    for _ in range(60):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    return [*enumerate(texts + texts[:5]), *edge_case_texts()]


def expected_groups(rows):
    doc_fps = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    unique_fps = {fp for _, fp in doc_fps}
    components = groups(unique_fps, find_pairs_within_distance(unique_fps))
    min_ids = {
        fp: min(
            (i for i, h in doc_fps if h in components[fp] and i is not None),
            default=None,
        )
        for fp in unique_fps
    }
    return [(doc_id, fp, min_ids[fp]) for doc_id, fp in doc_fps], len(
        set(components.values())
    )


def test_components_match_brute_force(spark, rows):
    result_df = simhash.find_near_duplicates(documents(spark, rows, clashing=True))
    expected, n_components = expected_groups(rows)
    assert ordered(
        result_df.select("doc_id", "fingerprint", "component_id").collect()
    ) == ordered(expected)
    assert n_components < len({fp for _, fp, _ in expected})


def test_deduplication_keeps_one_row_per_component(spark, rows):
    docs_df = documents(spark, rows, clashing=True)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    expected, n_components = expected_groups(rows)
    ids = [row.doc_id for row in deduped_df.collect()]
    assert (
        deduped_df.columns == docs_df.columns
        and len(ids) == n_components
        and set(ids) == {min_id for *_, min_id in expected}
    )


@pytest.mark.parametrize("blocks, tile_rows", [(5, 512), (5, 16), (7, 40)])
def test_skewed_bucket_preserves_connectivity_with_few_edges(spark, blocks, tile_rows):
    rng = random.Random(2)
    base_fp = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
        for _ in range(500)
    }
    fingerprints_df = create_literal_df(
        spark, [[fp] for fp in fingerprints], "fingerprint long"
    )
    edges = set(
        map(
            tuple,
            simhash.find_near_duplicate_edges(
                fingerprints_df, 4, blocks, tile_rows
            ).collect(),
        )
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert len(edges) < len(find_pairs_within_distance(fingerprints)) / 10


def test_block_count_grows_with_fingerprint_count():
    assert [
        simhash.choose_block_count(count, 4)
        for count in (0, 10**5, 10**8, 10**10, 10**14)
    ] == [5, 5, 6, 7, 8]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()

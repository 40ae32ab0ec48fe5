"""Test duplicate span removal against a brute-force reference that indexes every word window."""

import math
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_texts,
    ordered,
    generate_text,
    split_words,
)
from winledger.llm import substrings
from winledger.llm.columns import text_bytes, text_variant


def brute_force_dedup(rows, window_size):
    tokenized = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, _, words in tokenized:
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            min_ranks[window] = min(rank, min_ranks.get(window, rank))
    for rank, doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if min_ranks[tuple(words[i : i + window_size])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    passages = [generate_text(rng, size) for size in (12, 13, 14, 60, 400)]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randrange(40)),
                *rng.sample(passages, 2),
                generate_text(rng, 9),
            ]
        )
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(20)]
    return [*zip(rng.sample(range(500), 70), texts + texts[:10]), *edge_case_texts()]


@pytest.mark.parametrize(
    "size, minimiser, bucket_bytes, partitions",
    [(13, None, 8 << 20, 1), (13, 3, 4_000, 7), (4, 4, 50_000, 3), (1, 1, 9_000, 2)],
)
def test_span_removal_matches_brute_force(
    spark, rows, size, minimiser, bucket_bytes, partitions
):
    docs_df = documents(spark, rows, partitions, clashing=True)
    results = substrings.remove_duplicate_spans(
        docs_df, size, minimiser, bucket_bytes
    ).collect()
    actual = [
        (row.document.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in results
    ]
    assert ordered(actual) == ordered(brute_force_dedup(rows, size))
    assert all(
        row.kept_text == row.document.text for row in results if not row.n_removed
    )


def test_preserves_line_breaks_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "Title\n\nfirst a\tb  c last\nline")])
    cleaned = (
        substrings.remove_duplicate_spans(docs_df, 3, 2)
        .filter("document.doc_id = 2")
        .first()
    )
    assert cleaned.kept_text == "Title\n\nfirst last\nline"


def test_frequent_minimiser_does_not_skew_buckets(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    hot_word = words[substrings.Words.of(pa.array([" ".join(words)])).hashes().argmin()]
    rows = [
        (i, " ".join(rng.choice([hot_word, *rng.sample(words, 2)]) for _ in range(300)))
        for i in range(400)
    ]
    texts_df = documents(spark, rows).select("doc_id", text_variant(), text_bytes())
    payloads = substrings._build_partitioner(texts_df, 13, 1, 20_000).parcels(
        texts_df.toArrow().combine_chunks().to_batches()[0]
    )
    payload_sizes = list(map(len, payloads["parcel"].to_pylist()))
    assert max(payload_sizes) < sum(payload_sizes) / 15


@pytest.mark.parametrize("few", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_from_empty_or_short_input(spark, few):
    assert [
        row.n_removed
        for row in substrings.remove_duplicate_spans(documents(spark, few)).collect()
    ] == [0] * len(few)

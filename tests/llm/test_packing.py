"""Test that sequence packing preserves every token in order and minimizes the cost of padding and splits."""

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_texts,
    ordered,
    generate_text,
    tokenizer_path,
)
from winledger.llm import packing
from winledger.llm.tokens import Encoder, read_tokenizer

TEXT_FRAGMENTS = [
    "a",
    "The",
    "é",
    "数",
    "😀",
    "'s",
    "'",
    "1",
    ",",
    ".",
    "!",
    "<|endoftext|>",
    "\x00",
    "\x1c",
    "—",
]
TEXT_FRAGMENTS += [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x0b",
    " ",
    "\u0085",
    " ",
    " ",
    "　",
    "﻿",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer(tokenizer_path()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    return [
        *(
            (doc_id, generate_text(rng, rng.choice([3, 40, 200, 1500])))
            for doc_id in range(80)
        ),
        *edge_case_texts(),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    token_ids, offsets, _ = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])), max_size=40)
)
def test_optimal_cut_cost_matches_naive_dynamic_programming(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = [0, *(cost for _, cost in steps)]
    penalty_by_position = dict(zip(positions, penalties))

    def segment_cost(start, end):
        return (
            10 - (end - start) + penalty_by_position[end]
            if end - start <= 10
            else math.inf
        )

    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = min(
            prefix_cost + segment_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )
    cuts = packing.find_optimal_cuts(positions, penalties, 10)
    assert (cuts[0], cuts[-1], sum(map(segment_cost, cuts, cuts[1:]))) == (
        0,
        positions[-1],
        min_costs[positions[-1]],
    )


@pytest.mark.parametrize("max_tokens, run_bytes", [(1024, 4 << 20), (50, 20_000)])
def test_packed_pieces_reconstruct_all_documents_in_order(
    spark, rows, plain_ids, max_tokens, run_bytes
):
    docs = documents(spark, rows, clashing=True)
    packed_df = packing.pack_documents(
        docs, tokenizer_path(), max_tokens, run_bytes=run_bytes
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    reconstructed = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        n_tokens = 0
        for piece in sequence:
            if piece.start == 0:
                reconstructed.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.offset, piece.start) == (
                n_tokens,
                len(reconstructed[-1][2]),
            ) and piece.length > 0
            reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
            n_tokens += piece.length
        assert n_tokens <= max_tokens
    expected = ordered(
        (doc_id, len(plain_ids(text)) + 1, [*plain_ids(text), 0])
        for doc_id, text in rows
    )
    assert ordered(reconstructed) == expected and [row[0] for row in reconstructed] == [
        row[0] for row in expected
    ]


def test_splits_at_sentence_boundaries_with_low_padding_regardless_of_partitioning(
    spark, rows
):
    packed_dfs = [
        packing.pack_documents(
            documents(spark, rows[:80], n_partitions), tokenizer_path()
        )
        for n_partitions in (1, 5)
    ]
    assert ordered(packed_dfs[0].collect()) == ordered(packed_dfs[1].collect())
    sequences = packing.assemble_sequences(packed_dfs[0]).collect()
    decode = Tokenizer.from_file(tokenizer_path()).decode
    last_token_ids = {
        int(np.frombuffer(row.ids, "<u4")[row.n_tokens - 1]) for row in sequences
    }
    assert {decode([token_id]) for token_id in last_token_ids - {0}} <= {".", "\n"}
    assert all(len(row.ids) == 4 * (row.n_tokens + row.n_padding) for row in sequences)
    assert sum(row.n_padding for row in sequences) < 0.04 * 1024 * len(sequences)


@pytest.mark.parametrize("crowded_id, distinct_texts", [(None, 400), (7, 400), (7, 1)])
def test_skewed_doc_id_is_distributed_across_runs(
    spark, plain_ids, crowded_id, distinct_texts
):
    rng = random.Random(6)
    texts = [generate_text(rng, 60) for _ in range(distinct_texts)]
    rows = [
        *((i, generate_text(rng, 60)) for i in range(20)),
        *((crowded_id, texts[i % distinct_texts]) for i in range(400)),
    ]
    packed_df = packing.pack_documents(
        documents(spark, rows), tokenizer_path(), run_bytes=10_000
    )
    first_pieces = (
        packed_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    expected = ordered((doc_id, len(plain_ids(text)) + 1) for doc_id, text in rows)
    assert (
        ordered((piece.doc_id, piece.doc_tokens) for piece in first_pieces) == expected
    )
    assert [piece.doc_id for piece in first_pieces] == [
        doc_id for doc_id, _ in expected
    ]
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) <= 60
    )


def test_power_of_two_length_is_not_padded(spark):
    for n_docs, expected_padding in ((4, 0), (5, 1019)):
        packed_df = packing.pack_documents(
            documents(spark, [(i, None) for i in range(n_docs)]), tokenizer_path()
        )
        assert (
            packing.assemble_sequences(packed_df).first().n_padding == expected_padding
        )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(documents(spark, []), tokenizer_path()).isEmpty()

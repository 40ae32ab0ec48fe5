"""The baseline equals plain counting, and the mixed model is a distribution that prefers familiar text."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_texts,
    ordered,
    generate_text,
    split_words,
)
from winledger.llm import context_counts, context_mixing
from winledger.llm.columns import text_bytes
from winledger.llm.context_mixing import Contexts, train_mixer
from winledger.llm.lm_scoring import score_documents

CONTEXTS = Contexts()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    return [(i, generate_text(rng, 300) + " Good night") for i in range(150)]


@pytest.fixture(scope="module")
def model(spark, rows):
    return train_mixer(documents(spark, rows), CONTEXTS, shard_bytes=100_000)


def reference_unigram_scores(rows, training):
    def tokens(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for _, text in training for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        seen = [counts[token] for token in tokens(text)]
        yield doc_id, len(seen), sum(map(bool, seen)), counts.total(), sum(
            math.log10((c + 0.5) / total) for c in seen
        )


@pytest.mark.parametrize("training_rows, common_words", [(30, 50), (30, 0), (0, 50)])
def test_the_baseline_equals_brute_force(spark, rows, training_rows, common_words):
    scored = [*edge_case_texts(), *rows[:40]]
    docs = documents(spark, scored, clashing=True)
    training = documents(spark, scored[:training_rows], clashing=True)
    found = ordered(score_documents(docs, training, CONTEXTS, common_words).collect())
    for actual, expected in zip(
        found,
        ordered(reference_unigram_scores(scored, scored[:training_rows])),
        strict=True,
    ):
        assert actual[:4] == expected[:4] and actual[4] == pytest.approx(
            expected[4], rel=1e-10
        )
        assert -math.inf < actual[5] < 0 and (training_rows or actual[6] == 8)


def test_the_probabilities_of_the_next_byte_sum_to_one(model):
    def cost(byte):
        stream = np.frombuffer(b"baker mi" + bytes([byte]) + b"\n", np.uint8)
        offsets = np.array([0, len(stream)])
        asked = np.concatenate(
            list(context_mixing._count_stream_grams([(stream, offsets)], CONTEXTS))
        )
        (asked["value"],) = context_counts.log_odds([asked], counted)
        (stretch,) = context_mixing._iter_stream_chunks(
            stream,
            offsets,
            CONTEXTS,
            context_mixing._build_predictions(asked, CONTEXTS),
        )
        levels = stretch.levels(stretch.inputs(), model.weights)
        return model.bit_costs.value[stretch.map_cells(levels)][-2].sum()

    counted = context_counts.read_grams(model.counts.table.rows.toArrow())
    assert sum(2.0 ** -cost(byte) for byte in range(256)) == pytest.approx(1, abs=1e-4)


def test_unseen_prose_beats_scrambled_prose_and_word_order_counts(spark, model):
    rng = random.Random(14)
    unseen = generate_text(rng, 2_000)
    texts = [
        unseen,
        "".join(rng.sample(unseen, len(unseen))),
        "lo good night",
        "lo night good",
    ]
    scored = sorted(model.score(documents(spark, enumerate(texts))).collect())
    assert (
        scored[0].bits_per_byte < 2.2
        and scored[1].bits_per_byte > 6
        and scored[2].bits < scored[3].bits - 10
    )


def test_a_score_depends_neither_on_partitions_nor_on_other_rows(spark, rows, model):
    again = train_mixer(documents(spark, rows[::-1], 7), CONTEXTS, shard_bytes=100_000)
    assert (
        again.score(documents(spark, rows[5:6])).first()
        in model.score(documents(spark, rows)).collect()
    )


def test_a_great_many_unrelated_contexts_leave_a_score_unchanged(spark, rows):
    rng = random.Random(15)
    # Noise made up for the test, from characters that the prose lacks.
    noise = "".join(rng.choices("0123456789#$%&*+-/<=>@", k=400_000))
    quiet, noisy = (
        train_mixer(documents(spark, [*rows, (150, f"0{middle}0")]))
        for middle in ("", noise)
    )
    recounted = replace(noisy, weights=quiet.weights, bit_costs=quiet.bit_costs)
    probes = documents(spark, rows[:5])
    assert ordered(recounted.score(probes).collect()) == ordered(
        quiet.score(probes).collect()
    )


def bits_in_context(text, orders):
    """Each bit's gate, previous byte and place, its contexts, and its byte up to and including it."""
    stream = (
        b"\n" * 8
        + "".join(f"{word} " for word in split_words(lower_ascii(text))).encode()
        + b"\n"
    )
    in_word = 0
    for at, byte in enumerate(stream[8:], 8):
        gate = min(in_word, 7)
        contexts = list(
            enumerate(stream[at - length : at] for length in (*orders, gate + 1))
        )
        yield from (
            (gate, stream[at - 1], bit, contexts, byte >> 7 - bit) for bit in range(8)
        )
        in_word = 0 if byte == ord(" ") else in_word + 1


@pytest.mark.parametrize(
    "orders, shard_bytes", [((2, 4, 6), 1_500), ((1, 7, 8), 1_000_000)]
)
def test_scores_equal_those_of_plainly_counted_contexts(
    spark, rows, orders, shard_bytes
):
    training = [*edge_case_texts(), *rows[:5]]
    scored = [*edge_case_texts(), *rows[4:7]]
    model = train_mixer(documents(spark, training), Contexts(orders), shard_bytes)
    steps = (step for _, text in training for step in bits_in_context(text, orders))
    seen = Counter(
        (context, bit, prefix)
        for *_, bit, contexts, prefix in steps
        for context in contexts
    )
    costs = model.bit_costs.value.reshape(256, 8, -1)
    weights = (model.weights / 2).astype(np.float32)

    def cost(gate, previous, bit, contexts, prefix):
        ratios = [
            (seen[one, bit, prefix] + 0.25) / (seen[one, bit, prefix ^ 1] + 0.25)
            for one in contexts
        ]
        odds = [max(-127, min(127, round(16 * math.log(ratio)))) for ratio in ratios]
        level = round(sum(weights[:, gate, bit] * np.float32(odds)))
        return float(costs[previous, bit, 96 + max(-96, min(96, level))])

    expected = ordered(
        (i, sum(cost(*step) for step in bits_in_context(text, orders)))
        for i, text in scored
    )
    found = ordered(
        model.score(documents(spark, scored)).select("doc_id", "bits").collect()
    )
    assert found == [(i, pytest.approx(bits, rel=1e-6)) for i, bits in expected]


def test_counting_a_larger_shard_takes_no_more_memory_and_stays_exact(rows):
    def counted(copies):
        texts = [text.encode() for _, text in rows] * copies
        shard = pa.table({"shard": [0] * len(texts), "text": texts})
        tracemalloc.start()
        try:
            parcels = context_mixing._count_shard_grams(shard, CONTEXTS, 4)
            return tracemalloc.get_traced_memory()[1], context_counts.read_grams(
                parcels
            )
        finally:
            tracemalloc.stop()

    copies = math.ceil(4e6 / sum(len(text) for _, text in rows))
    (_, expected), (small, _), (large, found) = map(counted, (1, copies, 4 * copies))
    expected["value"] *= 4 * copies
    assert np.array_equal(found, expected) and large < 1.5 * small


def test_learning_and_scoring_a_shard_take_little_memory_for_each_distinct_gram(
    spark, monkeypatch
):
    def traced(groups, function, schema):
        peak = peaks.setdefault(function.__name__, spark.sparkContext.accumulator(0))

        def run(left, right):
            tracemalloc.start()
            try:
                return function(left, right)
            finally:
                peak.add(tracemalloc.get_traced_memory()[1])
                tracemalloc.stop()

        return apply(groups, run, schema)

    rng = random.Random(16)
    peaks = {}
    apply = PandasCogroupedOps.applyInArrow
    # Words made up for the test, in random order so that the text has over a million distinct grams.
    vocabulary = [
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 5))) for _ in range(5_000)
    ]
    docs = documents(
        spark, [(i, " ".join(rng.choices(vocabulary, k=500))) for i in range(1_200)]
    )
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", traced)
    model = train_mixer(docs, keep_tallies=True)
    texts = docs.select("doc_id", text_bytes(), model.training_shard().alias("shard"))
    scored = model.measure(
        texts, lambda measured, _: measured, "doc_id long, n_bytes long, bits double"
    )
    grams = len(context_counts.read_grams(model.counts.table.rows.toArrow()))
    assert scored.count() == 1_200 and grams > 1_000_000
    assert 0 < peaks["learn"].value / grams < 80
    assert 0 < peaks["of_shard"].value / grams < 55


def test_a_shard_is_learned_in_the_order_of_its_draws():
    rng = random.Random(17)
    draws = [
        2**63 - 1,
        0,
        -1,
        -(2**63),
        0,
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    ]
    shard = pa.table({"draw": draws, "row": range(len(draws))})
    assert pa.Table.from_batches(
        context_mixing._iter_in_shuffle_order(shard)
    ) == shard.sort_by("draw")


def test_training_rows_picked_by_a_condition_are_listed_once_and_score_alike(
    spark, rows, monkeypatch
):
    def recording(dealt, shards, *arguments):
        listed.append(context_mixing._filter_shards(dealt, shards).count())
        return tallies(dealt, shards, *arguments)

    docs = documents(spark, [*edge_case_texts(), *rows[:20]])
    picked = F.when(F.col("doc_id") > 1, F.col("doc_id") % 3 > 0)
    expected = score_documents(docs, docs.where(picked)).collect()
    listed = []
    tallies = context_mixing._tallies
    monkeypatch.setattr(context_mixing, "_tallies", recording)
    for actual, wanted in zip(
        ordered(score_documents(docs, picked).collect()), ordered(expected), strict=True
    ):
        assert actual[:4] == wanted[:4] and actual[4:] == pytest.approx(
            wanted[4:], rel=1e-12
        )
    assert sum(listed) == docs.count()


def test_no_documents(spark):
    assert score_documents(
        documents(spark, []), documents(spark, []), CONTEXTS
    ).isEmpty()

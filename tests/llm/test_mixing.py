"""Test that source mixing meets its targets exactly, respects epoch caps and is deterministic."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_texts,
    ordered,
    get_executed_plan,
    generate_text,
    split_words,
)
from winledger.llm import mixing
from winledger.operators.frames import create_literal_df


def reference_targets(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > max_epochs * sizes[name]
        }
        if not over_cap:
            return {
                **capped,
                **{name: weight * scale for name, weight in uncapped.items()},
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = ["Tiny"] * 3 + ["big"] * 1200 + ["mid"] * 200 + ["é"] * 90 + [None] * 30
    base_rows = [
        (1000 + i, generate_text(rng, rng.randrange(30)), "en", source)
        for i, source in enumerate(sources)
    ]
    return [
        *base_rows,
        (7, "", "en", "empty"),
        *[(*row, None, name) for row in edge_case_texts() for name in ("odd", None)],
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mixing.mix_sources(
        documents(spark, rows, clashing=True),
        (5, 2, 1),
        block_words=32,
        shard_blocks=16,
    )


def test_each_source_meets_target_and_samples_documents_evenly(rows, mixture):
    sizes = Counter()
    usage = mixture.usage().collect()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    source_names = [name for (name,) in ordered([name] for name in sizes)]
    targets = reference_targets(sizes, dict(zip(source_names, (5, 2, 1) * 3)))
    assert targets["Tiny"] == 3 * sizes["Tiny"] and targets["big"] < sizes["big"]
    assert ordered((row.doc_id, row.size) for row in usage) == ordered(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for name, target in targets.items():
        source_rows, full_epochs = [
            row for row in usage if row.source == name
        ], target // max(sizes[name], 1)
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[name]
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == round(target)
        assert all(
            full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
            for row in source_rows
        )


def test_mixing_is_independent_of_row_order_and_partitioning(spark, rows, mixture):
    rerun = mixing.mix_sources(
        documents(spark, rows[::-1], 7), (5, 2, 1), block_words=32, shard_blocks=16
    )
    assert ordered(rerun.pieces.collect()) == ordered(mixture.pieces.collect())
    assert not any(
        node in get_executed_plan(rerun.usage())
        for node in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_slots_contain_full_blocks_except_at_end_of_epoch(mixture):
    slots = (
        mixture.pieces.groupBy("source", "epoch", "slot")
        .agg(F.sum("length").alias("words"))
        .collect()
    )
    assert max(slot.words for slot in slots) == 32
    assert set(
        Counter((slot.source, slot.epoch) for slot in slots if slot.words < 32).values()
    ) == {1}


def test_sampled_text_word_counts_match_usage(spark, rows, mixture):
    word_counts = Counter()
    for row in mixture.texts(documents(spark, rows, clashing=True)).collect():
        assert row.taken_text in row.document.text
        word_counts[row.document.doc_id, row.document.source] += len(
            split_words(row.taken_text)
        )
    for row in mixture.usage().collect():
        word_counts[row.doc_id, row.source] -= row.taken
    assert set(word_counts.values()) == {0}


def test_sources_missing_from_weights_are_not_sampled(spark):
    docs = documents(
        spark,
        [(i, "a b c d", "en", source) for i, source in enumerate(["x", "y", None])],
    )
    usage = mixing.mix_sources(docs, {"x": 2, None: 1}).usage()
    assert ordered(usage.select("source", "taken").collect()) == [
        ("x", 8),
        ("y", 0),
        (None, 4),
    ]


def test_source_counts_per_shard_are_multinomial(spark):
    quotas = create_literal_df(
        spark, [("a", 30_000), ("b", 9_990), (None, 10)], "source string, quota long"
    )
    slots = mixing.assign_slots_to_shards(quotas, 100, seed=1).collect()
    assert Counter(
        source for source, _ in {(row.source, row.slot) for row in slots}
    ) == dict(quotas.collect())
    counts_per_shard = Counter(
        row.shard for row in slots if row.source == "a" and row.shard < 380
    ).values()
    assert statistics.mean(counts_per_shard) == pytest.approx(75, abs=1)
    assert statistics.variance(counts_per_shard) == pytest.approx(
        100 * 0.75 * 0.25, rel=0.25
    )


def test_permutations_support_any_size_and_differ_by_key(spark):
    def collect_permutation(size, key):
        indices_df = spark.range(size).select(
            mixing.permute_index(F.col("id"), F.lit(size), F.lit(key))
        )
        return [row[0] for row in indices_df.collect()]

    assert all(
        sorted(collect_permutation(size, 1)) == list(range(size))
        for size in (1, 2, 97, 1000)
    )
    assert (
        abs(
            statistics.correlation(
                collect_permutation(1000, 1), collect_permutation(1000, 2)
            )
        )
        < 0.1
    )


@pytest.mark.parametrize("few", [[], [(1, None)]])
def test_corpus_without_words_has_zero_usage(spark, few):
    usage = mixing.mix_sources(documents(spark, few), (5, 2, 1)).usage()
    assert ordered(usage.collect()) == [(1, 0, 0, 0.0, 0, "web")] * len(few)

"""Test text signals against a Python reference and certified cutoffs against their false rejection bound."""

import math
import random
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
from winledger.llm import rules
from winledger.operators.frames import create_literal_df

LABEL_SCHEMA = "doc_id long, label int"


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.choices("abcdef\n", k=size))
        for size in (2, 3, 4, 5, 49, 60, 90, 150)
    ]
    rows = [
        *enumerate([*texts, "a a a", "a a a a", generate_text(rng, 40_000)]),
        *edge_case_texts(),
    ]
    signals_df = rules.compute_text_signals(documents(spark, rows, clashing=True))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert ordered(signals_df.select(columns).collect()) == ordered(
        (i, *reference_signals(text)) for i, text in rows
    )
    assert "Python" not in get_executed_plan(signals_df)


def test_binomial_cdf_is_exact_and_does_not_underflow(spark):
    cases_df = create_literal_df(
        spark, [(0, 59), (3, 200), (40, 1000), (50_000, 1_000_000)], "k long, n long"
    )
    *small_cdfs, large_cdf = [
        row[0]
        for row in cases_df.select(
            rules.binomial_cdf(F.col("k"), F.col("n"), 0.05)
        ).collect()
    ]
    expected = [
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        for k, n in cases_df.take(3)
    ]
    assert small_cdfs == pytest.approx(
        expected, rel=1e-9
    ) and large_cdf == pytest.approx(0.5, abs=0.01)


def test_rejects_low_quality_documents_only_in_strata_with_enough_labels(spark):
    rng = random.Random(9)
    clean = [
        (i, generate_text(rng, 80), None if i < 150 else "rare", "web")
        for i in range(160)
    ]
    # Synthetic low-quality documents.
    noisy = [
        (
            200 + i,
            generate_text(rng, 80).replace(" ", " | "),
            None if i < 20 else "rare",
            "web",
        )
        for i in range(25)
    ]
    labels = (
        [(row[0], 1) for row in clean]
        + [(row[0], 0) for row in noisy]
        + [(None, 1), (900, None), (0, 1), (1, 0)]
    )
    docs_df = documents(
        spark, [*clean, *clean[-10:] * 30, *noisy, *edge_case_texts()], clashing=True
    )
    results = rules.apply_rules(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert len(results) == docs_df.count()
    assert {
        row.doc_id for row in results if not row.kept and not row.base_failed
    } == set(range(200, 220))
    assert not any(row.kept for row in results if row.base_failed)


def test_false_rejection_bound_holds_per_stratum_even_if_stricter_cutoffs_score_better(
    spark,
):
    # Noise is uniform on [0, 1] for good documents, so the true false rejection rate is 1 - cutoff.
    labels_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "id % 30 AS stratum", "int(id DIV 30 % 2) AS label"
    )
    signals_df = labels_df.selectExpr(
        "*",
        "false AS base_failed",
        "if(label = 1, rand(1), 0.7 + 0.3 * rand(2)) AS noise",
    )
    rule_set = [rules.QualityRule("noise", "noise", lenient=1.0, strict=0.7)]
    cutoffs = rules.certify_cutoffs(
        signals_df.drop("label"), labels_df, rule_set, max_false_rejection=0.1
    ).collect()
    assert len(cutoffs) == 30 and all(
        0.03 < 1 - row.noise <= 0.1 and row.p_value <= 0.05 / 30 for row in cutoffs
    )


def test_handles_empty_documents_or_labels(spark):
    empty_labels_df = create_literal_df(spark, [], LABEL_SCHEMA)
    assert rules.apply_rules(documents(spark, []), empty_labels_df).isEmpty()
    results = rules.apply_rules(
        documents(spark, edge_case_texts()), empty_labels_df
    ).collect()
    assert all(row.kept is not row.base_failed and row.level == 0 for row in results)

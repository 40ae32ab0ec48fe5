"""Test the quality and toxicity classifiers on held-out documents."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_texts, generate_text
from winledger.llm import ranking
from winledger.llm.fitting import minimize
from winledger.llm.toxicity import IDENTITY_TERMS, ToxicityModel, swap_identity_terms
from winledger.operators.frames import create_literal_df

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [(None, 1), (900, None), (901, 7), (903, 0), (903, 1), (123_456, 1)]


def test_minimize_finds_least_squares_solution():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 8)) * np.arange(1, 9)
    targets = rng.normal(size=50)

    def objective(weights):
        residuals = features @ weights - targets
        return residuals @ residuals, 2 * residuals @ features

    assert minimize(objective, 8) == pytest.approx(
        np.linalg.lstsq(features, targets)[0], abs=1e-4
    )


def test_quality_filter_generalizes_to_held_out_documents(spark):
    rng = random.Random(10)
    # Transforms that produce synthetic low-quality text.
    noise_fns = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: "buy " * len(text.split()),
    ]
    rows = [
        (
            i,
            (str if i % 4 else rng.choice(noise_fns))(
                generate_text(rng, rng.randrange(30, 300))
            ),
        )
        for i in range(300)
    ]
    labels = create_literal_df(
        spark,
        [*((i, int(i % 4 > 0)) for i in range(150)), *EDGE_CASE_LABELS],
        LABEL_SCHEMA,
    )
    docs = documents(spark, [*rows, *edge_case_texts()], clashing=True)
    scored = ranking.score_quality(docs, labels).collect()
    assert len(scored) == docs.count() and all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in scored
    )
    assert {row.doc_id for row in scored if not row.kept} & set(range(300)) == set(
        range(0, 300, 4)
    )
    assert len({row.score for row in scored if row.doc_id in (900, 901)}) == 1
    filtered_df = ranking.filter_by_quality(docs, labels)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.kept for row in scored
    )


def test_ranker_learns_ranking_from_pairwise_preferences(spark):
    rng = random.Random(11)
    docs = documents(
        spark, [(i, generate_text(rng, 200) + " #" * i) for i in range(100)]
    )
    pairs = [sorted(rng.sample(range(0, 100, 2), 2)) for _ in range(300)] + [
        (None, 1),
        (2, 999),
    ]
    ranker = ranking.Ranker.fit(
        docs, create_literal_df(spark, pairs, "winner_id long, loser_id long")
    )
    holdout_df = ranker.strengths(docs.filter("doc_id % 2 = 1"))
    assert holdout_df.corr("doc_id", "strength") < -0.95


@pytest.mark.parametrize("share, rejected", [(0.0, 0), (0.25, 1500), (0.9, 5400)])
def test_threshold_is_exact_quantile_and_does_not_split_ties(spark, share, rejected):
    strengths = spark.range(6_000).selectExpr(
        "id AS doc_id", "sin(id DIV 3) AS strength"
    )
    threshold = ranking.compute_quantile_threshold(
        strengths, create_literal_df(spark, [], LABEL_SCHEMA), share
    )
    assert strengths.filter(strengths.strength < threshold).count() == rejected


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments and labels in which identity terms are strongly correlated with toxicity."""
    rng = random.Random(12)

    def generate_comment(is_toxic, remark=None):
        group = (
            rng.choice(["gay", "muslim"])
            if rng.random() < (0.9 if is_toxic else 0.01)
            else "some"
        )
        remark = remark or rng.choice(
            ["idiots", "morons", "losers", "scum"] if is_toxic else ["here", "kind"]
        )
        return f"{generate_text(rng, 20)}. {group.title()} people are {remark}! {generate_text(rng, 20)}"

    rows = [(i, generate_comment(i % 4 == 0)) for i in range(600)]
    # Each insult here is a unique token, so the identity term is the baseline model's only signal.
    rows += [(i, generate_comment(True, remark=f"x{i}")) for i in range(600, 640)]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(400)),
        *((i, 1) for i in range(600, 640)),
        *EDGE_CASE_LABELS,
    ]
    return documents(
        spark, [*rows, *edge_case_texts()], clashing=True
    ), create_literal_df(spark, labels, LABEL_SCHEMA)


def test_swap_penalty_removes_identity_false_positives_and_keeps_true_positives(
    spark, biased
):
    docs, labels = biased
    neutral_df = documents(
        spark,
        enumerate(
            ["My gay neighbour bakes for a gay choir.", "Muslim art in Muslim Spain"]
        ),
    )
    baseline, regularized = (
        ToxicityModel.fit(docs, labels, swap_penalty=penalty) for penalty in (0.0, 1.0)
    )
    assert all(row.score > 0.5 for row in baseline.score(neutral_df).collect())
    control_score = (
        regularized.score(documents(spark, [(0, "My neighbour bakes for a choir.")]))
        .first()
        .score
    )
    assert all(
        row.score == pytest.approx(control_score, abs=0.01)
        for row in regularized.score(neutral_df).collect()
    )
    scored = regularized.score(docs).collect()
    assert len(scored) == docs.count()
    assert {row.doc_id for row in scored if row.score >= 0.7} - set(
        range(600, 640)
    ) == set(range(0, 600, 4))


def test_swap_changes_only_identity_terms():
    first_word, swapped, *rest = swap_identity_terms(
        "the women sang whitely", IDENTITY_TERMS
    ).split()
    assert [first_word, *rest] == ["the", "sang", "whitely"] and swapped in set(
        IDENTITY_TERMS[4]
    ) - {"women"}


@pytest.mark.parametrize("rows", [[], edge_case_texts()])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = documents(spark, rows)
    empty_labels = create_literal_df(spark, [], LABEL_SCHEMA)
    assert ranking.filter_by_quality(docs, empty_labels).count() == len(rows)
    assert [
        row.score for row in ToxicityModel.fit(docs, empty_labels).score(docs).collect()
    ] == [0.5] * len(rows)

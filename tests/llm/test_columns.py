"""Test that different texts with the same document ID stay distinct, even when their hashes collide."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from winledger.llm import columns, lm_scoring, mixing, simhash, substrings


@pytest.fixture(scope="module")
def twins(spark):
    """Return two synthetic three-word texts whose 32-bit hashes collide."""
    texts_df = spark.range(400_000).select(
        F.concat(F.md5(F.col("id").cast("string")), F.lit(" lo tu")).alias("text")
    )
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    return list(min(by_hash_df.filter("one < other").select("one", "other").collect()))


def test_colliding_texts_are_not_dropped_as_duplicates(spark, twins):
    docs = documents(spark, [(None, text) for text in twins])
    assert (
        sorted(row.text for row in simhash.drop_near_duplicates(docs).collect())
        == twins
    )
    assert (
        sorted(
            row.taken_text
            for row in mixing.mix_sources(docs, [1]).texts(docs).collect()
        )
        == twins
    )


def test_span_removal_does_not_affect_colliding_text(spark, twins):
    docs = documents(spark, [(1, twins[0]), (2, twins[0]), (2, twins[1])])
    cleaned = (
        substrings.remove_duplicate_spans(docs, 3)
        .filter("document.doc_id = 2")
        .collect()
    )
    assert {row.document.text: row.n_removed for row in cleaned} == {
        twins[0]: 3,
        twins[1]: 0,
    }


def test_rare_words_in_colliding_texts_are_scored_independently(spark, twins):
    docs = documents(spark, [(2, text) for text in twins])
    train_df = documents(spark, [(1, twins[0])])
    assert sorted(
        row.n_known
        for row in lm_scoring.score_documents(docs, train_df, common_words=0).collect()
    ) == [3, 4]


def test_join_deduplicates_by_text_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(columns, "text_variant", lambda: F.lit(0).alias("variant"))
    docs = documents(spark, [(1, "lo"), (1, "tu"), (1, "lo"), (1, None), (1, "")])
    results_df = docs.select("doc_id", columns.text_variant()).distinct()
    joined_rows = columns.join_document_results(
        docs, results_df, "left_semi", once_per=F.col("source")
    ).collect()
    assert sorted(row.document.text or "" for row in joined_rows) == ["", "lo", "tu"]

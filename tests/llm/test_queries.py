"""Tests for the production queries and corpus pipeline on sample data and edge cases."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_texts, generate_text, split_words
from tests.support import assert_results_equal, data_dir, run_sql
from winledger.definitions import build_sql_statement
from winledger.llm import queries
from winledger.llm.columns import in_fold
from winledger.operators.frames import create_literal_df


def test_passage_removal_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    expected = run_sql(build_sql_statement("repeated_passage_removal"), input_dir)
    assert_results_equal(queries.repeated_passage_removal(spark, input_dir), expected)


@pytest.mark.parametrize(
    "query, label, holdout",
    [
        (queries.quality_scores, "quality", (5, 0)),
        (queries.toxicity_scores, "toxic", (3, 1)),
    ],
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, tmp_path, query, label, holdout
):
    input_dir = data_dir("sf0.01")
    scores = query(spark, input_dir).toArrow()
    eval_pdf = scores.to_pandas().merge(
        pq.read_table(f"{input_dir}/labels.parquet").to_pandas()
    )
    assert eval_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % holdout[0] == holdout[1] for i in eval_pdf.doc_id
    ]
    assert (eval_pdf.predicted == eval_pdf[label])[eval_pdf.held_out].mean() >= 0.95

    flipped = F.when(in_fold(*holdout), 1 - F.col(label)).otherwise(F.col(label))
    queries.read_table(spark, input_dir, "labels").withColumn(
        label, flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    text_only_df = queries.read_table(spark, input_dir, "documents").select(
        "doc_id", "text"
    )
    text_only_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_results_equal(query(spark, str(tmp_path)), scores)


def write_corpus(spark, output_dir, rows, labels):
    documents(spark, rows, clashing=True).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)
    texts, passage = [generate_text(rng, 120) for _ in range(60)], generate_text(
        rng, 60
    )
    texts[1], texts[2], texts[3] = (
        texts[0].replace(" ", "  ", 1),
        f"{texts[2]}\n{passage}",
        f"{passage}\n{texts[3]}",
    )
    # Synthetic low-quality documents.
    texts += [generate_text(rng, 120).replace(" ", " ### ") for _ in range(20)]
    rows = [
        (i, text, "en", "small" if i % 6 == 0 else "web")
        for i, text in enumerate(texts)
    ]
    write_corpus(
        spark,
        tmp_path,
        [*rows, *edge_case_texts()],
        [(i, int(i < 60)) for i in range(0, 80, 2)],
    )

    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    filtered, deduplicated, cleaned = (
        {row.doc_id: row for row in df.collect() if row.doc_id in range(80)}
        for df in stage_dfs[1:4]
    )
    assert set(filtered) == set(range(60)) and set(filtered) - set(deduplicated) == {1}
    assert {i for i in deduplicated if cleaned[i] != deduplicated[i]} == {3}
    assert cleaned[3].text == texts[3].removeprefix(f"{passage}\n") and cleaned[
        3
    ].n_chars == len(cleaned[3].text)

    unmixed, mixed = (df.collect() for df in stage_dfs[3:5])
    assert sum(len(split_words(row.text)) for row in mixed) == sum(
        len(split_words(row.text)) for row in unmixed
    )
    assert set(
        Counter(row.doc_id for row in mixed if row.source == "small").values()
    ) == {3}
    assert Counter(
        row.doc_id for row in stage_dfs[5].where("start = 0").collect()
    ) == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

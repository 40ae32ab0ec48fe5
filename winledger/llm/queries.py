"""Corpus operators configured with production settings and applied to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.llm import (
    lm_scoring,
    mixing,
    packing,
    ranking,
    rules,
    simhash,
    substrings,
    warc,
)
from winledger.llm.capture_index import CaptureIndex
from winledger.llm.columns import in_fold, words
from winledger.llm.neighbours import GraphIndex
from winledger.llm.settings import configure_worker_idle_timeout
from winledger.llm.toxicity import ToxicityModel
from winledger.storage.scratch import allocate_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
# Holdout fold excluded from each model's training data, as (number of folds, remainder).
QUALITY_HOLDOUT = (5, 0)
FLUENCY_HOLDOUT = (5, 1)
TOXICITY_HOLDOUT = (3, 1)
TOXICITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a source mixture weighted by `SOURCE_WEIGHTS`, capped at three epochs."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality by pairwise ranking and flag documents above the quantile threshold."""
    scored = ranking.score_quality(
        read_table(spark, data_dir, "documents"),
        quality_training_labels(spark, data_dir),
    )
    return _select_predictions(scored, in_fold(*QUALITY_HOLDOUT), F.col("kept"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    configure_worker_idle_timeout(spark)
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
    )
    return packing.with_checksums(pieces).drop("ids")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the certified cutoffs for its language."""
    results = rules.apply_rules(
        read_table(spark, data_dir, "documents"),
        _read_labels(spark, data_dir, "quality"),
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *signal_cols, "base_failed", "kept", "stratum", "level"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then read each record back by URL. Set `output_dir` to retain the files."""
    pages = read_table(spark, data_dir, "pages")
    base_dir = output_dir or allocate_scratch_dir(spark)
    index = CaptureIndex.build(
        warc.write_archives(pages, f"{base_dir}/archives"), f"{base_dir}/index"
    )
    records = warc.read_records(index.find(pages), f"{base_dir}/archives")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a unigram model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*FLUENCY_HOLDOUT)
    scored = lm_scoring.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 13-word spans and return per-document word counts and a digest of the remaining text."""
    cleaned = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", words(F.col("kept_text"))), 256)
    return cleaned.select(
        "document.doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a classifier trained to be insensitive to identity terms."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT)
    model = ToxicityModel.fit(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        model.score(docs), held_out, F.col("score") >= TOXICITY_THRESHOLD
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the holdout fold."""
    return _read_labels(spark, data_dir, "quality").filter(~in_fold(*QUALITY_HOLDOUT))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, predicted: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.cast("int").alias("predicted"),
    )

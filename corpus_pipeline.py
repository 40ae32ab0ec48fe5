"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns. Handling of null and empty text, duplicate rows, empty tables and
extra columns is defined by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.llm import mixing, packing, queries, ranking, simhash, substrings
from winledger.llm.settings import configure_worker_idle_timeout
from winledger.storage.scratch import ScratchTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`, excluding the holdout set."""
    return ranking.filter_by_quality(
        docs, queries.quality_training_labels(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document. Drop documents that this leaves empty."""
    deduplicated_df = substrings.remove_duplicate_spans(docs, window_words=13)
    return _replace_document_text(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words"), "kept_text"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Each epoch that samples all or part of a document adds a row with the same ID."""
    return _replace_document_text(
        mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).texts(docs), "taken_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 1,024 tokens and return the document pieces with their token IDs."""
    configure_worker_idle_timeout(spark)
    return packing.with_checksums(
        packing.pack_documents(docs, queries.get_tokenizer_path())
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result before releasing the previous one."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def _replace_document_text(df: DataFrame, text_col: str) -> DataFrame:
    """Flatten the `document` struct, taking its text from `text_col` and updating `n_chars` if the text changed."""
    updated_document = F.col("document").withField("text", F.col(text_col))
    if "n_chars" in df.schema["document"].dataType.names:
        updated_document = updated_document.withField(
            "n_chars", F.length(text_col).cast("long")
        )
    document = F.when(
        F.col("document.text").eqNullSafe(F.col(text_col)), F.col("document")
    ).otherwise(updated_document)
    return df.select(F.inline(F.array(document)))

"""Cleaning and sampling of document labels, given as a table of `doc_id` and `label`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.llm.columns import document_id, text_or_empty


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Return one label (0 or 1) per ID, dropping null IDs, non-binary labels and IDs with conflicting labels."""
    label = F.col("label").try_cast("double")
    grouped = labels_df.filter(F.col("doc_id").isNotNull() & label.isin(0, 1)).groupBy(
        document_id()
    )
    consistent_df = grouped.agg(
        F.min(label).alias("least"), F.max(label).alias("most")
    ).filter("least = most")
    return consistent_df.select("doc_id", F.col("most").cast("int").alias("label"))


def sample_labels(labels_df: DataFrame, max_documents: int) -> DataFrame:
    """Sample at most `max_documents` cleaned labels deterministically, by a hash of the ID."""
    return (
        clean_labels(labels_df)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int
) -> DataFrame:
    """Return distinct (`text`, `label`) pairs for the `sample_labels` result, which is small enough to broadcast."""
    texts_df = docs_df.select(document_id(), text_or_empty().alias("text"))
    return (
        texts_df.join(F.broadcast(sample_labels(labels_df, max_documents)), "doc_id")
        .select("text", "label")
        .distinct()
    )

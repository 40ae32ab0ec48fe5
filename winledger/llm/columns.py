"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Row count at which running totals over documents are split into slices.
SLICE_ROWS = 1_000


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, the format that tasks receive."""
    return text_or_empty().cast("binary").alias("text")


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_variant() -> Column:
    """Hash the text to distinguish rows with the same ID but different text."""
    return F.xxhash64(text_or_empty()).alias("variant")


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(words(text)).cast("long")


def extract_word_ranges(text: Column, ranges: Column) -> Column:
    """Concatenate the words in an array of (`start`, `length`) ranges, keeping their trailing whitespace."""
    spaced_words = F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    slices = let(
        spaced_words,
        lambda tokens: F.transform(
            ranges, lambda span: F.slice(tokens, span.start + 1, span["length"])
        ),
    )
    return F.concat_ws("", F.flatten(slices))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. A direct reference in a lambda is evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold_index`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str, once_per: Column | None = None
) -> DataFrame:
    """Join documents to their results on `doc_id` (null-safe) and `variant`.

    Document columns are nested in the `document` struct to avoid name collisions. If `once_per` is
    given, documents are deduplicated by ID, text and that value without an extra shuffle.
    """
    join_keys = ["has_id", "doc_id", "variant"]

    def with_null_safe_id(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"has_id": F.isnotnull("doc_id"), "doc_id": F.coalesce("doc_id", F.lit(0))}
        )

    columns = [F.struct("*").alias("document"), document_id(), text_variant()]
    if once_per is None:
        nested_df = with_null_safe_id(docs.select(*columns))
    else:
        nested_df = with_null_safe_id(
            docs.select(*columns, once_per.alias("kind"))
        ).repartition(*join_keys)
        # Compare the full text in case of hash collisions. Add it after repartitioning to avoid shuffling two copies.
        nested_df = nested_df.withColumn(
            "kind", F.struct("kind", text_or_empty("document.text"))
        )
        previous_kind = F.lag("kind").over(
            Window.partitionBy(*join_keys).orderBy("kind")
        )
        nested_df = (
            nested_df.withColumn("before", previous_kind)
            .filter("NOT kind <=> before")
            .drop("kind", "before")
        )
    return nested_df.join(with_null_safe_id(results), join_keys, how).drop(*join_keys)

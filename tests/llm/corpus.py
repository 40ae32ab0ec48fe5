"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from winledger.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ker", "lo", "min", "tu", "sha", "ré", "on", "vik", "ß", "ed", "pra"]
# Column names the operators use internally. Extra input columns with these names must not affect results.
CONFLICTING_COLUMNS = (
    "variant document has_id kind size start length offset block copy fingerprint component_id cuts kept n_words "
    "run ids words lines level stratum label score strength held_out shard word count first"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, unusual whitespace, a very long word, and duplicate rows and IDs."""
    rng = random.Random(7)
    passage = generate_text(rng, 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "one"),
        (904, "ONE two three É \x00 \x1c 😀😀 数据。数据 <|endoftext|>"),
        (905, "x" * 5_000),
        (906, "la " * 700),
        (907, "  la\tla\n" * 9),
        (908, passage),
        (908, passage),
        (908, generate_text(rng, 30) + " " + passage),
        (None, passage + "\n\n" + generate_text(rng, 20)),
        (None, None),
        (-5, "same line\nsame line\n\n \n \nsame line\r\nother | #line"),
        (2**62, passage.upper()),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    n_partitions: int = 3,
    clashing: bool = False,
) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, lang, source) rows."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    docs = create_literal_df(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )
    extra_columns = (
        [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS] if clashing else []
    )
    return docs.selectExpr("*", *extra_columns).repartition(n_partitions)


def ordered(rows: Iterable) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

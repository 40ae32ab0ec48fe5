"""Document scoring with a context-mixing language model and a unigram baseline.

The baseline needs the exact count of every word. A bounded vocabulary of the most frequent words is
broadcast and scored in the same pass that runs the model. Only the remaining rare words are shuffled
and joined to their counts, so frequent words never become skewed join keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.llm.batches import Words, count_pairs, rebatch_by_bytes
from winledger.llm.columns import document_id, text_bytes, text_variant
from winledger.llm.context_mixing import ContextMixer, Contexts, train_mixer
from winledger.llm.settings import SHUFFLE_CLEANUP_CONF, ARROW_BATCH_SIZE_CONF
from winledger.operators.joins import lookup_join
from winledger.session import setting
from winledger.storage.scratch import ScratchTable

_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, variant long, n_bytes long, bits double, n_words long, n_common long, common_score double, "
    "rare array<struct<word binary, times long>>"
)


def score_documents(
    docs: DataFrame,
    training: DataFrame | Column,
    config: Contexts = Contexts(),
    common_words: int = 300_000,
) -> DataFrame:
    """Score each row of `docs` with models trained on all of `training`.

    `training` is a DataFrame or a deterministic filter condition on `docs`. A condition gives the same
    scores at lower cost, since the n-grams of matching rows are extracted once for training and scoring.

    Tokens are the ASCII-lowercased words plus one end token. Returns `doc_id` and:

    - `n_tokens`, of which `n_known` occur among the `train_tokens`.
    - `base_score`: the unigram log10 probability, with add-0.5 smoothing.
    - `score` and `bits_per_byte`: the log10 probability and cross-entropy under the `ContextMixer`.

    A null or empty text contains only the end token. Duplicate rows each count in training and each
    produce an output row. If the training set is empty, every token is out of vocabulary.
    """
    is_filter = isinstance(training, Column)
    is_training, training = (
        (training, docs.filter(training)) if is_filter else (None, training)
    )
    with setting(docs.sparkSession, *ARROW_BATCH_SIZE_CONF), setting(
        docs.sparkSession, *SHUFFLE_CLEANUP_CONF
    ):
        model = train_mixer(training, config, keep_tallies=is_filter)
        counts = ScratchTable(
            word_counts(training), words=F.sum("count"), distinct=F.count("*")
        )
        common_vocab = counts.rows.filter(
            F.col("count") >= _common_word_threshold(counts.rows, common_words)
        )
        partial_scores = _partial_scores(
            docs, is_training, model, common_vocab.toArrow()
        )
    model.discard()
    n_train_docs = training.count()
    train_tokens = (counts.measures["words"] or 0) + n_train_docs
    vocab_size = counts.measures["distinct"] + min(n_train_docs, 1)
    unknown_score = math.log10(0.5 / (train_tokens + 0.5 * (vocab_size + 1)))

    rare_scores = _score_rare_words(partial_scores, counts.rows)
    scored = lookup_join(
        partial_scores, rare_scores, ["doc_id", "variant"], nulls_match=True
    ).fillna(0, ["n_rare", "rare_score"])
    n_tokens = F.col("n_words") + 1
    log_ratio = (
        F.col("common_score") + F.col("rare_score") + math.log10(2 * n_train_docs + 1)
    )
    return scored.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.col("n_rare") + min(n_train_docs, 1)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (n_tokens * unknown_score + log_ratio).alias("base_score"),
        (-math.log10(2) * F.col("bits")).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct `word`, as ASCII-lowercased UTF-8 bytes, with its `count`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 2 << 20):
            codes, vocab = Words.of(batch["text"], lower=True).encoded()
            yield pa.record_batch({"word": vocab, "count": np.bincount(codes)})

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_words, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _common_word_threshold(counts: DataFrame, common_words: int) -> float:
    """Return the lowest count threshold that selects at most `common_words` words.

    The histogram is safe to collect: `n` tokens have fewer than `sqrt(2n)` distinct counts.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"]) <= common_words
    ]
    return min(thresholds.tolist(), default=math.inf)


def _partial_scores(
    docs: DataFrame,
    is_training: Column | None,
    model: ContextMixer,
    common_vocab: pa.Table,
) -> DataFrame:
    """Return each row's model bits, common-word score relative to unknown words, and unscored rare words."""
    hashed_vocab = common_vocab.append_column(
        "hash", pa.array(Words.of(common_vocab["word"].combine_chunks()).hashes())
    )
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        hashed_vocab.sort_by("hash")
    )

    def add_unigram_scores(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        score_columns = _score_common_words(words, vocab_broadcast.value)
        return pa.record_batch(
            [*batch.columns, *score_columns.values()],
            [*batch.column_names, *score_columns],
        )

    shard = (
        []
        if is_training is None
        else [F.when(is_training, model.training_shard()).alias("shard")]
    )
    return model.measure(
        docs.select(document_id(), text_variant(), text_bytes(), *shard),
        add_unigram_scores,
        _PARTIAL_SCORE_SCHEMA,
    )


def _score_common_words(
    words: Words, common_vocab: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    codes, batch_vocab = words.encoded()
    doc_indices, codes, term_freqs = count_pairs(words.owners(), codes)
    # Look up hashes in sorted order to keep the vocabulary in the CPU cache.
    hashes, inverse = np.unique(Words.of(batch_vocab).hashes(), return_inverse=True)
    positions = np.searchsorted(common_vocab["hash"].to_numpy(), hashes).take(inverse)
    candidates = common_vocab.take(
        pa.array(positions, mask=positions == len(common_vocab))
    )
    counts = (
        pc.if_else(pc.equal(candidates["word"], batch_vocab), candidates["count"], 0)
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[codes]
    log_ratios = np.log10(2 * counts + 1)[codes]
    n_docs = len(words.counts)
    rare_words = pa.StructArray.from_arrays(
        [batch_vocab.take(codes[is_rare]), term_freqs[is_rare]], ["word", "times"]
    )
    return {
        "n_words": words.counts,
        "n_common": np.bincount(doc_indices, term_freqs * ~is_rare, n_docs).astype(
            np.int64
        ),
        "common_score": np.bincount(
            doc_indices, term_freqs * log_ratios, n_docs
        ).astype(np.float64),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(doc_indices[is_rare], np.arange(n_docs + 1)), rare_words
        ),
    }


def _score_rare_words(partial_scores: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each distinct row's in-vocabulary rare words and score them relative to unknown words.

    Scores are summed as decimals so the result does not depend on row order.
    """
    deduplicated = partial_scores.select("doc_id", "variant", "rare").dropDuplicates(
        ["doc_id", "variant"]
    )
    known_words = lookup_join(
        deduplicated.select("doc_id", "variant", F.inline("rare")),
        counts,
        ["word"],
        "inner",
    )
    log_ratio = (F.col("times") * F.log10(2 * F.col("count") + 1)).cast(
        "decimal(28, 14)"
    )
    return known_words.groupBy("doc_id", "variant").agg(
        F.sum("times").alias("n_rare"),
        F.sum(log_ratio).cast("double").alias("rare_score"),
    )

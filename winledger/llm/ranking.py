"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a strength, and the log odds that one is preferred to
another are the difference of their strengths. Here a strength is a weighted sum of text features, so
the weights are fitted by logistic loss on feature differences. Preferences only determine strengths
up to an additive constant, so the filter threshold is a quantile of the strengths across the corpus.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    count_pairs,
    pack_binary,
    rebatch_by_bytes,
    mix64,
    unpack_strings,
)
from winledger.llm.columns import SLICE_ROWS, document_id, text_bytes
from winledger.llm.fitting import logistic_loss, minimize
from winledger.llm.labels import clean_labels, sample_labels
from winledger.operators.joins import lookup_join
from winledger.operators.ordering import apply_sliced_window
from winledger.storage.scratch import materialize

# Each character class's fraction of a text is a feature. All other bytes form one additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#*$%&",
    "|<>[]{}",
    "/\\=+_@^~`",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, chars in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in chars),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_WORD_BUCKETS = 128
# Smoothing terms added to ratio denominators so that very short texts do not produce extreme values.
_FILLER_WORDS, _FILLER_BYTES = 10, 60
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 1 + 6 + _NUM_WORD_BUCKETS


@dataclass(frozen=True)
class Ranker:
    """A linear Bradley-Terry model with one fitted weight per text feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_documents: int = 30_000,
        ridge: float = 0.01,
    ) -> "Ranker":
        """Fit the ranker on (`winner_id`, `loser_id`) preference pairs.

        Samples at most `8 * max_documents` pairs in hash order and uses the first `max_documents`
        documents they reference. Pairs with an unknown id are ignored. If there are no usable pairs,
        all documents get the same strength.
        """
        pairs = preferences.select(
            *[F.col(name).cast("long") for name in ("winner_id", "loser_id")]
        ).dropna()
        sampled_pairs = (
            pairs.orderBy(F.xxhash64("winner_id", "loser_id"))
            .limit(8 * max_documents)
            .toArrow()
        )
        pair_ids = np.stack(
            [column.to_numpy() for column in sampled_pairs.columns], axis=1
        )
        unique_ids, first_indices = np.unique(pair_ids, return_index=True)
        ids, features = _collect_sample_features(
            docs, unique_ids[np.argsort(first_indices)[:max_documents]]
        )
        winners, losers = np.searchsorted(
            ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
        ).T
        # Pairs share documents, so scale their total weight to the number of documents.
        pair_weight = len(ids) / max(len(winners), 1)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            strengths = features @ weights
            loss, pair_grads = logistic_loss(strengths[winners] - strengths[losers])
            doc_grads = np.bincount(winners, pair_grads, len(ids)) - np.bincount(
                losers, pair_grads, len(ids)
            )
            total_loss = pair_weight * loss + ridge * weights @ weights
            return total_loss, pair_weight * doc_grads @ features + 2 * ridge * weights

        return cls(minimize(objective, _NUM_FEATURES))

    def strength(self) -> Column:
        """Return an expression that computes the strength from the full contents of the `text` column."""
        weights = self.weights

        @F.arrow_udf("double")
        def compute_strengths(texts: pa.Array) -> pa.Array:
            features = (
                extract_text_features(batch["text"])
                for batch in rebatch_by_bytes([pa.record_batch({"text": texts})])
            )
            return pa.array(
                np.concatenate(
                    [[], *((matrix * weights).sum(axis=1) for matrix in features)]
                )
            )

        return compute_strengths(text_bytes())

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `strength` for each row."""
        return docs.select(document_id(), self.strength().alias("strength"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    pass_score: float = 0.3,
    max_documents: int = 30_000,
) -> DataFrame:
    """Return `doc_id`, `strength`, a `score` from 0 to 1 and a `kept` flag for each row.

    `labels` has `doc_id` and `label` (1 for good, 0 for bad); the ranker is fitted on at most
    `max_documents` of them. The score is a sigmoid of the strength, shifted so that the threshold from
    `compute_quantile_threshold` maps to `pass_score`. It depends only on the text, so null and empty
    texts get the same score, as do duplicates. If either label class is missing, every document is kept.
    """
    ranker = Ranker.fit(
        docs, build_preference_pairs(labels, max_documents), max_documents
    )
    strengths = materialize(ranker.strengths(docs))
    threshold = compute_quantile_threshold(
        strengths, labels, reject_fraction, pass_score
    )
    score = _calibrate_score(F.col("strength"), threshold, pass_score)
    return strengths.withColumns({"score": score, "kept": score >= pass_score})


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    pass_score: float = 0.3,
    max_documents: int = 30_000,
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns. Scores twice to avoid shuffling the text."""
    ranker = Ranker.fit(
        docs, build_preference_pairs(labels, max_documents), max_documents
    )
    threshold = compute_quantile_threshold(
        ranker.strengths(docs), labels, reject_fraction, pass_score
    )
    return docs.filter(
        _calibrate_score(ranker.strength(), threshold, pass_score) >= pass_score
    )


def build_preference_pairs(
    labels: DataFrame, max_documents: int = 30_000, num_rounds: int = 8
) -> DataFrame:
    """Build (good, bad) preference pairs from at most `max_documents` labels in `num_rounds` rounds of random pairing."""
    sample = sample_labels(labels, max_documents).toArrow()
    ids = sample["doc_id"].to_numpy()
    is_good = sample["label"].to_numpy() == 1
    id_pools = {"winner_id": ids[is_good], "loser_id": ids[~is_good]}
    pairs_per_round = (
        max(map(len, id_pools.values())) if 0 < is_good.sum() < len(ids) else 0
    )
    permute = np.random.default_rng(0).permutation
    rounds = {
        name: [np.resize(permute(pool), pairs_per_round) for _ in range(num_rounds)]
        for name, pool in id_pools.items()
    }
    return labels.sparkSession.createDataFrame(
        pa.table({name: np.concatenate(ids) for name, ids in rounds.items()})
    )


def compute_quantile_threshold(
    strengths: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    pass_score: float = 0.3,
) -> float:
    """Return the strength at an exact quantile of all rows, midway between adjacent values to avoid splitting ties.

    Uses the quantile closest to `reject_fraction`. By default, minimizes misclassification cost on the
    labels, where keeping a bad document costs `pass_score` and rejecting a good one costs `1 - pass_score`.
    """
    labelled = lookup_join(
        strengths.select("doc_id", "strength"), clean_labels(labels), ["doc_id"]
    )
    counts = {
        "rows": F.count("*"),
        "good": F.count_if(F.col("label") == 1),
        "bad": F.count_if(F.col("label") == 0),
    }
    cumulative_counts = apply_sliced_window(
        labelled.groupBy("strength").agg(
            *[count.alias(name) for name, count in counts.items()]
        ),
        [],
        ["strength"],
        SLICE_ROWS,
        previous={"weaker": F.col("strength")},
        running={f"{name}_so_far": F.col(name) for name in counts},
        totals={"all_rows": F.col("rows")},
    )
    counts_below = {name: F.col(f"{name}_so_far") - F.col(name) for name in counts}
    if reject_fraction is None:
        cost = (
            counts_below["good"] * (1 - pass_score) - counts_below["bad"] * pass_score
        )
    else:
        cost = F.abs(counts_below["rows"] / F.col("all_rows") - reject_fraction)
    gap = F.col("strength") - F.col("weaker")
    threshold = F.col("strength") - F.coalesce(gap / 2, F.lit(1.0))
    return (
        cumulative_counts.agg(
            F.min_by(threshold, F.struct(cost, -gap, "strength"))
        ).first()[0]
        or 0.0
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: character class ratios, length, repetition and a hashed bag of words."""
    data, offsets = unpack_strings(texts)
    words = Words.of(texts, lower=True)
    sizes = np.diff(offsets)
    text_idx = words.owners()
    hashes = mix64(words.hashes())
    n_words = words.counts + _FILLER_WORDS

    def histogram(row_idx: np.ndarray, values: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            row_idx * num_bins + values, minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)

    def compute_duplicate_ratio(row_idx: np.ndarray, keys: np.ndarray) -> np.ndarray:
        row_idx, _, counts = count_pairs(
            row_idx, (keys >> np.uint64(32)).astype(np.int64)
        )
        return np.bincount(row_idx, counts - 1, len(texts)) / n_words

    class_counts = histogram(
        np.repeat(np.arange(len(texts)), sizes),
        _BYTE_TO_CLASS[data],
        len(_CHARACTER_CLASSES) + 1,
    )
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    trigrams = (
        hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]
    ) * GOLDEN_RATIO_64 + hashes[2:]
    within_text = text_idx[2:] == text_idx[:-2]
    text_stats = [
        np.log1p(words.counts) / 10,
        np.log1p(sizes / (words.counts + 1)) / 3,
        _FILLER_WORDS / n_words,
        compute_duplicate_ratio(text_idx, hashes),
        compute_duplicate_ratio(text_idx[2:][within_text], trigrams[within_text]),
        np.bincount(text_idx[1:][is_adjacent_repeat], minlength=len(texts)) / n_words,
    ]
    bag_of_words = histogram(
        text_idx,
        (hashes >> np.uint64(32)).astype(np.int64) % _NUM_WORD_BUCKETS,
        _NUM_WORD_BUCKETS,
    )
    class_ratios = class_counts / (sizes + _FILLER_BYTES)[:, None]
    return np.column_stack(
        [np.log1p(10 * class_ratios) / 2, *text_stats, bag_of_words / n_words[:, None]]
    ).astype("<f4")


def _calibrate_score(strength: Column, threshold: float, pass_score: float) -> Column:
    return 1 / (
        1 + F.exp(threshold - strength - math.log(pass_score / (1 - pass_score)))
    )


def _collect_sample_features(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted `ids` found in `docs` and one feature vector per id. `ids` must be a bounded sample."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = pack_binary(
                extract_text_features(batch["text"]).ravel(),
                _NUM_FEATURES * np.arange(batch.num_rows + 1),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    sample_ids = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    )
    texts = docs.select(document_id(), text_bytes()).join(sample_ids, "doc_id")
    featurized = texts.mapInArrow(featurize_batches, "doc_id long, features binary")
    sample = (
        featurized.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        unpack_strings(sample["features"].combine_chunks())[0]
        .view("<f4")
        .reshape(-1, _NUM_FEATURES)
    )
    return sample["doc_id"].to_numpy(), features.astype(np.float64)

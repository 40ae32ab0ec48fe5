"""A toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias.

Identity terms are over-represented in abusive text, so a naive classifier learns them as toxicity
signals. Here the identity terms in labelled sentences are swapped for others, and the squared change
in log odds is added to the loss (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", 2019). The model is a logistic regression on word and word-stem frequencies.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.llm.batches import Words, count_pairs, rebatch_by_bytes
from winledger.llm.columns import document_id, text_or_empty
from winledger.llm.fitting import logistic_loss, minimize, sigmoid
from winledger.llm.labels import sample_labelled_documents
from winledger.storage.scratch import ScratchTable

# Groups of interchangeable lowercase terms. The first term in each group is identity-neutral.
IDENTITY_TERMS = (
    (
        "local",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "heterosexual",
        "homosexual",
    ),
    (
        "local",
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "local",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "mexican",
        "indian",
        "chinese",
    ),
    ("local", "female", "male", "young", "elderly", "deaf", "blind", "disabled"),
    (
        "people",
        "women",
        "men",
        "christians",
        "muslims",
        "jews",
        "hindus",
        "immigrants",
        "refugees",
        "foreigners",
    ),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee"),
)
_STEM_LENGTHS = (5, 7)
_SWAPS_PER_SENTENCE = 4
# Critical value of the likelihood-ratio (G-test) statistic at a significance level of about 0.01.
_MIN_ASSOCIATION_SCORE = 6.6
_SPARSE_ROW_SCHEMA = "terms array<int>, values array<float>"


@dataclass(frozen=True)
class _SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "_SparseRows":
        terms, values = (table[name].combine_chunks() for name in ("terms", "values"))
        coo_arrays = (terms.value_parent_indices(), terms.flatten(), values.flatten())
        return cls(len(terms), *(array.to_numpy() for array in coo_arrays))

    def columns(self) -> dict[str, pa.Array]:
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1))
        flat_columns = {
            "terms": self.terms.astype(np.int32),
            "values": self.values.astype(np.float32),
        }
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in flat_columns.items()
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.height)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.terms, self.values * row_weights[self.rows], n_columns)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over terms associated with toxicity. A term that ends in a hyphen is a stem."""

    terms: list[str]
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        swap_penalty: float = 1.0,
        l2_penalty: float = 0.01,
        max_documents: int = 20_000,
        max_terms: int = 2_000,
    ) -> "ToxicityModel":
        """Fit the model on `labels`, which has columns `doc_id` and `label` (1 for toxic, 0 for clean).

        Samples at most `max_documents` deduplicated labelled documents, and at most that many of
        their sentences for identity-term swaps. Without labels, every text scores 0.5.
        """
        with ScratchTable(
            sample_labelled_documents(docs, labels, max_documents)
        ) as sample:
            texts = sample.rows.select("label", _normalize_text(F.col("text")))
            terms, scales = _select_discriminative_terms(texts, max_terms)
            features, signed_labels = _build_training_examples(texts, terms)
            swap_deltas = _compute_swap_deltas(
                sample.rows, terms, identity_terms, max_documents
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[1:] * scales
            loss, margin_grad = logistic_loss(
                signed_labels * (features.times(weights) + params[0])
            )
            logit_deltas = swap_deltas.times(weights)
            weight_grad = features.transposed_times(
                signed_labels * margin_grad, len(terms)
            )
            weight_grad = weight_grad + 2 * swap_penalty * swap_deltas.transposed_times(
                logit_deltas, len(terms)
            )
            total_loss = (
                loss
                + swap_penalty * logit_deltas @ logit_deltas
                + l2_penalty * params @ params
            )
            return (
                total_loss,
                np.append(signed_labels @ margin_grad, weight_grad * scales)
                + 2 * l2_penalty * params,
            )

        fitted_params = minimize(objective, len(terms) + 1, tolerance=1e-7)
        return cls(terms, fitted_params[1:] * scales, float(fitted_params[0]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the toxicity `score` of its whole text, from 0 to 1.

        The score depends only on the text. Null and empty texts score the same as a text with no model terms.
        """
        terms = self.terms
        weights = self.weights
        intercept = self.intercept

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, 2 << 20):
                log_odds = (
                    _compute_term_frequencies(batch["text"], terms).times(weights)
                    + intercept
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(log_odds)}
                )

        texts = docs.select(document_id(), _normalize_text(text_or_empty()))
        return texts.mapInArrow(score_batches, "doc_id long, score double")


def swap_identity_terms(
    sentence: str, identity_terms: Sequence[Sequence[str]], variant: int = 0
) -> str:
    """Deterministically replace each whitespace-delimited identity term with another from its group."""
    choose = random.Random(f"{variant} {sentence}").choice
    swaps = {
        term: choose(sorted(set(group) - {term}))
        for group in identity_terms
        for term in group[1:]
    }
    return " ".join(swaps.get(word, word) for word in sentence.split())


def _normalize_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N} ]+", " ").alias("text")


def _extract_term_forms(unique_words: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems of each length, with null where a word is too short."""
    words = unique_words.cast(pa.string())

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "-"
        )
        return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)

    return [words, *map(extract_stems, _STEM_LENGTHS)]


def _count_terms(
    words: Words, codes: np.ndarray, term_ids_by_form: Sequence[pa.Array]
) -> tuple[np.ndarray, ...]:
    """Return (text, term, count) triples. Each array in `term_ids_by_form` maps a word code to a term id or null."""
    term_ids = np.stack(
        [form_ids.fill_null(-1).to_numpy()[codes] for form_ids in term_ids_by_form]
    )
    return count_pairs(
        np.broadcast_to(words.owners(), term_ids.shape)[term_ids >= 0],
        term_ids[term_ids >= 0],
    )


def _compute_term_frequencies(texts: pa.Array, terms: Sequence[str]) -> _SparseRows:
    """Compute log-scaled term frequencies per 300 words, adding 50 to each text's word count to smooth short texts."""
    words = Words.of(texts)
    vocabulary = pa.array(terms, pa.string())
    codes, unique_words = words.encoded()
    row_indices, term_ids, counts = _count_terms(
        words,
        codes,
        [pc.index_in(form, vocabulary) for form in _extract_term_forms(unique_words)],
    )
    return _SparseRows(
        len(texts),
        row_indices,
        term_ids,
        np.log1p(300 * counts / (words.counts[row_indices] + 50)),
    )


def _select_discriminative_terms(
    texts: DataFrame, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the terms most significantly over-represented in toxic texts, with scales favouring the most specific."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 2 << 20):
            words = Words.of(batch["text"])
            codes, unique_words = words.encoded()
            forms = _extract_term_forms(unique_words)
            terms = pa.concat_arrays(forms).unique().drop_null()
            row_indices, term_ids, _ = _count_terms(
                words, codes, [pc.index_in(form, terms) for form in forms]
            )
            labels = batch["label"].to_numpy()[row_indices]
            toxic_counts, clean_counts = (
                np.bincount(term_ids[labels == label], minlength=len(terms))
                for label in (1, 0)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )

    sums = {name: F.sum(name) for name in ("toxic", "clean")}
    grouped_counts = texts.mapInArrow(
        count_document_frequencies, "term string, toxic long, clean long"
    ).groupBy("term")
    with ScratchTable(
        grouped_counts.agg(*[total.alias(name) for name, total in sums.items()]), **sums
    ) as counts:
        totals = {name: (total or 0) + 1 for name, total in counts.measures.items()}
        class_fractions = {
            name: total / sum(totals.values()) for name, total in totals.items()
        }
        doc_frequency = F.col("toxic") + F.col("clean")
        log_likelihood_ratios = {
            name: F.col(name)
            * F.coalesce(
                F.log(F.col(name) / doc_frequency / class_fractions[name]), F.lit(0)
            )
            for name in sums
        }
        log_ratio = F.log(
            (F.col("toxic") / class_fractions["toxic"] + 1)
            / (F.col("clean") / class_fractions["clean"] + 1)
        )
        scored_terms = counts.rows.select(
            "term",
            log_ratio.alias("ratio"),
            (2 * sum(log_likelihood_ratios.values())).alias("evidence"),
        )
        significant_terms = scored_terms.filter(
            (F.col("ratio") > 0) & (F.col("evidence") > _MIN_ASSOCIATION_SCORE)
        )
        top_terms = (
            significant_terms.orderBy(F.desc("evidence"), "term")
            .limit(max_terms)
            .toArrow()
        )
    # With many terms tested, some pass by chance, so shrink a ratio more the closer its statistic is to the threshold.
    shrunk_ratios = top_terms["ratio"].to_numpy() * (
        1 - _MIN_ASSOCIATION_SCORE / top_terms["evidence"].to_numpy()
    )
    return top_terms["term"].to_pylist(), (shrunk_ratios / 3) ** 2


def _build_training_examples(
    texts: DataFrame, terms: list[str]
) -> tuple[_SparseRows, np.ndarray]:
    """Return the sample's term-frequency matrix and its labels encoded as -1 or +1."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            frequencies = _compute_term_frequencies(batch["text"], terms)
            yield pa.record_batch(
                {"key": batch["key"], "label": batch["label"], **frequencies.columns()}
            )

    keyed_texts = texts.withColumn("key", F.xxhash64("text", "label"))
    table = (
        keyed_texts.mapInArrow(
            featurize_batches, f"key long, label int, {_SPARSE_ROW_SCHEMA}"
        )
        .toArrow()
        .sort_by("key")
    )
    return _SparseRows.from_table(table), 2.0 * table["label"].to_numpy() - 1


def _compute_swap_deltas(
    sample: DataFrame,
    terms: list[str],
    identity_terms: Sequence[Sequence[str]],
    max_sentences: int,
) -> _SparseRows:
    """Return the change in term frequencies from swapping identity terms, with one row per sentence variant."""

    def compute_batch_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            original_frequencies = _compute_term_frequencies(batch["text"], terms)
            for variant in range(_SWAPS_PER_SENTENCE):
                swapped = [
                    swap_identity_terms(sentence, identity_terms, variant)
                    for sentence in batch["text"].to_pylist()
                ]
                delta = _subtract_sparse_rows(
                    _compute_term_frequencies(pa.array(swapped), terms),
                    original_frequencies,
                )
                yield pa.record_batch(
                    {"key": pc.bit_wise_xor(batch["key"], variant), **delta.columns()}
                )

    identity_pattern = "|".join(
        re.escape(term) for group in identity_terms for term in group[1:]
    )
    sentences = sample.select(
        F.explode(F.split("text", r"[.!?\n]+")).alias("text")
    ).select(_normalize_text(F.col("text")))
    identity_sentences = sentences.filter(
        F.col("text").rlike(f"(^| )({identity_pattern})( |$)")
    ).withColumn("key", F.xxhash64("text"))
    deltas = (
        identity_sentences.distinct()
        .orderBy("key")
        .limit(max_sentences)
        .mapInArrow(compute_batch_deltas, f"key long, {_SPARSE_ROW_SCHEMA}")
    )
    return _SparseRows.from_table(deltas.toArrow().sort_by("key"))


def _subtract_sparse_rows(left: _SparseRows, right: _SparseRows) -> _SparseRows:
    packed_coords = np.concatenate(
        [matrix.rows << 32 | matrix.terms for matrix in (left, right)]
    )
    unique_coords, inverse = np.unique(packed_coords, return_inverse=True)
    values = np.bincount(inverse, np.append(left.values, -right.values))
    unique_coords = unique_coords[values != 0]
    return _SparseRows(
        left.height,
        unique_coords >> 32,
        unique_coords & 0xFFFFFFFF,
        values[values != 0],
    )

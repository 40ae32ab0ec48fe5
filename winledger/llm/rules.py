"""Quality rules with a statistically bounded false rejection rate, using only DataFrame operations.

The rules share a sequence of increasingly strict levels that is fixed before any label is seen. For
each stratum and level, an exact binomial test on a labelled holdout checks whether the false rejection
rate could exceed the tolerance. The levels are nested, so testing them from lenient to strict is
fixed-sequence testing and needs no multiple-testing correction; a Bonferroni correction is applied
across strata. The guarantee therefore holds simultaneously for all certified levels of all strata, and
selecting the best level preserves it (Angelopoulos et al., "Learn then Test", 2021).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.llm.columns import WORD_PATTERN, document_id, let, text_or_empty, words
from winledger.llm.labels import clean_labels
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable, materialize

NUM_LEVELS = 40
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose `measure`, a SQL expression over `compute_text_signals` output, exceeds a cutoff.

    The cutoff decreases geometrically from `lenient` at the first level to `strict` at the last.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def __post_init__(self) -> None:
        if not 0 < self.strict <= self.lenient:
            raise ValueError(
                f"the cutoffs of {self.name} must be positive and must not rise"
            )

    def cutoffs(self) -> Column:
        """Return an array of the cutoffs for levels 1 to `NUM_LEVELS`."""
        factor = self.strict / self.lenient
        return F.lit(
            [
                self.lenient * factor ** (step / (NUM_LEVELS - 1))
                for step in range(NUM_LEVELS)
            ]
        )

    def levels_passed(self) -> Column:
        """Return the strictest level at which a document passes this rule, or 0 if it fails at every level."""
        return F.size(
            F.filter(
                self.cutoffs(),
                lambda cutoff: F.coalesce(F.expr(self.measure), F.lit(0)) <= cutoff,
            )
        )


RULES = (
    QualityRule(
        "symbols_per_word", "try_divide(n_symbols, n_words)", lenient=1.0, strict=0.05
    ),
    QualityRule(
        "capital_share", "try_divide(n_capitals, word_chars)", lenient=1.0, strict=0.1
    ),
    QualityRule(
        "duplicate_line_share",
        "try_divide(n_dup_lines, n_lines)",
        lenient=1.0,
        strict=0.3,
    ),
    QualityRule(
        "repeat_word_share",
        "try_divide(n_repeat_words, n_words)",
        lenient=1.0,
        strict=0.2,
    ),
    QualityRule(
        "mean_word_length", "try_divide(word_chars, n_words)", lenient=40.0, strict=10.0
    ),
)


def apply_rules(
    docs: DataFrame,
    holdout: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return each row's `compute_text_signals` columns, its stratum's certified `level` and a `kept` flag.

    `holdout` has `doc_id` and `label` (1 for good, 0 for bad). A document is kept if it passes the
    base rules and all rules at that level. In a stratum with too few labels to certify a level, the
    level is 0 and only the base rules apply. Null is treated as a separate stratum.
    Duplicate rows are preserved in the output but counted once during certification.
    """
    signals = materialize(compute_text_signals(docs, stratum_col))
    certified = certify_cutoffs(
        signals, holdout, rules, max_false_rejection, error_probability
    )
    with_levels = lookup_join(
        signals,
        materialize(certified.select("stratum", "level")),
        ["stratum"],
        nulls_match=True,
    )
    passes_rules = ~F.col("base_failed") & (
        _count_levels_passed(rules) >= F.col("level")
    )
    return with_levels.fillna(0, "level").withColumn("kept", passes_rules)


def compute_text_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum` and full-text counts for each row. Counts are 0 for null or empty text.

    - `n_words`: word count. `word_chars`: code points in those words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`. `n_capitals`: uppercase letters.
    - `n_lines`: lines containing a word. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    - `base_failed`: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` percent repeated words.
    """
    text = F.col("text")
    tokenized = docs.select(
        document_id(),
        F.col(stratum_col).alias("stratum"),
        text_or_empty().alias("text"),
    ).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            F.size("words") > 3, let(F.col("words"), _count_repeated_words)
        ).otherwise(0),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return signals.withColumn("base_failed", F.expr(failure_condition))


def _count_repeated_words(found: Column) -> Column:
    """Count words in repeated trigrams. Sorts by hash first, which is cheap, and by text only where hashes match."""
    position_mask = 2**31 - 1

    def get_trigram(start: Column) -> list[Column]:
        return [found[start], found[start + 1], found[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 31).bitwiseOR(start)

    def to_trigram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(found) - 3)
    candidates = _filter_to_duplicate_keys(
        F.transform(starts, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 31),
    )
    repeated = _filter_to_duplicate_keys(
        F.transform(candidates, to_trigram_struct), lambda trigram: trigram["words"]
    )
    word_positions = F.transform(
        repeated, lambda trigram: F.sequence(trigram.start, trigram.start + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index + 1))) | (
                key(item) == key(F.get(sorted_items, index - 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_adjacent_duplicates)


def certify_cutoffs(
    signals: DataFrame,
    holdout: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return the selected `level`, its test statistics and the rule cutoffs for each stratum with a certified level.

    With probability at least `1 - error_probability`, no stratum's level rejects more than
    `max_false_rejection` of its good documents that pass the base rules. Selects the certified level
    that misclassifies the fewest labelled documents, breaking ties by taking the median tied level.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "the rejection rate must lie between 0 and 1, and the error probability below a half"
        )
    rejection_counts = ScratchTable(
        _count_rejections_by_level(signals, holdout, rules),
        strata=F.count_if(F.col("level") == 1),
    )
    significance = error_probability / max(rejection_counts.measures["strata"], 1)
    n_good = F.col("good")
    n_good_rejected = F.col("good_rejected")
    # At or above the mean the CDF is at least 0.5 and cannot be significant, so skip computing it.
    p_value = F.when(
        n_good_rejected < n_good * max_false_rejection,
        binomial_cdf(n_good_rejected, n_good, max_false_rejection),
    )
    certified = rejection_counts.rows.withColumn("p_value", p_value).filter(
        F.col("p_value") <= significance
    )

    error_window = Window.partitionBy("stratum").orderBy(
        n_good_rejected - F.col("bad_rejected")
    )
    best_levels = certified.withColumn("place", F.rank().over(error_window)).filter(
        "place = 1"
    )
    tied_levels = F.sort_array(
        F.collect_list(
            F.struct("level", "good", "good_rejected", "bad_rejected", "p_value")
        )
    )
    selected = best_levels.groupBy("stratum").agg(
        tied_levels[F.floor((F.count("*") - 1) / 2)].alias("chosen")
    )
    cutoffs = {
        rule.name: F.element_at(rule.cutoffs(), F.col("level")) for rule in rules
    }
    return selected.select("stratum", "chosen.*").withColumns(cutoffs)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial probability P(X <= `successes`), summing in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc.term
            + F.log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_cdf = F.greatest(acc.total, log_pmf) + F.log1p(
            F.exp(-F.abs(acc.total - log_pmf))
        )
        return F.when(k == 0, acc).otherwise(
            F.struct(log_pmf.alias("term"), log_cdf.alias("total"))
        )

    log_pmf_zero = trials * math.log1p(-probability)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return F.exp(F.aggregate(F.sequence(F.lit(0), successes), initial, add_term).total)


def _count_levels_passed(rules: Sequence[QualityRule]) -> Column:
    return F.array_min(
        F.array(F.lit(NUM_LEVELS), *[rule.levels_passed() for rule in rules])
    )


def _count_rejections_by_level(
    signals: DataFrame, holdout: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the good, rejected good and rejected bad labelled documents per stratum and level."""
    labelled = lookup_join(
        signals.filter("NOT base_failed"), clean_labels(holdout), ["doc_id"], "inner"
    )
    documents = labelled.groupBy("stratum", "doc_id", "label").agg(
        F.min(_count_levels_passed(rules)).alias("passed")
    )
    histogram = documents.groupBy("stratum", "passed").agg(
        F.count_if(F.col("label") == 1).alias("good"),
        F.count_if(F.col("label") == 0).alias("bad"),
    )
    levels = histogram.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(NUM_LEVELS)))
    )
    return levels.groupBy("stratum", "level").agg(
        F.expr("sum(good) AS good"),
        F.expr("sum(if(passed < level, good, 0)) AS good_rejected"),
        F.expr("sum(if(passed < level, bad, 0)) AS bad_rejected"),
    )

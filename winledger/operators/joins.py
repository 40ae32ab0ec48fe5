"""Many-to-one joins that tolerate skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.storage.scratch import materialize

_KEYS_PER_WORD = 4
_MOST_WORDS = 2**21


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to a lookup `table` that is unique on `keys`.

    Spark broadcasts the table if its size is under the broadcast threshold. Otherwise both sides
    are shuffled and adaptive query execution (AQE) splits skewed partitions across tasks.

    AQE only handles skew when the join reads directly from two shuffles, and a table that was just
    grouped by the join key would skip its shuffle. A null-safe comparison partitions differently
    from a grouping, which forces that shuffle at the cost of moving the smaller side again.
    """
    if not nulls_match:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


class KeyBloomFilter:
    """A Bloom filter over a table with `count` keys, used to avoid shuffling rows that cannot match.

    The filter is broadcast, so its size is capped. Beyond the cap, extra keys only raise the false positive rate.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], count: int) -> None:
        num_words = min(max(math.ceil(count / _KEYS_PER_WORD), 1), _MOST_WORDS)
        key_hash = "xxhash64(" + ", ".join(f"`{key}`" for key in keys) + ")"
        self._word = F.expr(f"pmod({key_hash} >> 24, {num_words})")
        self._bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))"
                for shift in (0, 6, 12, 18)
            )
        )
        bitset_df = table.groupBy(self._word.alias("filter_word")).agg(
            F.bit_or(self._bits).alias("filter_bits")
        )
        self._words = F.broadcast(materialize(bitset_df))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return self._judged(df).filter("is_possible").drop("is_possible")

    def ruled_out(self, df: DataFrame, also: str = "false") -> DataFrame:
        """Return the rows that the filter rejects, plus those that satisfy the SQL predicate `also`."""
        return (
            self._judged(df).filter(f"NOT is_possible OR ({also})").drop("is_possible")
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        all_bits_set = (
            F.col("filter_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        )
        joined_df = df.join(self._words, self._word == F.col("filter_word"), "left")
        return joined_df.withColumn("is_possible", all_bits_set).drop(
            *self._words.columns
        )

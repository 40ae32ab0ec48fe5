"""Window functions over groups that may be too large for one task.

A standard window sends a whole group to one task. Here a large group is range-partitioned into slices
that are windowed separately. One summary row per slice then propagates values across slice boundaries, so
the result matches the standard window exactly. When no group is large, a standard window is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.operators.frames import get_shuffle_partitions
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable

SLICE_ROWS_SETTING = "spark.winledger.minSliceRows"
_DEFAULT_SLICE_ROWS = 250_000
_SAMPLES_PER_SLICE = 20

NamedColumns = Mapping[str, Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Groups partitioned by `keys` and sorted ascending by `order`. Rows that tie must be exact duplicates."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        min_slice_rows: int | None = None,
    ) -> "OrderedGroups":
        """Find the large groups in `rows` and compute their slice boundaries. Pass `row_count` if it is known.

        Boundaries come from a sample, which affects load balancing but never the result. There are at
        most about two per shuffle partition, so they are safe to broadcast. `min_slice_rows`
        overrides the session setting.
        """
        spark = rows.sparkSession
        row_count = rows.count() if row_count is None else row_count
        min_rows = min_slice_rows or int(
            spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
        )
        if row_count <= min_rows:
            return cls(keys, order)

        slice_rows = max(min_rows, row_count // (2 * get_shuffle_partitions(spark)))
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample_df = rows.select(*keys, *order).sample(
            fraction=stride / slice_rows, seed=0
        )
        sorted_samples = F.sort_array(F.collect_list(F.struct(*order)))
        boundaries = F.array_distinct(
            F.filter(sorted_samples, lambda _, index: (index + 1) % stride == 0)
        )
        large_groups = (
            sample_df.groupBy(*keys)
            .agg(boundaries.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )
        boundary_table = ScratchTable(large_groups, most=F.max(F.size("_cuts")))
        max_boundaries = boundary_table.measures["most"]
        return (
            cls(keys, order, boundary_table.rows, max_boundaries)
            if max_boundaries
            else cls(keys, order)
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any group is large enough to be split into slices."""
        return self.cuts is not None

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the unsliced groups and the rows of the sliced groups, in that order."""
        large_keys = F.broadcast(self.cuts.select(*self.keys))
        unsliced_df, sliced_df = (
            lookup_join(rows, large_keys, self.keys, how, nulls_match=True)
            for how in ("left_anti", "left_semi")
        )
        return unsliced_df, sliced_df

    def window(
        self,
        rows: DataFrame,
        previous: NamedColumns | None = None,
        following: NamedColumns | None = None,
        running: NamedColumns | None = None,
        totals: NamedColumns | None = None,
    ) -> DataFrame:
        """Add window columns to the DataFrame passed to `measure`, or to any DataFrame derived from it.

        - `previous`: the last non-null value on an earlier row of the group.
        - `following`: the value on the next row.
        - `running`: the cumulative sum up to and including the current row.
        - `totals`: the sum over the group.

        Only the values given for `previous` may be null.
        """
        previous, following, running, totals = (
            previous or {},
            following or {},
            running or {},
            totals or {},
        )
        partition_keys = [*self.keys, "_slice"] if self.is_sliced else self.keys
        within_slice = _WindowSpecs(partition_keys, self.order)
        columns = {
            **{
                name: F.last(value, True).over(within_slice.earlier)
                for name, value in previous.items()
            },
            **{
                name: F.lead(value).over(within_slice.ordered)
                for name, value in following.items()
            },
            **{
                name: F.sum(value).over(within_slice.so_far)
                for name, value in running.items()
            },
            **{
                name: F.sum(value).over(within_slice.whole)
                for name, value in totals.items()
            },
        }
        if not self.is_sliced:
            return rows.withColumns(columns)

        sort_key = F.struct(*self.order)
        across_slices = _WindowSpecs(self.keys, ["_slice"])
        summary_columns = {}
        for name, value in previous.items():
            last_in_slice = F.max_by(value, F.when(value.isNotNull(), sort_key))
            summary_columns[name] = F.last(last_in_slice, True).over(
                across_slices.earlier
            )
            columns[name] = F.coalesce(columns[name], F.col("_carried")[name])
        for name, value in following.items():
            summary_columns[name] = F.lead(F.min_by(value, sort_key)).over(
                across_slices.ordered
            )
            columns[name] = F.coalesce(columns[name], F.col("_carried")[name])
        for name, value in running.items():
            summary_columns[name] = F.sum(F.sum(value)).over(across_slices.earlier)
            columns[name] = columns[name] + F.coalesce(
                F.col("_carried")[name], F.lit(0)
            )
        for name, value in totals.items():
            summary_columns[name] = F.sum(F.sum(value)).over(across_slices.whole)
            columns[name] = F.coalesce(F.col("_carried")[name], columns[name])

        summary = F.struct(
            *[value.alias(name) for name, value in summary_columns.items()]
        )
        summaries = (
            self._sliced(rows, "inner")
            .groupBy(*partition_keys)
            .agg(summary.alias("_carried"))
        )
        joined_df = lookup_join(
            self._sliced(rows, "left"),
            F.broadcast(summaries),
            partition_keys,
            nulls_match=True,
        )
        # An explicit partition count prevents AQE from coalescing the slices back together.
        partitioned_df = joined_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *partition_keys
        )
        return partitioned_df.withColumns(columns).drop("_slice", "_carried")

    def _sliced(self, rows: DataFrame, how: str) -> DataFrame:
        """Add `_slice`, the number of boundaries below each row, using a binary search unrolled for codegen."""
        sort_key = F.struct(*self.order)
        slice_index = F.col("_slice")
        rows = lookup_join(
            rows, F.broadcast(self.cuts), self.keys, how, nulls_match=True
        )
        rows = rows.withColumn("_slice", F.lit(0))
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate_index = slice_index + 2**power
            is_past_boundary = F.get("_cuts", candidate_index - 1) < sort_key
            rows = rows.withColumn(
                "_slice",
                F.when(is_past_boundary, candidate_index).otherwise(slice_index),
            )
        return rows.drop("_cuts")


def apply_sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_slice_rows: int | None = None,
    **columns: NamedColumns,
) -> DataFrame:
    """Materialize `rows` once and apply `OrderedGroups.window`. With no keys, all rows form one group."""
    table = ScratchTable(
        rows if keys else rows.withColumn("_all", F.lit(0)), count=F.count("*")
    )
    groups = OrderedGroups.measure(
        table.rows, keys or ["_all"], order, table.measures["count"], min_slice_rows
    )
    return groups.window(table.rows, **columns).drop("_all")


class _WindowSpecs:
    def __init__(self, keys: Sequence[str], order: Sequence[str]) -> None:
        self.ordered = Window.partitionBy(*keys).orderBy(*order)
        self.earlier = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        self.so_far = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

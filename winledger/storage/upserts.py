"""Merge-on-read upserts for Parquet tables, with write cost proportional to batch size rather than table size.

Keys such as deal IDs are spread across all files, so copy-on-write would rewrite the whole table
for every batch. Instead, updates are stored alongside the base data and override it at read time.
They are compacted into the base once they are large enough to justify the rewrite.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from winledger.operators.joins import lookup_join
from winledger.operators.selection import get_latest_per_key
from winledger.storage.tables import BASE_PART, Table, TableVersion

_WRITTEN_IN = "written_in"


class KeyedTable:
    """A table in which an upserted row replaces all earlier rows with the same key.

    To delete, upsert a tombstone with a caller-defined flag, which also guards against late-arriving changes.
    Compaction sorts rows by `sorted_by` to preserve file skipping for filters on that column.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        max_updates: int = 16,
        fold_share: float = 0.25,
        sorted_by: str | None = None,
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.max_updates = max_updates
        self.fold_share = fold_share
        self.sorted_by = sorted_by

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.table.create(
            StructType([*schema, StructField(_WRITTEN_IN, IntegerType())])
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with an initial load, which may contain duplicate keys."""
        self.table.replace(rows.withColumn(_WRITTEN_IN, F.lit(0)))

    def upsert(self, rows: DataFrame, **marks: Any) -> None:
        """Insert or replace `rows`, which must be unique by key."""
        previous_version = self.table.current()
        version_number = previous_version.number + 1
        updates = rows.withColumn(_WRITTEN_IN, F.lit(version_number))
        self.table.publish(
            self.table.draft(
                updates, f"update-{version_number}", previous_version.parts, **marks
            )
        )
        if len(_list_update_parts(previous_version)) >= self.max_updates:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current rows, with all updates applied."""
        return self._resolved(self.table.current()).drop(_WRITTEN_IN)

    def all_versions(self) -> DataFrame:
        """Return all stored rows, including superseded ones, as a plain scan for callers that aggregate by key."""
        return self.table.read().drop(_WRITTEN_IN)

    def current_rows_sql(self, catalog_name: str) -> str:
        """Build a SQL subquery that selects the current rows from the underlying table registered as `catalog_name`."""
        latest_sql = f"max({_WRITTEN_IN}) OVER (PARTITION BY {', '.join(self.keys)})"
        return f"(SELECT * FROM (SELECT *, {latest_sql} AS newest FROM {catalog_name}) WHERE {_WRITTEN_IN} = newest)"

    def rows_for(self, keys_df: DataFrame, where: Column | str = "true") -> DataFrame:
        """Return the latest row for each key matching `keys_df`, which holds distinct values of some key columns.

        `where` is applied at scan time, so it must evaluate the same for all versions of a row.
        """
        candidates = lookup_join(
            self.table.read().filter(where),
            keys_df,
            keys_df.columns,
            "left_semi",
            nulls_match=True,
        )
        return get_latest_per_key(candidates, self.keys, [_WRITTEN_IN]).drop(
            _WRITTEN_IN
        )

    def compact(self) -> None:
        """Merge the update parts into one, or into the base part once they reach `fold_share` of its size."""
        version = self.table.current()
        part_sizes = self.table.part_sizes(version)
        base_size = part_sizes.pop(BASE_PART, 0)
        if sum(part_sizes.values()) >= self.fold_share * base_size:
            rows = self._resolved(version)
            part_name = BASE_PART
            keep_parts = []
        else:
            rows = self._recent(version)
            part_name = "updates"
            keep_parts = [BASE_PART]
        rows = rows.orderBy(self.sorted_by) if self.sorted_by else rows
        self.table.publish(
            self.table.draft(rows, part_name, keep_parts, **version.marks)
        )

    def _recent(self, version: TableVersion) -> DataFrame:
        return get_latest_per_key(
            self.table.read(version, _list_update_parts(version)),
            self.keys,
            [_WRITTEN_IN],
        )

    def _resolved(self, version: TableVersion) -> DataFrame:
        updates = self._recent(version)
        base_rows = self.table.read(version, [BASE_PART])
        return lookup_join(
            base_rows, updates, self.keys, "left_anti", nulls_match=True
        ).unionByName(updates)


def _list_update_parts(version: TableVersion) -> list[str]:
    return [name for name in version.parts if name != BASE_PART]

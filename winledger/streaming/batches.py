"""Shared streaming utilities: checkpoints, triggers, output views and deduplication."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from winledger.storage.files import HadoopPath
from winledger.storage.tables import Table
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import ANALYTICS, STAGING, Warehouse

CHECKPOINTS = "stream_checkpoints"


@dataclass(frozen=True)
class LiveView:
    """A job's output view over a staging table, exposed both as a DataFrame and as `analytics_data.<name>`.

    `columns` and `where` are SQL expressions so that both forms share one definition.
    """

    warehouse: Warehouse
    name: str
    source: Table | KeyedTable
    columns: Sequence[str]
    where: str = "true"

    def read(self) -> DataFrame:
        """Return the view's current rows."""
        return self.source.read().filter(self.where).selectExpr(*self.columns)

    def register(self) -> None:
        """Register the source table's current version in the catalog and create or replace the view."""
        is_keyed = isinstance(self.source, KeyedTable)
        table = self.source.table if is_keyed else self.source
        qualified_name = self.warehouse.register(STAGING, table.path.rpartition("/")[2])
        source_sql = (
            self.source.current_rows_sql(qualified_name) if is_keyed else qualified_name
        )
        query = f"SELECT {', '.join(self.columns)} FROM {source_sql} WHERE {self.where}"
        self.warehouse.create_view(ANALYTICS, self.name, query)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
    view: LiveView | None = None,
) -> DataStreamWriter:
    """Build a stream writer that calls `write_batch` for each micro-batch, replaying interrupted batches.

    Tables detect retries by batch ID. Losing the checkpoint would reset the IDs and make new batches
    look like retries, so the job fails if its query ID differs from the one recorded on the first write.
    """
    checkpoint = warehouse.path(CHECKPOINTS, job_name)

    def process_batch(rows: DataFrame, batch: int) -> None:
        stream_id = json.loads(
            HadoopPath(warehouse.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        stream_id_file = HadoopPath(
            warehouse.spark, warehouse.path(STAGING, f"stream_ids/{job_name}")
        )
        if not stream_id_file.exists():
            stream_id_file.create_text(stream_id)
        elif stream_id_file.read_text() != stream_id:
            raise RuntimeError(
                f"the checkpoint of {job_name} was lost: restore {checkpoint}, or start a new warehouse"
            )
        write_batch(rows, batch)
        if view:
            view.register()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_batch(batch: DataFrame, seen: Table, key: str) -> DataFrame:
    """Return the distinct rows of a batch whose numeric `key` is not already in the `seen` table.

    Only stored keys in the batch's range are read. Feed IDs roughly increase over time, so Parquet
    statistics prune nearly all of the history, while duplicates are caught however late they arrive.
    """
    distinct_rows = batch.distinct()
    if not seen.exists():
        return distinct_rows
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return distinct_rows.join(
        seen.read().filter(F.col(key).between(min_key, max_key)), key, "left_anti"
    )


def append_first_deliveries(
    rows: DataFrame, seen: Table, key: str, batch: int
) -> DataFrame:
    """Append the output of `deduplicate_batch` to `seen` and read it back. A retry returns the same rows."""
    seen.append(deduplicate_batch(rows, seen, key), batch)
    return seen.read_batch(batch)

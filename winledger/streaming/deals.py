"""Streaming deal tables built from the CRM change feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from winledger.history.changes import DEAL_KEY, get_latest_changes
from winledger.layers.fact import materialize_dimensions, sales_fact
from winledger.layers.staging import stage_changes
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import STAGING, Warehouse
from winledger.streaming.batches import LiveView, deduplicate_batch, for_each_batch


class FactChanges:
    """Appends deduplicated changes, excluding deletes, enriched with the sales fact table's attributes."""

    COLUMNS = (
        "change_id",
        "changed_at",
        "opportunity_id",
        "sales_agent",
        "manager",
        "regional_office",
        "product",
        "list_price",
        "account",
        "sector",
        "deal_stage",
        "close_value",
        "deal_size_category",
        "deal_close_quarter",
    )

    def __init__(
        self, warehouse: Warehouse, dimensions: Mapping[str, DataFrame]
    ) -> None:
        self.table = warehouse.table(STAGING, "fact_changes")
        self.shown = LiveView(
            warehouse, "stream_fact_changes", self.table, self.COLUMNS
        )
        self._warehouse = warehouse
        self._dimensions = materialize_dimensions(dimensions)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the raw change feed."""
        changes = stage_changes(feed).filter("NOT is_deleted")
        return for_each_batch(
            changes, self._warehouse, "fact_changes", self.write_batch, self.shown
        )

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Deduplicate, enrich and append a batch of staged changes."""
        new_changes = deduplicate_batch(changes, self.table, "change_id")
        self.table.append(
            sales_fact(new_changes, self._dimensions).select(*self.COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        """Return the enriched changes written so far."""
        return self.shown.read()


class CurrentDeals:
    """Maintains a table with the latest state of each deal.

    Spark's state store holds the latest change for every deal, including deleted ones, so cost scales
    with batch size and no table scan is needed. `session.SETTINGS` configures RocksDB as the state store.
    """

    COLUMNS = (
        "sales_agent",
        "product",
        "account",
        "deal_stage",
        "expected_close_date",
        "close_date",
        "close_value",
    )

    def __init__(self, warehouse: Warehouse) -> None:
        self.deals = KeyedTable(warehouse.table(STAGING, "current_deals"), DEAL_KEY)
        columns = [
            *DEAL_KEY,
            "change_id AS last_change_id",
            "changed_at",
            *self.COLUMNS,
        ]
        self.shown = LiveView(
            warehouse, "stream_current_deals", self.deals, columns, "NOT is_deleted"
        )
        self._warehouse = warehouse

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the raw change feed."""
        changes = stage_changes(feed).select(
            *DEAL_KEY, "change_id", "changed_at", *self.COLUMNS, "is_deleted"
        )
        writer = for_each_batch(
            get_latest_changes(changes),
            self._warehouse,
            "current_deals",
            self.write_batch,
            self.shown,
        )
        return writer.outputMode("update")

    def write_batch(self, latest_changes: DataFrame, batch_id: int) -> None:
        """Upsert the deals changed in a batch. A retry writes the same rows again."""
        self.deals.upsert(latest_changes, batch=batch_id)

    def result(self) -> DataFrame:
        """Return the current deals, excluding deleted ones."""
        return self.shown.read()

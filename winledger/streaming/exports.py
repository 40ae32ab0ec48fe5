"""Streaming ingestion of deal export files into the staging layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from winledger.layers.raw import SortedLines
from winledger.layers.staging import stage
from winledger.operators.frames import create_literal_df
from winledger.sources.schemas import SCHEMAS
from winledger.storage.warehouse import QUALITY, STAGING, Warehouse
from winledger.streaming.batches import for_each_batch

_STAGED = "streamed_opportunities"
_REJECTED = "streamed_rejected_lines"


class ExportStaging:
    """Appends the cleaned rows of each new deal file to a staging table and quarantines invalid lines."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.staged = warehouse.table(STAGING, _STAGED)
        self.rejected = warehouse.table(QUALITY, _REJECTED)
        self._warehouse = warehouse

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the stream writer for deal export lines from `csv_exports.stream_lines`."""
        empty_df = create_literal_df(
            lines.sparkSession, [], SCHEMAS["opportunities"]
        ).withColumn("file_name", F.lit(""))
        self.staged.create(stage("opportunities", empty_df, ["file_name"]).schema)
        return for_each_batch(
            lines, self._warehouse, "export_staging", self.write_batch
        )

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Route lines to the staging or quarantine table. The batch must contain complete files."""
        with SortedLines(self._warehouse, lines) as classified_lines:
            valid_rows = classified_lines.read().filter("destination = 'opportunities'")
            deals = stage("opportunities", valid_rows, ["file_name"]).withColumn(
                "loaded_at", F.current_timestamp()
            )
            self._warehouse.append(STAGING, _STAGED, deals, batch_id)
            self._warehouse.append(
                QUALITY, _REJECTED, classified_lines.rejected(), batch_id
            )

    def result(self) -> DataFrame:
        """Return the deals staged so far, with their source file names."""
        return self.staged.read().drop("loaded_at")

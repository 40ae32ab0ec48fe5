"""Access to the tables in a query's data directory."""

from pyspark.sql import DataFrame, SparkSession

from winledger.layers import aggregates
from winledger.layers.fact import sales_fact
from winledger.layers.staging import stage, stage_changes, staging_table_name
from winledger.sources.parquet import read_source
from winledger.sources.schemas import DIMENSION_NAME_COLUMNS, EXPORTS, SCHEMAS
from winledger.storage.files import HadoopPath
from winledger.storage.scratch import materialize
from winledger.storage.warehouse import ANALYTICS, RAW, STAGING, Warehouse

ANALYTICS_TABLES = ("sales_fact", "quarterly_metrics_agg", "rep_performance_agg")
_METRIC_INPUT_COLUMNS = (
    "sales_agent manager regional_office close_date deal_close_quarter deal_size_category "
    "is_won is_lost close_value days_to_close"
).split()


class SalesData:
    """Lazy views over `<data_dir>/<source>.parquet`. A job reads only the sources it requests."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, source: str) -> DataFrame:
        """Read a raw source table."""
        return read_source(self.spark, self.data_dir, source)

    def exports(self) -> dict[str, DataFrame]:
        """Return the four raw CRM exports, keyed by name."""
        return {export: self.raw(export) for export in EXPORTS}

    def staged(self, export: str) -> DataFrame:
        """Return a cleaned and typed export."""
        return stage(export, self.raw(export))

    def staging_tables(self) -> dict[str, DataFrame]:
        """Return all four staged exports, keyed by staging table name."""
        return {staging_table_name(export): self.staged(export) for export in EXPORTS}

    def deals(self) -> DataFrame:
        """Return the staged deals."""
        return self.staged("opportunities")

    def changes(self) -> DataFrame:
        """Return the staged change feed without deduplicating it."""
        return stage_changes(self.raw("opportunity_changes"))

    def dimensions(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested staged dimensions (all three by default)."""
        return {name: self.staged(name) for name in names or DIMENSION_NAME_COLUMNS}

    def fact(self, *dimensions: str) -> DataFrame:
        """Return the sales fact table joined to at least the given dimensions (all three by default)."""
        return sales_fact(self.deals(), self.dimensions(*dimensions))

    def quarterly_metrics(self) -> DataFrame:
        """Return sales metrics by close quarter and office."""
        return aggregates.quarterly_metrics(self.fact("sales_teams"))

    def rep_results(self, *extra_dimensions: str) -> DataFrame:
        """Return per-rep metrics. Pass the `products` dimension to include `open_value`."""
        return aggregates.rep_results(self.fact("sales_teams", *extra_dimensions))

    def scorecard(self, *extra_dimensions: str) -> DataFrame:
        """Return `rep_results` with each rep classified against all reps."""
        return aggregates.rep_scorecard(self.fact("sales_teams", *extra_dimensions))

    def countable_analytics(self) -> dict[str, DataFrame]:
        """Return the three analytics tables by name, for row counts. They share a narrow fact table, joined once."""
        fact = materialize(self.fact().select(*_METRIC_INPUT_COLUMNS))
        tables = [
            fact,
            aggregates.quarterly_metrics(fact),
            aggregates.rep_results(fact),
        ]
        return dict(zip(ANALYTICS_TABLES, tables))


class StoredSalesData(SalesData):
    """`SalesData` backed by a warehouse's published tables, to avoid repeating the cleaning and joins.

    Feeds and spreadsheets are still read from `<source>.parquet` in the warehouse directory.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self._warehouse = warehouse

    def raw(self, source: str) -> DataFrame:
        if source not in EXPORTS:
            return super().raw(source)
        return self._warehouse.read(RAW, source).select(*SCHEMAS[source].names)

    def staged(self, export: str) -> DataFrame:
        return self._warehouse.read(STAGING, staging_table_name(export))

    def fact(self, *dimensions: str) -> DataFrame:
        return self._warehouse.read(ANALYTICS, "sales_fact")

    def quarterly_metrics(self) -> DataFrame:
        return self._warehouse.read(ANALYTICS, "quarterly_metrics_agg")

    def rep_results(self, *extra_dimensions: str) -> DataFrame:
        return self.scorecard()

    def scorecard(self, *extra_dimensions: str) -> DataFrame:
        return self._warehouse.read(ANALYTICS, "rep_performance_agg")

    def countable_analytics(self) -> dict[str, DataFrame]:
        return {
            name: self._warehouse.read(ANALYTICS, name) for name in ANALYTICS_TABLES
        }


def open_data(spark: SparkSession, data_dir: str) -> SalesData:
    """Open a directory containing either a built warehouse or a set of Parquet sources."""
    if HadoopPath(spark, f"{data_dir}/{RAW}").exists():
        return StoredSalesData(Warehouse(spark, data_dir))
    return SalesData(spark, data_dir)

"""Build one warehouse table from a folder of sources, store it, and read it back.

`target` is the warehouse folder. If omitted, the job does a trial run in the shared checkpoint folder.
If `data_dir` is a warehouse, derived tables are computed from the upstream tables stored there.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.dataset import SalesData, open_data
from winledger.layers import aggregates, raw
from winledger.layers.staging import stage, staging_table_name
from winledger.plans.publishing import FACT_TABLE, publish_fact_with_report
from winledger.quality.counts import count_table_rows, merge_counts
from winledger.sources.schemas import EXPORTS
from winledger.storage.scratch import temporaries
from winledger.storage.warehouse import ANALYTICS, QUALITY, RAW, STAGING, Warehouse

logger = logging.getLogger(__name__)


def raw_landing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the four exports unchanged into length-limited text tables and reconcile the row counts."""
    sources = SalesData(spark, data_dir).exports()
    warehouse = Warehouse(spark, target)
    raw.load_raw_tables(warehouse, sources)
    rejected_df = warehouse.read(QUALITY, raw.REJECTED_ROWS).select(
        "table_name", F.lit(1).alias("rejected_rows")
    )
    return merge_counts(
        count_table_rows(sources, "source_rows"),
        count_table_rows(_read_raw_tables(warehouse), "landed_rows"),
        rejected_df,
    )


def find_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV header rows that were loaded as data, for review before deletion."""
    return raw.header_rows(open_data(spark, data_dir).exports())


def raw_header_cleanup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw tables, delete header rows loaded as data, and return row counts before and after."""
    warehouse = Warehouse(spark, target)
    warehouse.replace_all(RAW, SalesData(spark, data_dir).exports())
    tables_before = _read_raw_tables(warehouse)
    raw.delete_header_rows(warehouse)
    headers = {
        export: df.filter(raw.is_header_row(export))
        for export, df in tables_before.items()
    }
    return merge_counts(
        count_table_rows(tables_before, "rows_before"),
        count_table_rows(headers, "header_rows"),
        count_table_rows(_read_raw_tables(warehouse), "rows_after"),
    )


def stg_opportunities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the deals: normalize the stage, parse dates and values, and add outcome flags and days to close."""
    return _write_staging_table(spark, data_dir, target, "opportunities")


def stg_accounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the accounts and parse their founding year and employee count."""
    return _write_staging_table(spark, data_dir, target, "accounts")


def stg_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the product catalogue and parse its list prices."""
    return _write_staging_table(spark, data_dir, target, "products")


def stg_sales_teams(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the roster of reps, managers and offices."""
    return _write_staging_table(spark, data_dir, target, "sales_teams")


def sales_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join every deal to its product, account and rep, and label its size, cycle and quarter."""
    data = open_data(spark, data_dir)
    warehouse = Warehouse(spark, target)
    publish_fact_with_report(warehouse, data.deals(), data.dimensions())
    return warehouse.read(ANALYTICS, FACT_TABLE)


def quarterly_metrics_agg(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate volume, win rate, revenue, order value, cycle length and size mix by close quarter and office."""
    metrics = aggregates.quarterly_metrics(
        open_data(spark, data_dir).fact("sales_teams")
    )
    return Warehouse(spark, target).store(ANALYTICS, "quarterly_metrics_agg", metrics)


def rep_performance_agg(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """The rep scorecard: each rep's results and open value, classified against all reps."""
    with temporaries():
        scorecard = aggregates.rep_scorecard(
            open_data(spark, data_dir).fact("sales_teams", "products")
        )
        return Warehouse(spark, target).store(
            ANALYTICS, "rep_performance_agg", scorecard
        )


def _write_staging_table(
    spark: SparkSession, data_dir: str, target: str | None, export: str
) -> DataFrame:
    table_name = staging_table_name(export)
    staged_df = Warehouse(spark, target).store(
        STAGING, table_name, stage(export, open_data(spark, data_dir).raw(export))
    )
    logger.info("%s holds %d rows", table_name, staged_df.count())
    return staged_df


def _read_raw_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {export: warehouse.read(RAW, export) for export in EXPORTS}

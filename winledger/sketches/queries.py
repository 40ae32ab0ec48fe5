"""Entry points for approximate queries over a warehouse or a source directory."""

from pyspark.sql import DataFrame, SparkSession

from winledger.dataset import open_data
from winledger.sketches import distinct_accounts, distributions
from winledger.storage.warehouse import ANALYTICS, Warehouse

PROFILED_COLUMNS = (
    "opportunity_id",
    "sales_agent",
    "product",
    "account",
    "deal_stage",
    "close_value",
)


def approx_active_accounts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct accounts per office and quarter, with totals, storing the sketches in `target_dir`."""
    sketches = distinct_accounts.build_quarterly_sketches(
        open_data(spark, data_dir).fact("sales_teams")
    )
    stored_sketches = Warehouse(spark, target_dir).store(
        ANALYTICS, "account_sketches", sketches
    )
    return distinct_accounts.active_accounts(stored_sketches)


def approx_rolling_accounts(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Estimate distinct active accounts per office and day over a trailing window of `days` days."""
    dataset = open_data(spark, data_dir)
    return distinct_accounts.estimate_rolling_accounts(
        dataset.changes(), dataset.staged("sales_teams"), days
    )


def approx_deal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of close value and days to close for each office's won deals."""
    return distributions.estimate_deal_percentiles(
        open_data(spark, data_dir).fact("sales_teams")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent raw values in the change feed's string columns, such as placeholders and hot account keys."""
    return distributions.find_frequent_values(
        open_data(spark, data_dir).raw("opportunity_changes"), PROFILED_COLUMNS
    )

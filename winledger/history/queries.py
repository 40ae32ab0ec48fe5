"""Change feed queries that run against a warehouse or a directory of sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.dataset import open_data
from winledger.history import (
    funnel,
    handoffs,
    open_value,
    restatements,
    slippage,
    versions,
)
from winledger.storage.warehouse import ANALYTICS, Warehouse


def deal_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every deal version with its validity interval to the `target` warehouse."""
    history = versions.build_deal_versions(open_data(spark, data_dir).changes())
    return Warehouse(spark, target).store(ANALYTICS, "deal_history", history)


def weekly_open_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deal count and value as of each Monday, by office and stage."""
    data = open_data(spark, data_dir)
    return open_value.weekly_snapshots(
        data.changes(), data.staged("products"), data.staged("sales_teams")
    )


def open_value_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in open deal value into added, repriced, won, lost and deleted."""
    data = open_data(spark, data_dir)
    return open_value.monthly_waterfall(data.changes(), data.staged("products"))


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each stage-to-stage transition."""
    return funnel.compute_stage_transitions(open_data(spark, data_dir).changes())


def stalled_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deals whose time in stage exceeds that stage's 90th percentile, as of the feed's latest change."""
    data = open_data(spark, data_dir)
    as_of = data.raw("opportunity_changes").agg(F.max("changed_at")).scalar()
    return funnel.stalled_deals(data.changes(), data.staged("products"), as_of)


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a deal is eventually won, by manager and open stage."""
    data = open_data(spark, data_dir)
    return funnel.stage_win_probability(data.changes(), data.staged("sales_teams"))


def close_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose expected close date slipped, with push count, net days slipped and quarter slips."""
    return slippage.close_date_slippage(open_data(spark, data_dir).changes())


def deal_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and win rates of deals with and without a rep handoff, by office."""
    data = open_data(spark, data_dir)
    return handoffs.handoff_outcomes(data.changes(), data.staged("sales_teams"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's won revenue as known at month end with its final value after all later changes."""
    return restatements.revenue_restatements(open_data(spark, data_dir).changes())

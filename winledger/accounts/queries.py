"""Account and territory queries that run on a warehouse or a source directory."""

from pyspark.sql import DataFrame, SparkSession

from winledger.accounts import (
    duplicates,
    master,
    overlap,
    ownership,
    rebalancing,
    territories,
)
from winledger.dataset import open_data
from winledger.storage.warehouse import Warehouse


def account_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company's ultimate parent at any depth and flag ownership cycles."""
    return ownership.resolve_ultimate_parents(
        open_data(spark, data_dir).staged("accounts")
    )


def account_family_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up won revenue through the ownership hierarchy."""
    data = open_data(spark, data_dir)
    return ownership.family_revenue(data.deals(), data.staged("accounts"))


def account_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts whose names differ only by punctuation or are linked by single-edit matches."""
    return duplicates.find_duplicate_clusters(
        open_data(spark, data_dir).staged("accounts")
    )


def account_master(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one master record per company, with its attribute conflict count and deal totals."""
    data = open_data(spark, data_dir)
    return master.publish_account_master(
        Warehouse(spark, target), data.deals(), data.staged("accounts")
    )


def account_rep_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concurrent rep activity on each account, a sign of poor territory design."""
    return overlap.rep_overlap(open_data(spark, data_dir).deals())


def territory_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, coverage, reps and revenue for each territory."""
    data = open_data(spark, data_dir)
    return territories.compute_territory_efficiency(
        data.deals(), data.staged("accounts"), data.raw("territories")
    )


def territory_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose assignments that rebalance overloaded territories and cover unassigned accounts."""
    data = open_data(spark, data_dir)
    return rebalancing.rebalance(
        data.deals(), data.staged("accounts"), data.raw("territories")
    )

"""One master record per company, merged from its duplicate account records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.accounts.duplicates import find_duplicate_clusters
from winledger.functions import metrics
from winledger.functions.arithmetic import total, totals
from winledger.functions.text import is_not_blank, match_key
from winledger.operators.frames import alias_columns
from winledger.operators.joins import lookup_join
from winledger.quality import QualityError
from winledger.sources.schemas import SCHEMAS
from winledger.storage.scratch import ScratchTable
from winledger.storage.warehouse import ANALYTICS, Warehouse

_COLUMNS = SCHEMAS["accounts"].names
_ATTRIBUTES = _COLUMNS[1:]


def publish_account_master(
    warehouse: Warehouse, deals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Publish `account_master` and `account_master_keys`, which maps each account key to its master record.

    Neither table is published unless every deal with a known account is counted exactly once.
    """
    join_key = match_key("account").alias("account_key")
    account_totals = deals.groupBy(join_key).agg(
        *alias_columns(
            total_deals=metrics.deal_count(), won_revenue=metrics.won_revenue()
        )
    )
    with ScratchTable(account_totals) as sales, ScratchTable(
        find_duplicate_clusters(accounts)
    ) as clusters:
        matched_sales = lookup_join(
            sales.rows, accounts.select(join_key), ["account_key"], "left_semi"
        )

        def validate_deal_count(master: DataFrame) -> None:
            expected, actual = (
                df.agg(total("total_deals")).first()[0]
                for df in (matched_sales, master)
            )
            if expected != actual:
                raise QualityError(
                    f"account_master: expected {expected} deals but found {actual}"
                )

        cluster_members = lookup_join(
            clusters.rows, sales.rows, ["account_key"]
        ).fillna(0)
        published = warehouse.store(
            ANALYTICS,
            "account_master",
            build_master_records(accounts, cluster_members),
            validate_deal_count,
        )
        warehouse.store(
            ANALYTICS,
            "account_master_keys",
            clusters.rows.select("account_key", "cluster_key"),
        )
    return published


def build_master_records(accounts: DataFrame, cluster_members: DataFrame) -> DataFrame:
    """Merge duplicate accounts into one master record per `cluster_key`.

    `cluster_members` holds each account key's cluster, deal count and won revenue. Records are ranked
    by their key's deal count descending, then by their own columns with nulls last. The name comes
    from the top-ranked record, and each attribute takes its first non-blank value in rank order.
    `conflicts` counts the attributes with more than one distinct non-blank value.
    """
    records = (
        accounts.select(*_COLUMNS)
        .distinct()
        .withColumn("account_key", match_key("account"))
    )
    nulls_last = [
        field
        for name in _COLUMNS
        for field in (F.isnull(name).alias(f"lacks_{name}"), F.col(name))
    ]
    ranked = lookup_join(records, cluster_members, ["account_key"]).withColumn(
        "rank", F.struct(-F.col("total_deals"), *nulls_last)
    )
    conflict_flags = [
        F.min(_null_if_blank(name)) != F.max(_null_if_blank(name))
        for name in _ATTRIBUTES
    ]
    conflict_count = sum(flag.eqNullSafe(True).cast("long") for flag in conflict_flags)
    merged = ranked.groupBy("cluster_key").agg(
        F.min("rank")["account"].alias("account"),
        *[
            F.min(F.when(_null_if_blank(name).isNotNull(), F.col("rank")))[name].alias(
                name
            )
            for name in _ATTRIBUTES
        ],
        *alias_columns(records=F.count("*"), conflicts=conflict_count),
    )
    return merged.join(
        cluster_members.groupBy("cluster_key").agg(
            *totals("total_deals", "won_revenue")
        ),
        "cluster_key",
    )


def _null_if_blank(name: str) -> Column:
    return F.when(is_not_blank(F.col(name).cast("string")), F.col(name))

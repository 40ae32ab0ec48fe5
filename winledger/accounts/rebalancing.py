"""Rebalancing of deal load across territories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.accounts.territories import assign_territories, territory_names
from winledger.functions.arithmetic import total
from winledger.functions.text import match_key
from winledger.operators.frames import union_all
from winledger.operators.ordering import apply_sliced_window
from winledger.storage.scratch import ScratchTable, materialize


def rebalance(
    deals: DataFrame, accounts: DataFrame, territory_sheet: DataFrame
) -> DataFrame:
    """Propose account assignments so that no territory exceeds the mean load by more than one account.

    A territory's load is its deal count. An overloaded territory retains accounts in descending order
    of deal count until it reaches the mean, plus all accounts with no deals. The remaining and
    unassigned accounts go to territories with spare capacity. Loads are scaled by the number of
    territories to keep the arithmetic in integers.
    """
    deal_counts = deals.groupBy(match_key("account").alias("account_key")).agg(
        F.count("*").alias("deals")
    )
    assignments = materialize(
        assign_territories(accounts, territory_sheet)
        .join(deal_counts, "account_key", "left")
        .fillna({"deals": 0})
    )
    loads = ScratchTable(
        union_all([assignments, territory_names(territory_sheet)])
        .groupBy("territory")
        .agg(total("deals").alias("load")),
        territories=F.count("territory"),
        all_deals=total("load"),
    )
    territory_count = loads.measures["territories"]
    scaled_mean = loads.measures["all_deals"]
    if not territory_count:
        return _select_proposal_columns(
            assignments.withColumn("new_territory", F.col("territory"))
        )

    weight = F.col("deals") * territory_count
    ranked = apply_sliced_window(
        assignments.withColumn("busiest_first", -F.col("deals")),
        keys=["territory"],
        order=["busiest_first", "account_key"],
        running={"filled": weight},
    )
    is_retained = F.isnotnull("territory") & (
        (F.col("filled") - weight < scaled_mean) | (weight == 0)
    )
    capacities = loads.rows.selectExpr(
        "territory AS receiver", f"{scaled_mean} - load * {territory_count} AS room"
    )
    reassigned = _assign_by_capacity(
        capacities.filter("receiver IS NOT NULL AND room >= 0"),
        ranked.filter(~is_retained).select(
            *assignments.columns, weight.alias("weight")
        ),
    )
    return _select_proposal_columns(
        union_all(
            [
                ranked.filter(is_retained).withColumn(
                    "new_territory", F.col("territory")
                ),
                reassigned,
            ]
        )
    )


def _assign_by_capacity(capacities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each account to the territory whose cumulative capacity range contains its start offset.

    An account's offset is the total weight of the preceding accounts. Accounts without deals have zero
    weight and are distributed over the same ranges by a hash of their key.
    """
    capacity, weight = F.col("room"), F.col("weight")
    capacity_ranges = apply_sliced_window(
        capacities, [], ["receiver"], running={"upto": capacity}
    )
    account_ranges = apply_sliced_window(
        accounts, [], ["account_key"], running={"upto": weight}
    )
    total_capacity = capacities.agg(F.greatest(F.sum(capacity), F.lit(1))).scalar()
    start_offset = F.when(weight > 0, F.col("upto") - weight).otherwise(
        F.pmod(F.xxhash64("account_key"), total_capacity)
    )
    offsets = union_all(
        [
            capacity_ranges.withColumn("begins", F.col("upto") - capacity),
            account_ranges.withColumn("begins", start_offset),
        ]
    )
    # At equal offsets, territories sort before accounts, and the territory with spare capacity is last among them.
    sort_columns = ["begins", "account_key", "room", "receiver"]
    assigned = apply_sliced_window(
        offsets, [], sort_columns, previous={"new_territory": F.col("receiver")}
    )
    return assigned.filter("account_key IS NOT NULL")


def _select_proposal_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "account_key", "deals", "territory AS old_territory", "new_territory"
    )

"""Territory assignment and efficiency metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions import metrics
from winledger.functions.arithmetic import ratio, totals
from winledger.functions.text import filled_key, is_not_blank, match_key
from winledger.layers.fact import deduplicate_dimension
from winledger.operators.frames import alias_columns, union_all
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import materialize

_TERRITORY_JOIN_KEYS = ["office_location", "sector"]


def parse_territory_rules(territory_sheet: DataFrame) -> DataFrame:
    """Return territories with their location and sector join keys, skipping headers and blank territory names."""
    valid_rules = territory_sheet.filter(
        is_not_blank("territory") & (F.col("territory") != "territory")
    )
    return valid_rules.select(
        F.trim("territory").alias("territory"), *_normalized_join_keys()
    )


def territory_names(territory_sheet: DataFrame) -> DataFrame:
    """Return the distinct territory names, including territories with no accounts."""
    return parse_territory_rules(territory_sheet).select("territory").distinct()


def assign_territories(accounts: DataFrame, territory_sheet: DataFrame) -> DataFrame:
    """Map each account key to its first matching territory by name, or null if none matches."""
    territory_lookup = (
        parse_territory_rules(territory_sheet)
        .groupBy(*_TERRITORY_JOIN_KEYS)
        .agg(F.min("territory").alias("territory"))
    )
    keyed_accounts = deduplicate_dimension("accounts", accounts).select(
        "account_key", *_normalized_join_keys()
    )
    return lookup_join(keyed_accounts, territory_lookup, _TERRITORY_JOIN_KEYS).drop(
        *_TERRITORY_JOIN_KEYS
    )


def compute_territory_efficiency(
    deals: DataFrame, accounts: DataFrame, territory_sheet: DataFrame
) -> DataFrame:
    """Aggregate accounts, coverage, reps and revenue by territory, grouping unassigned records under null."""
    assignments = materialize(
        assign_territories(accounts, territory_sheet).selectExpr(
            "*", "account_key AS listed"
        )
    )
    keyed_deals = deals.select(
        *alias_columns(
            account_key=match_key("account"), agent_key=filled_key("sales_agent")
        ),
        "is_won",
        "close_value"
    )
    deal_metrics = (
        lookup_join(keyed_deals, assignments, ["account_key"])
        .groupBy("territory")
        .agg(
            *alias_columns(
                worked_accounts=F.count_distinct("listed"),
                reps=F.count_distinct("agent_key"),
                total_deals=metrics.deal_count(),
                won_revenue=metrics.won_revenue(),
            )
        )
    )
    combined = union_all(
        [
            assignments.selectExpr("territory", "1 AS accounts"),
            deal_metrics,
            territory_names(territory_sheet),
        ]
    )
    territory_totals = combined.groupBy("territory").agg(
        *totals(*combined.drop("territory").columns)
    )
    return territory_totals.withColumns(
        {
            "revenue_per_account": ratio("won_revenue", "accounts"),
            "revenue_per_rep": ratio("won_revenue", "reps"),
        }
    )


def _normalized_join_keys() -> list[Column]:
    return [match_key(name).alias(name) for name in _TERRITORY_JOIN_KEYS]

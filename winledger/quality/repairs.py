"""Apply the name suggestions accepted by sales operations. Raw and staging tables are not modified."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.text import match_key
from winledger.layers.fact import DIMENSION_KEYS, materialize_dimensions, sales_fact
from winledger.operators.frames import alias_columns, union_all
from winledger.operators.joins import lookup_join
from winledger.operators.selection import get_latest_per_key
from winledger.quality.counts import require_same_rows
from winledger.quality.integrity import compute_key_usage, suggest_orphan_matches
from winledger.sources.schemas import DIMENSION_NAME_COLUMNS
from winledger.storage.scratch import materialize, temporaries
from winledger.storage.warehouse import ANALYTICS, QUALITY, Warehouse

REPAIRED_FACT = "repaired_sales_fact"
APPLIED_REPAIRS = "applied_name_repairs"

# Dimension -> (repair flag column, revenue impact column, attribute populated by the repair).
_REPAIR_IMPACT_COLUMNS = {
    "sales_teams": ("agent_repaired", "revenue_gaining_office", "regional_office"),
    "accounts": ("account_repaired", "revenue_gaining_sector", "sector"),
    "products": ("product_repaired", "revenue_gaining_price", "list_price"),
}


def publish_repaired_fact(
    warehouse: Warehouse,
    deals: DataFrame,
    dimensions: Mapping[str, DataFrame],
    reviews: DataFrame,
) -> DataFrame:
    """Store the accepted repairs, then publish the repaired fact table if it contains every deal exactly once."""
    with temporaries():
        dimensions = materialize_dimensions(dimensions)
        repairs = warehouse.store(
            QUALITY, APPLIED_REPAIRS, get_accepted_repairs(deals, dimensions, reviews)
        )
        audit = partial(require_same_rows, deals, what=REPAIRED_FACT)
        return warehouse.store(
            ANALYTICS,
            REPAIRED_FACT,
            build_repaired_fact(deals, dimensions, repairs),
            audit,
        )


def get_accepted_repairs(
    deals: DataFrame, dimensions: Mapping[str, DataFrame], reviews: DataFrame
) -> DataFrame:
    """Return orphan name suggestions accepted in their latest review, with `listed_name`, deals and revenue.

    `dimensions` must come from `materialize_dimensions`. Suggestions are computed only for accepted names.
    """
    join_keys = ["dimension", "match_key"]
    keyed_reviews = reviews.select(
        "*", match_key("typed_name").alias("match_key")
    ).drop("typed_name")
    latest_reviews = get_latest_per_key(
        keyed_reviews, join_keys, ["reviewed_at", "review_id"]
    ).select(*join_keys, "is_accepted")
    usage = materialize(
        lookup_join(
            compute_key_usage(deals, dimensions), latest_reviews, join_keys
        ).filter("row_count > 0 OR is_accepted")
    )
    columns = ["dimension", "suggested_key", "listed_name"]
    canonical_names = union_all(
        df.select(F.lit(name), DIMENSION_KEYS[name], DIMENSION_NAME_COLUMNS[name]).toDF(
            *columns
        )
        for name, df in dimensions.items()
    )
    revenue = usage.selectExpr("dimension", "match_key AS orphan_key", "won_revenue")
    suggestions = suggest_orphan_matches(usage).join(
        canonical_names, ["dimension", "suggested_key"]
    )
    return suggestions.join(revenue, ["dimension", "orphan_key"])


def build_repaired_fact(
    deals: DataFrame, dimensions: Mapping[str, DataFrame], repairs: DataFrame
) -> DataFrame:
    """Build the fact table with name repairs applied, adding repair flags and the won revenue affected."""
    repaired_deals = deals
    for dimension, (flag, _, _) in _REPAIR_IMPACT_COLUMNS.items():
        name_col = DIMENSION_NAME_COLUMNS[dimension]
        dimension_repairs = repairs.filter(F.col("dimension") == dimension).select(
            "orphan_key", "listed_name"
        )
        repaired_deals = (
            lookup_join(
                repaired_deals.withColumn("orphan_key", match_key(name_col)),
                dimension_repairs,
                ["orphan_key"],
            )
            .withColumns(
                {
                    name_col: F.coalesce("listed_name", name_col),
                    flag: F.isnotnull("listed_name"),
                }
            )
            .drop("orphan_key", "listed_name")
        )
    fact = sales_fact(repaired_deals, dimensions)
    flags = [flag for flag, _, _ in _REPAIR_IMPACT_COLUMNS.values()]
    # Repaired names were previously unmatched, so any non-null attribute is due to the repair.
    impact_exprs = {
        impact_col: F.expr(
            f"if({flag} AND is_won AND {attribute} IS NOT NULL, nvl(close_value, 0), 0)"
        )
        for flag, impact_col, attribute in _REPAIR_IMPACT_COLUMNS.values()
    }
    return fact.select(
        *fact.drop(*flags).columns, *flags, *alias_columns(**impact_exprs)
    )

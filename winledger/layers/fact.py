"""The sales fact table: one denormalized row per deal, joined to its product, account and rep by name."""

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.labels import deal_size, sales_cycle
from winledger.functions.periods import quarter_label
from winledger.functions.text import match_key
from winledger.operators.frames import run_concurrently
from winledger.operators.joins import lookup_join
from winledger.operators.selection import get_min_per_key
from winledger.sources.schemas import DIMENSION_NAME_COLUMNS, SCHEMAS
from winledger.storage.scratch import materialize

# Join key column for each dimension, holding the normalized name.
DIMENSION_KEYS = {
    "products": "product_key",
    "accounts": "account_key",
    "sales_teams": "agent_key",
}

# Attributes each dimension adds to a deal, in fact table column order.
_ATTRIBUTES = {
    "sales_teams": ["manager", "regional_office"],
    "products": ["list_price", "series"],
    "accounts": [
        "sector",
        "year_established",
        "account_revenue",
        "employees",
        "office_location",
        "subsidiary_of",
    ],
}
_COLUMN_RENAMES = {
    "sales_agent": "listed_agent",
    "sales_price": "list_price",
    "revenue": "account_revenue",
}

# Dimensions that may need a shuffle are joined first, narrowest first, to minimize shuffled data.
_JOIN_ORDER = ("sales_teams", "accounts", "products")


def deduplicate_dimension(dimension: str, dimension_df: DataFrame) -> DataFrame:
    """Add the join key to a staged dimension and return one row per key.

    Names are the only keys, and some are duplicated. Joining on them would fan out deals and inflate
    revenue, so the minimum row is always used; `quality.integrity.duplicate_keys` reports the rest.
    """
    join_key = DIMENSION_KEYS[dimension]
    if join_key in dimension_df.columns:
        return dimension_df
    keyed_df = dimension_df.select(
        match_key(DIMENSION_NAME_COLUMNS[dimension]).alias(join_key),
        *SCHEMAS[dimension].names
    )
    return get_min_per_key(keyed_df, [join_key])


def materialize_dimensions(dimensions: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Deduplicate and materialize staged dimensions so that a job can reuse them across batches."""
    pending = {
        name: df
        for name, df in dimensions.items()
        if DIMENSION_KEYS[name] not in df.columns
    }
    materialized = run_concurrently(
        partial(materialize, deduplicate_dimension(name, df))
        for name, df in pending.items()
    )
    return {**dimensions, **dict(zip(pending, materialized))}


def select_dimension_attributes(dimension: str, dimension_df: DataFrame) -> DataFrame:
    """Select a deduplicated dimension's join key and fact attributes, plus `listed_agent` for reps."""
    name_columns = ["listed_agent"] if dimension == "sales_teams" else []
    renamed_df = deduplicate_dimension(dimension, dimension_df).withColumnsRenamed(
        _COLUMN_RENAMES
    )
    return renamed_df.select(
        DIMENSION_KEYS[dimension], *name_columns, *_ATTRIBUTES[dimension]
    )


def join_dimension(df: DataFrame, dimension: str, dimension_df: DataFrame) -> DataFrame:
    """Left join a dimension's attributes by name or join key. Unmatched rows get nulls.

    Rep names are standardized to the roster's spelling so that case variants count as one rep.
    """
    join_key = DIMENSION_KEYS[dimension]
    if join_key in df.columns:
        return lookup_join(
            df, select_dimension_attributes(dimension, dimension_df), [join_key]
        ).drop("listed_agent")
    keyed_df = df.withColumn(join_key, match_key(DIMENSION_NAME_COLUMNS[dimension]))
    joined_df = lookup_join(
        keyed_df, select_dimension_attributes(dimension, dimension_df), [join_key]
    )
    if dimension == "sales_teams":
        joined_df = joined_df.withColumn(
            "sales_agent", F.coalesce("listed_agent", "sales_agent")
        )
    return joined_df.drop(join_key, "listed_agent")


def sales_fact(deals: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per staged deal with dimension attributes and size, cycle and quarter labels.

    `dimensions` maps names to staged tables. Callers can pass only the dimensions they need.
    """
    joined_df = deals
    for dimension in sorted(dimensions, key=_JOIN_ORDER.index):
        joined_df = join_dimension(joined_df, dimension, dimensions[dimension])
    attributes = [
        name
        for dimension, names in _ATTRIBUTES.items()
        if dimension in dimensions
        for name in names
    ]
    return joined_df.selectExpr(*deals.columns, *attributes).select(
        "*", *_label_columns()
    )


@cache
def _label_columns() -> tuple[Column, ...]:
    return (
        deal_size(F.col("close_value")).alias("deal_size_category"),
        sales_cycle(F.col("days_to_close")).alias("sales_cycle_category"),
        quarter_label("close_date").alias("deal_close_quarter"),
    )

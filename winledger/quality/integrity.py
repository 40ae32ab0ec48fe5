"""Referential integrity checks between deals and dimensions, where names are the only join keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total, totals
from winledger.functions.metrics import if_won
from winledger.functions.text import match_key
from winledger.operators.frames import (
    explode_variants,
    create_literal_df,
    alias_columns,
    union_all,
)
from winledger.operators.similarity import find_nearest_within_two_edits
from winledger.sources.schemas import DIMENSION_NAME_COLUMNS, SCHEMAS
from winledger.storage.scratch import materialize

_KEY_COLUMNS = ["dimension", "match_key"]


def compute_key_usage(
    deals: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per dimension and match key found in the dimension or on deals, as input to the checks below.

    `row_count` and `variants` describe the dimension rows with that key; `deals` and `won_revenue`
    describe the deals that reference it. The two sides are unioned and summed instead of joined, so
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    key_exprs = [
        {"dimension": F.lit(name), "match_key": match_key(DIMENSION_NAME_COLUMNS[name])}
        for name in dimensions
    ]
    references = deals.select(
        explode_variants(key_exprs),
        *alias_columns(deals=F.lit(1), won_revenue=if_won("close_value")),
    )
    agg_exprs = totals("row_count", "variants", "deals", "won_revenue")
    return (
        union_all([references, _count_variants(dimensions)])
        .groupBy(*_KEY_COLUMNS)
        .agg(*agg_exprs)
    )


def referential_integrity(key_usage: DataFrame) -> DataFrame:
    """Count, per dimension, the deals with null, matched and orphan keys, plus the orphan and unused keys."""
    all_dimensions_df = create_literal_df(
        key_usage.sparkSession,
        [[name] for name in DIMENSION_NAME_COLUMNS],
        "dimension string",
    )
    exists_in_dimension = F.col("row_count") > 0
    return (
        union_all([key_usage, all_dimensions_df])
        .groupBy("dimension")
        .agg(
            *alias_columns(
                null_rows=total("deals", F.isnull("match_key")),
                matched_rows=total("deals", exists_in_dimension),
                orphan_rows=total("deals", is_orphan()),
                orphan_keys=F.count_if(is_orphan()),
                unused_keys=F.count_if(exists_in_dimension & (F.col("deals") == 0)),
            )
        )
    )


def duplicate_keys(key_usage: DataFrame) -> DataFrame:
    """Return duplicate dimension keys, with the extra rows and won revenue that join fan-out would add."""
    return key_usage.filter("row_count > 1").selectExpr(
        *_KEY_COLUMNS,
        "row_count",
        "variants",
        "deals",
        "deals * (row_count - 1) AS extra_rows",
        "won_revenue * (row_count - 1) AS extra_revenue",
    )


def repeated_keys(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate dimension keys without scanning the deals."""
    return (
        _count_variants(dimensions)
        .groupBy(*_KEY_COLUMNS)
        .agg(*totals("row_count", "variants"))
        .filter("row_count > 1")
    )


def suggest_orphan_matches(key_usage: DataFrame) -> DataFrame:
    """Return each orphan key with the nearest dimension key within an edit distance of two, if there is one."""
    keys = materialize(
        key_usage.filter("match_key != ''").selectExpr(
            "dimension AS scope", "match_key AS name", "row_count", "deals"
        )
    )
    orphan_keys = keys.filter("row_count = 0")
    dimension_keys = keys.filter("row_count > 0")
    nearest_matches = find_nearest_within_two_edits(orphan_keys, dimension_keys)
    return orphan_keys.join(nearest_matches, ["scope", "name"], "left").selectExpr(
        "scope AS dimension",
        "name AS orphan_key",
        "deals",
        "nearest AS suggested_key",
        "bigint(distance)",
    )


def is_orphan() -> Column:
    """Return a predicate for `compute_key_usage` rows whose non-null key is missing from its dimension."""
    return F.expr("row_count = 0 AND match_key IS NOT NULL")


def _count_variants(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    def select_key_and_attributes(name: str, dimension_df: DataFrame) -> DataFrame:
        attributes = F.array(
            *[F.col(column).cast("string") for column in SCHEMAS[name].names[1:]]
        )
        return dimension_df.select(
            *alias_columns(
                dimension=F.lit(name),
                match_key=match_key(DIMENSION_NAME_COLUMNS[name]),
                details=attributes,
            )
        )

    combined_df = union_all(
        select_key_and_attributes(name, dimension_df)
        for name, dimension_df in dimensions.items()
    )
    return (
        combined_df.groupBy(*_KEY_COLUMNS, "details")
        .agg(*alias_columns(row_count=F.count("*"), variants=F.lit(1)))
        .drop("details")
    )

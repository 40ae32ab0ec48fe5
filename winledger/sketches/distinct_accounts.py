"""Approximate distinct account counts using HyperLogLog sketches, which merge without double counting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.periods import utc_day
from winledger.functions.text import is_not_blank, match_key
from winledger.layers.fact import join_dimension
from winledger.operators.frames import explode_variants, alias_columns

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_LOG2_REGISTERS = 14

_SKETCH_KEYS = ["regional_office", "deal_close_quarter"]

# Indexed by the `grouping_id` of a cube over office and quarter.
_GRAINS = ["office_quarter", "office", "quarter", "all"]


def build_quarterly_sketches(fact: DataFrame) -> DataFrame:
    """Build an HLL sketch of accounts and an exact deal count per office and close quarter."""
    deals = fact.filter(F.isnotnull("close_date") & is_not_blank("account"))
    sketch = F.hll_sketch_agg(match_key("account"), _LOG2_REGISTERS)
    return deals.groupBy(*_SKETCH_KEYS).agg(
        *alias_columns(total_deals=F.count("*"), accounts=sketch)
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per office and quarter, per office, per quarter and overall.

    Only the output of `build_quarterly_sketches` is needed.
    """
    totals = sketches.cube(*_SKETCH_KEYS).agg(
        *alias_columns(
            grain=F.get(F.lit(_GRAINS), F.grouping_id().cast("int")),
            total_deals=F.sum("total_deals"),
            approx_accounts=F.hll_sketch_estimate(F.hll_union_agg("accounts")),
        )
    )
    return totals.select("grain", *_SKETCH_KEYS, "total_deals", "approx_accounts")


def estimate_rolling_accounts(
    changes: DataFrame, roster: DataFrame, days: int = 90
) -> DataFrame:
    """Return each office's exact daily change count and estimated active accounts over the last `days` days."""
    activity = (
        changes.filter(~F.col("is_deleted") & is_not_blank("account"))
        .select(
            "change_id",
            *alias_columns(
                agent_key=match_key("sales_agent"),
                account=F.xxhash64(match_key("account")),
                day=utc_day("changed_at"),
            ),
        )
        .distinct()
    )
    daily_sketches = (
        join_dimension(activity, "sales_teams", roster)
        .groupBy("regional_office", "day")
        .agg(
            *alias_columns(
                changes=F.count("*"),
                accounts=F.hll_sketch_agg("account", _LOG2_REGISTERS),
            )
        )
    )
    return _add_trailing_union(daily_sketches, days).select(
        "regional_office",
        F.date_from_unix_date("day").alias("activity_date"),
        "changes",
        F.hll_sketch_estimate("trailing").alias(f"approx_accounts_{days}d"),
    )


def _add_trailing_union(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Add the union of sketches over a trailing window, merging each sketch twice instead of `days` times.

    Dates are partitioned into blocks of `days` days. Each trailing window is a prefix of its own block
    plus a suffix of the previous one. The suffix comes from copies of the sketches shifted forward one block.
    """
    day = F.col("day")
    sketch = F.col("accounts")
    null = F.lit(None).cast("binary")
    variants = [
        {"day": day, "own": sketch, "shifted": null},
        {"day": day + days, "own": null, "shifted": sketch},
    ]
    block_window = Window.partitionBy("regional_office", F.floor(day / days))
    current_prefix = F.hll_union_agg("own").over(block_window.orderBy(day))
    previous_suffix = F.hll_union_agg("shifted").over(
        block_window.orderBy(day.desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_sketches.select("regional_office", "changes", explode_variants(variants))
        .withColumn("trailing", _union_sketches(current_prefix, previous_suffix))
        .filter("own IS NOT NULL")
    )


def _union_sketches(sketch: Column, other_sketch: Column) -> Column:
    # A union over no rows yields an empty sketch of the default size; merging it would reduce precision.
    return F.when(
        F.hll_sketch_estimate(other_sketch) > 0, F.hll_union(sketch, other_sketch)
    ).otherwise(sketch)

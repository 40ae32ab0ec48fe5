"""Quality checks that a load must pass before it is published to dashboards."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total
from winledger.layers.staging import is_data_row, stage
from winledger.operators.frames import alias_columns, union_all
from winledger.quality.integrity import is_orphan, compute_key_usage

# The percentage of checked items that may fail under each policy.
POLICIES = {"strict": 0, "tolerant": 10}

_ORPHAN_CHECKS = {
    "orphan_product": "products",
    "orphan_account": "accounts",
    "orphan_agent": "sales_teams",
}


class CheckResult(NamedTuple):
    """The failing and total item counts of one quality check."""

    name: str
    failing: int
    checked: int

    def passes(self, allowed_percent: float) -> bool:
        """Return whether the failure rate is at most `allowed_percent`. A check with no items passes."""
        return 100 * self.failing <= allowed_percent * self.checked


def run_checks(
    raw_deals: DataFrame, dimensions: Mapping[str, DataFrame]
) -> list[CheckResult]:
    """Count dropped rows, won deals without a value, deals with orphan keys and duplicate dimension keys."""
    deals = stage("opportunities", raw_deals)
    key_checks = {}
    for name, dimension in _ORPHAN_CHECKS.items():
        matches_dimension = F.col("dimension") == dimension
        key_checks[name] = total("deals", matches_dimension & is_orphan()), total(
            "deals", matches_dimension
        )
    key_checks["repeated_keys"] = F.expr("count_if(row_count > 1)"), F.expr(
        "count_if(row_count > 0)"
    )
    won_without_value_check = F.expr(
        "count_if(is_won AND close_value IS NULL)"
    ), F.count_if("is_won")
    results_df = union_all(
        [
            _evaluate_checks(
                raw_deals,
                {
                    "dropped_deals": (
                        F.count_if(~is_data_row("opportunities")),
                        F.count("*"),
                    )
                },
            ),
            _evaluate_checks(deals, {"won_without_value": won_without_value_check}),
            _evaluate_checks(compute_key_usage(deals, dimensions), key_checks),
        ]
    )
    return [CheckResult(*row) for row in results_df.collect()]


def _evaluate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    result_structs = [
        F.struct(*alias_columns(name=F.lit(name), failing=failing, checked=checked))
        for name, (failing, checked) in checks.items()
    ]
    return df.agg(F.array(*result_structs).alias("checks")).select(F.inline("checks"))

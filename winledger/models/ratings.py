"""Rep ratings adjusted for account and product mix, for a fairer comparison than raw win rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.text import filled_key
from winledger.operators.ridge import fit_ridge_effects

_FACTORS = ["account", "sales_agent", "product"]


def compute_adjusted_ratings(deals: DataFrame, penalty: float = 10) -> DataFrame:
    """Rate each rep on closed deals, controlling for account and product effects.

    100 is the expected win rate, and 105 is five percentage points above it. The ridge `penalty` acts as a
    pseudo-count of average deals per factor level, so a few lucky wins cannot produce a top rating.
    """
    closed_deals = deals.filter("is_won OR is_lost").select(
        *[filled_key(name).alias(name) for name in _FACTORS],
        F.col("is_won").cast("int").alias("won")
    )
    effects = fit_ridge_effects(closed_deals.dropna(), _FACTORS, "won", penalty)
    return effects.filter("factor = 'sales_agent'").selectExpr(
        "level AS agent_key",
        "row_count AS closed_deals",
        "outcome_sum AS won_deals",
        "100 * (1 + effect) AS rating",
    )

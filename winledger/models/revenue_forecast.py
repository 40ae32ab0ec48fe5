"""Forecast each rep's won revenue for a quarter from the deals closed before it.

Prior-quarter revenue is a poor predictor because a few large deals dominate it. The rate at which a rep closes
deals is stable, so the forecast is that rate times a value per deal that is shrunk towards the company mean.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total
from winledger.functions.metrics import if_won
from winledger.functions.periods import first_day_of_quarter
from winledger.functions.text import match_key
from winledger.operators.frames import alias_columns
from winledger.storage.scratch import ScratchTable

_QUARTER_DAYS = 91

# Half-life of a closed deal's weight in a rep's daily deal rate.
_HALF_LIFE_DAYS = 60

# Lower bound on tenure, so a busy first week does not inflate a new rep's deal rate.
_MIN_TENURE_DAYS = 45

# Pseudo-count of deals used to shrink a rep's value per deal towards the company mean.
_PRIOR_DEALS = 100

# Candidate scale factors for the expected revenue. Revenue is right-skewed, so typical values are below the mean.
_CANDIDATE_SCALES = [percent / 100 for percent in range(30, 151, 5)]


def forecast_rep_revenue(
    deals: DataFrame, sales_teams: DataFrame, quarter: str, backtest_quarters: int = 2
) -> DataFrame:
    """Return prior, actual and forecast revenue for `quarter` for each rep in `sales_teams` with a win before it.

    The forecast is first backtested on the preceding `backtest_quarters`, then scaled by the
    factor that gives the lowest absolute error over those quarters.
    """
    closed_deals = deals.filter("(is_won OR is_lost) AND close_date IS NOT NULL")
    quarter_stats = [
        _record(quarter, quarters_back)
        for quarters_back in range(backtest_quarters + 1)
    ]
    rep_keys = sales_teams.select(
        match_key("sales_agent").alias("agent_key")
    ).distinct()
    per_rep = closed_deals.groupBy(match_key("sales_agent").alias("agent_key")).agg(
        F.array(*quarter_stats).alias("records")
    )
    history = ScratchTable(
        per_rep.join(rep_keys, "agent_key")
        .select("agent_key", F.inline("records"))
        .filter("wins > 0"),
        usual=F.expr(
            "nvl(sum(if(back = 0, revenue, 0)) / nullif(sum(if(back = 0, deals, 0)), 0), 0)"
        ),
    )
    deal_value = (F.col("revenue") + _PRIOR_DEALS * history.measures["usual"]) / (
        F.col("deals") + _PRIOR_DEALS
    )
    expected_revenue = F.greatest(
        F.col("daily_pace") * _QUARTER_DAYS * deal_value, F.lit(0.0)
    )

    backtests = history.rows.filter("back > 0").select(
        "actual_revenue", expected_revenue.alias("expected")
    )
    errors = backtests.selectExpr(
        *[
            f"sum(abs(actual_revenue - {scale}D * expected))"
            for scale in _CANDIDATE_SCALES
        ]
    ).first()
    best_scale = 1.0 if errors[0] is None else min(zip(errors, _CANDIDATE_SCALES))[1]
    forecast = (best_scale * expected_revenue).alias("forecast_revenue")
    return history.rows.filter("back = 0").select(
        "agent_key", "prior_revenue", "actual_revenue", forecast
    )


def _record(quarter: str, quarters_back: int) -> Column:
    """Aggregate a rep's history up to the quarter `quarters_back` before `quarter`, and the actual revenue in it."""
    prior_start, start, end = (
        first_day_of_quarter(quarter, offset - quarters_back) for offset in (-1, 0, 1)
    )
    close_date = F.col("close_date")
    won_value = if_won("close_value")
    is_past = close_date < start
    age_days = F.when(is_past, F.datediff(F.lit(start), close_date))
    tenure_days = F.greatest(F.max(age_days), F.lit(_MIN_TENURE_DAYS))
    weighted_days = (
        _HALF_LIFE_DAYS / math.log(2) * (1 - F.pow(0.5, tenure_days / _HALF_LIFE_DAYS))
    )
    return F.struct(
        *alias_columns(
            back=F.lit(quarters_back),
            deals=F.count_if(is_past),
            wins=F.count_if(is_past & F.col("is_won")),
            revenue=total(won_value, is_past),
            daily_pace=F.sum(F.pow(0.5, age_days / _HALF_LIFE_DAYS)) / weighted_days,
            prior_revenue=total(won_value, is_past & (close_date >= prior_start)),
            actual_revenue=total(won_value, ~is_past & (close_date < end)),
        )
    )

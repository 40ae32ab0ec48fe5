"""Forecast whether each office will reach its quota for the current quarter.

Quarter-end revenue is the sum of revenue already won, revenue from engaged open deals, and revenue from
deals not yet engaged. The export's dates and the change feed are used to reconstruct point-in-time
snapshots for the same day of earlier quarters, along with their outcomes:

- Open deals are grouped by age. Where the feed covers the snapshot date, they are also grouped by idle time and
  whether they are due this quarter. Each group has a historical yield per unit of estimated value, and a variance.
- Revenue from deals not yet engaged, including prospects, is a historical share of trailing 90-day revenue.

The total is assumed to be normally distributed. Its variance is the sum of the per-deal variances, plus
the variance of the quarter-level forecast error.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import stdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total, totals
from winledger.functions.labels import is_open
from winledger.functions.metrics import if_won
from winledger.functions.periods import (
    first_day_of_quarter,
    date_to_quarter_label,
    utc_date,
)
from winledger.functions.text import match_key
from winledger.history.changes import CHANGE_ORDER, DEAL_KEY, is_open_after_change
from winledger.layers.fact import join_dimension, sales_fact
from winledger.operators.frames import explode_variants, alias_columns, union_all
from winledger.operators.joins import lookup_join
from winledger.reports.targets import get_effective_quotas
from winledger.storage.scratch import materialize

_TRAILING_DAYS = 90
_GROUP_KEYS = ["age_band", "idle_band", "is_due"]
# Pseudo-count of deals used to shrink a group's yield towards that of its parent group.
_PRIOR_DEALS = 50
_OUTLOOK_METRICS = [
    "quota",
    "won_revenue",
    "from_open_deals",
    "from_new_deals",
    "variance",
]

# Lower bound on the relative forecast error: a few quarters of history cannot justify a smaller one.
_MIN_RELATIVE_ERROR = 0.05

# The 10th and 90th percentiles of a normal distribution are this many standard deviations from the mean.
_P90_Z_SCORE = 1.2816


@dataclass(frozen=True)
class _SnapshotDate:
    """The date `back` quarters ago with the same offset from its quarter start as the as-of date."""

    back: int
    day: date
    quarter_end: date
    has_feed: bool


@dataclass(frozen=True)
class _HistoricalStats:
    """New-deal statistics and overall forecast error, estimated from earlier quarters."""

    new_share: float
    new_deal_size: float
    relative_error: float


def forecast_quarter_outlook(
    deals: DataFrame,
    changes: DataFrame,
    dimensions: Mapping[str, DataFrame],
    raw_quotas: DataFrame,
    as_of: date,
    earlier_quarters: int = 4,
) -> DataFrame:
    """Return each office's expected revenue, prediction interval and quota probability, over its reps with a quota.

    Only wins closed and changes received before `as_of` are used, so past dates can be backtested.
    `quarters_learned` is the number of `earlier_quarters` the data covers. If it is 0, the
    estimates are null, and so is the probability unless the quota is already met.
    """
    known_changes = changes.filter(utc_date("received_at") < as_of)
    pricing_dims = {name: dimensions[name] for name in ("products", "accounts")}
    wins = materialize(
        sales_fact(
            deals.filter(F.col("is_won") & (F.col("close_date") < as_of)), pricing_dims
        ).select(
            match_key("sales_agent").alias("agent_key"),
            "close_date",
            "close_value",
            "list_price",
            _size_band(),
        )
    )
    snapshot_dates = _get_snapshot_dates(wins, known_changes, as_of, earlier_quarters)
    deal_outlooks = _add_expected_revenue(
        materialize(
            _add_estimated_value(
                _build_deal_snapshots(
                    _build_deal_events(deals, known_changes, as_of), snapshot_dates
                ),
                pricing_dims,
                wins,
            )
        )
    )
    stats = _compute_historical_stats(deal_outlooks, wins, snapshot_dates)

    rep_outlooks = _compute_rep_outlooks(
        get_effective_quotas(raw_quotas), wins, deal_outlooks, as_of, stats
    )
    by_office = join_dimension(
        rep_outlooks, "sales_teams", dimensions["sales_teams"]
    ).groupBy("regional_office")
    office_outlooks = by_office.agg(
        F.lit(date_to_quarter_label(as_of)).alias("quota_quarter"),
        *totals(*_OUTLOOK_METRICS),
    )
    return _add_quota_probability(office_outlooks, stats, len(snapshot_dates) - 1)


def _get_snapshot_dates(
    wins: DataFrame, changes: DataFrame, as_of: date, earlier_quarters: int
) -> list[_SnapshotDate]:
    """Return the as-of date and the earlier snapshot dates that have a full trailing period of win history."""
    quarter = date_to_quarter_label(as_of)
    elapsed = as_of - first_day_of_quarter(quarter)
    feed_start_date = changes.agg(utc_date(F.min("changed_at"))).first()[0] or as_of
    first_win_date = wins.agg(F.min("close_date")).first()[0] or as_of
    days = [
        first_day_of_quarter(quarter, -quarters_back) + elapsed
        for quarters_back in range(earlier_quarters + 1)
    ]
    return [
        _SnapshotDate(
            quarters_back,
            day,
            first_day_of_quarter(quarter, 1 - quarters_back),
            feed_start_date < day,
        )
        for quarters_back, day in enumerate(days)
        if quarters_back == 0 or (day - first_win_date).days >= _TRAILING_DAYS
    ]


def _build_deal_events(deals: DataFrame, changes: DataFrame, as_of: date) -> DataFrame:
    """Union change feed events with the export's engagement and close events; `since` is the effective date."""
    detail_cols = ["sales_agent", "product", "account", "engage_date", "close_value"]
    change_events = changes.select(
        *DEAL_KEY,
        *CHANGE_ORDER,
        *detail_cols,
        "expected_close_date",
        *alias_columns(
            since=utc_date("changed_at"),
            is_open=is_open_after_change(),
            won_on=F.when(~F.col("is_deleted"), if_won("close_date")),
        ),
    )
    closed_on = F.when(~is_open(), F.greatest("close_date", "engage_date"))
    export_events = [
        {
            "since": F.col("engage_date"),
            "is_open": F.lit(True),
            "won_on": F.lit(None).cast("date"),
        },
        {"since": closed_on, "is_open": F.lit(False), "won_on": if_won("close_date")},
    ]
    return union_all(
        [
            change_events,
            deals.select(
                *DEAL_KEY, *detail_cols, explode_variants(export_events)
            ).filter(F.col("since") < as_of),
        ]
    )


def _build_deal_snapshots(
    events: DataFrame, snapshot_dates: list[_SnapshotDate]
) -> DataFrame:
    """Return the deals open on each snapshot date or won between it and quarter end, with revenue in `brought`."""
    # Export events have no change order, so any feed event takes precedence; an export close supersedes its engagement.
    state_cols = [
        name for name in events.columns if name not in (*DEAL_KEY, *CHANGE_ORDER)
    ]
    state = F.struct(*CHANGE_ORDER, (~F.col("is_open")).alias("has_ended"), *state_cols)
    per_deal = events.groupBy(*DEAL_KEY).agg(
        *[
            F.max(F.when(F.col("since") < snapshot.day, state)).alias(
                f"state_{snapshot.back}"
            )
            for snapshot in snapshot_dates
        ]
    )

    def build_snapshot_columns(snapshot: _SnapshotDate) -> dict[str, Column]:
        snapshot_state = F.col(f"state_{snapshot.back}")
        outcome = F.col("state_0")
        is_won_in_period = (
            (outcome.won_on >= snapshot.day)
            & (outcome.won_on < snapshot.quarter_end)
            & (outcome.close_value > 0)
        )
        idle_band = F.when(snapshot_state.change_id.isNull(), -1).otherwise(
            _bucket_elapsed_weeks(snapshot_state.since, snapshot.day, most=4)
        )
        return {
            "back": F.lit(snapshot.back),
            **{
                name: snapshot_state[name]
                for name in ("sales_agent", "product", "account")
            },
            "is_open": (
                snapshot_state.is_open & (snapshot_state.engage_date < snapshot.day)
            ).eqNullSafe(True),
            "age_band": _bucket_elapsed_weeks(
                snapshot_state.engage_date, snapshot.day, most=6
            ),
            "idle_band": F.when(F.lit(snapshot.has_feed), idle_band),
            "is_due": (
                snapshot_state.expected_close_date < snapshot.quarter_end
            ).eqNullSafe(True),
            "brought": F.when(is_won_in_period, outcome.close_value)
            .otherwise(0)
            .cast("double"),
        }

    return per_deal.select(
        explode_variants(
            build_snapshot_columns(snapshot) for snapshot in snapshot_dates
        )
    ).filter("is_open OR brought > 0")


def _bucket_elapsed_weeks(start: Column, end: date, most: int) -> Column:
    """Bucket the time from `start` to `end` into bands that double in width from one week, capped at band `most`."""
    return F.least(F.floor(F.log2(F.datediff(F.lit(end), start) / 7 + 1)), F.lit(most))


def _add_estimated_value(
    snapshots: DataFrame, dimensions: Mapping[str, DataFrame], wins: DataFrame
) -> DataFrame:
    """Add `worth`: the list price times the average price multiple of won deals in the same company size band."""
    price_multiples = (
        wins.filter("close_value > 0")
        .groupBy("size_band")
        .agg(
            F.expr(
                "avg(if(list_price > 0, close_value / list_price, NULL)) AS multiple"
            ),
            F.avg("close_value").alias("usual_value"),
        )
    )
    for name, dimension_df in dimensions.items():
        snapshots = join_dimension(snapshots, name, dimension_df)
    estimated_value = F.expr(
        "coalesce(if(list_price > 0, list_price, NULL) * nvl(multiple, 1), usual_value, 0) AS worth"
    )
    # Safe to broadcast: a bigint employee count falls in one of at most 45 bands.
    joined = lookup_join(
        snapshots.select("*", _size_band()), F.broadcast(price_multiples), ["size_band"]
    )
    return joined.select(
        "back",
        match_key("sales_agent").alias("agent_key"),
        "is_open",
        *_GROUP_KEYS,
        "brought",
        estimated_value,
    )


def _add_expected_revenue(snapshots: DataFrame) -> DataFrame:
    """Add the mean (`from_open_deals`) and `variance` of each open deal's revenue by quarter end."""
    history = snapshots.filter("back > 0 AND is_open AND worth > 0")
    df = snapshots.withColumns(
        dict.fromkeys(["mean_yield", "squared_yield"], F.lit(None).cast("double"))
    )
    for group_keys in (["is_open"], ["is_open", "age_band"], ["is_open", *_GROUP_KEYS]):
        yields = history.groupBy(*group_keys).agg(
            F.expr("sum(brought) / sum(worth) AS own_mean_yield"),
            F.expr("sum(brought * brought) / sum(worth * worth) AS own_squared_yield"),
            F.expr(f"count(*) / (count(*) + {_PRIOR_DEALS}) AS trust"),
        )
        smoothed_yields = [
            f"coalesce(trust * own_{name} + (1 - trust) * {name}, {name}, own_{name}) AS {name}"
            for name in ("mean_yield", "squared_yield")
        ]
        # Safe to broadcast: 7 age bands x 7 idle bands x 2 `is_due` values is under 100 rows.
        df = df.join(F.broadcast(yields), group_keys, "left").selectExpr(
            *snapshots.columns, *smoothed_yields
        )
    return df.selectExpr(
        *snapshots.columns,
        "worth * mean_yield AS from_open_deals",
        "worth * worth * greatest(squared_yield - mean_yield * mean_yield, 0) AS variance",
    )


def _compute_historical_stats(
    deal_outlooks: DataFrame, wins: DataFrame, snapshot_dates: list[_SnapshotDate]
) -> _HistoricalStats:
    """Estimate new-deal statistics and forecast error. Collects one row per historical snapshot date to the driver."""
    is_new = ~F.col("is_open")
    close_date = F.col("close_date")
    per_snapshot = (
        deal_outlooks.filter("back > 0")
        .groupBy("back")
        .agg(
            *alias_columns(
                from_open_deals=total("from_open_deals"),
                brought=F.sum("brought"),
                from_new_deals=total("brought", is_new),
                new_squares=total(F.col("brought") ** 2, is_new),
            )
        )
    )
    history = per_snapshot.collect()
    periods = [
        (close_date >= snapshot.day - timedelta(_TRAILING_DAYS))
        & (close_date < snapshot.day)
        for snapshot in snapshot_dates
    ]
    trailing_revenue = (
        wins.filter("close_value > 0")
        .agg(*[total("close_value", period) for period in periods])
        .first()
    )

    new_revenue = sum(row.from_new_deals for row in history)
    trailing_total = sum(trailing_revenue[row.back] for row in history)
    new_share = new_revenue / trailing_total if trailing_total else 0.0
    new_deal_size = (
        sum(row.new_squares for row in history) / new_revenue if new_revenue else 0.0
    )
    backtests = [
        (row.brought, row.from_open_deals + new_share * trailing_revenue[row.back])
        for row in history
    ]
    error_ratios = [actual / estimate for actual, estimate in backtests if estimate]
    return _HistoricalStats(
        new_share,
        new_deal_size,
        max(stdev(error_ratios) if len(error_ratios) > 1 else 0.0, _MIN_RELATIVE_ERROR),
    )


def _compute_rep_outlooks(
    quotas: DataFrame,
    wins: DataFrame,
    deal_outlooks: DataFrame,
    as_of: date,
    stats: _HistoricalStats,
) -> DataFrame:
    """Compute `_OUTLOOK_METRICS` for each rep with a quota for the quarter."""
    quarter_start = first_day_of_quarter(date_to_quarter_label(as_of))
    trailing_start = as_of - timedelta(_TRAILING_DAYS)
    close_date = F.col("close_date")
    close_value = F.col("close_value")
    revenue_cols = alias_columns(
        won_revenue=F.when(close_date >= quarter_start, close_value),
        from_new_deals=F.when(
            (close_date >= trailing_start) & (close_value > 0),
            close_value * stats.new_share,
        ),
    )
    contributions = [
        quotas.filter(F.col("quarter") == quarter_start).select("agent_key", "quota"),
        wins.select("agent_key", *revenue_cols),
        deal_outlooks.filter("back = 0").select(
            "agent_key", "from_open_deals", "variance"
        ),
    ]
    return (
        union_all(contributions)
        .groupBy("agent_key")
        .agg(*totals(*_OUTLOOK_METRICS))
        .filter("quota > 0")
    )


def _add_quota_probability(
    office_outlooks: DataFrame, stats: _HistoricalStats, quarters_learned: int
) -> DataFrame:
    won_revenue = F.col("won_revenue")
    quota = F.col("quota")
    new_revenue = F.col("from_new_deals")
    remaining_revenue = F.col("from_open_deals") + new_revenue
    stddev = F.sqrt(
        F.col("variance")
        + new_revenue * stats.new_deal_size
        + (stats.relative_error * remaining_revenue) ** 2
    )
    probability = F.coalesce(
        _normal_cdf(F.try_divide(won_revenue + remaining_revenue - quota, stddev)),
        F.lit(0.0),
    )
    estimates = {
        "from_open_deals": F.col("from_open_deals"),
        "from_new_deals": new_revenue,
        "expected_revenue": won_revenue + remaining_revenue,
        "low_revenue": F.greatest(
            won_revenue + remaining_revenue - _P90_Z_SCORE * stddev, won_revenue
        ),
        "high_revenue": won_revenue + remaining_revenue + _P90_Z_SCORE * stddev,
        "hit_probability": probability,
    }
    output_cols = {
        name: F.when(F.lit(quarters_learned > 0), estimate)
        for name, estimate in estimates.items()
    }
    output_cols["hit_probability"] = F.when(won_revenue >= quota, 1.0).otherwise(
        output_cols["hit_probability"]
    )
    return office_outlooks.withColumns(
        {**output_cols, "quarters_learned": F.lit(quarters_learned).cast("bigint")}
    ).drop("variance")


def _size_band() -> Column:
    return F.expr("nvl(floor(ln(employees)), -1) AS size_band")


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002, using the logistic form of Page (1977)."""
    return 1 / (1 + F.exp(-1.5976 * z_score - 0.070566 * z_score**3))

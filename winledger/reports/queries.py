"""Report queries over a warehouse or source directory. Each reads only the tables it needs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from winledger.dataset import open_data
from winledger.defaults import AS_OF, INCOMPLETE_QUARTERS
from winledger.layers import aggregates
from winledger.reports import (
    billing,
    customers,
    deals,
    mart,
    regions,
    reps,
    significance,
    targets,
)
from winledger.storage.warehouse import Warehouse


def win_rate_by_region_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive summary: volume, win rate, formatted revenue and days to close by office and manager."""
    return regions.compute_win_rate_by_manager(
        open_data(spark, data_dir).fact("sales_teams")
    )


def quarter_region_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offices by win rate within each quarter and compare them with the quarterly average."""
    return regions.rank_offices_by_quarter(
        open_data(spark, data_dir).quarterly_metrics()
    )


def region_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each office's win rate deviations from the quarterly average."""
    return regions.compute_win_rate_volatility(quarter_region_rank(spark, data_dir))


def volume_vs_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each office's deal volume rank with its win rate rank, per quarter."""
    return regions.compare_volume_and_win_rate(
        open_data(spark, data_dir).quarterly_metrics()
    )


def win_rate_trend(
    spark: SparkSession,
    data_dir: str,
    excluded_quarters: Sequence[str] = INCOMPLETE_QUARTERS,
) -> DataFrame:
    """Compute the company-wide win rate per quarter, excluding quarters with incomplete data."""
    return regions.win_rate_trend(
        open_data(spark, data_dir).quarterly_metrics(), excluded_quarters
    )


def win_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quarters with outlier win rates that should be excluded from trends."""
    return regions.win_rate_anomalies(open_data(spark, data_dir).quarterly_metrics())


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly won revenue per office, with quarter-to-date, trailing 12-month and year-over-year metrics."""
    return regions.compute_revenue_trend(open_data(spark, data_dir).fact("sales_teams"))


def org_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals at company, office, manager and rep level, per quarter and for all time."""
    return regions.org_drilldown(open_data(spark, data_dir).fact("sales_teams"))


def rep_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reps who start or stop engaging deals per office and quarter, and the deals they leave open."""
    data = open_data(spark, data_dir)
    return regions.compute_rep_turnover(data.deals(), data.staged("sales_teams"))


def closing_speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rep count and range of days to close for each closing-speed category in the scorecard."""
    return reps.closing_speed_distribution(open_data(spark, data_dir).scorecard())


def g4g_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rep count, mean win rate and mean revenue by scorecard status (Green, Yellow or Red)."""
    return reps.g4g_distribution(open_data(spark, data_dir).scorecard())


def peer_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's thresholds and means for use as dashboard reference lines."""
    return aggregates.peer_thresholds(open_data(spark, data_dir).rep_results())


def top_open_value_reps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` reps by open deal value at list price."""
    return reps.get_top_reps_by_open_value(
        open_data(spark, data_dir).rep_results("products"), k
    )


def g4g_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rep's quarterly status relative to peers, with streaks of consecutive Red quarters."""
    return reps.g4g_heatmap(open_data(spark, data_dir).fact("sales_teams"))


def manager_discounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a team's low deal values are driven by account size, product mix or discounting."""
    return reps.manager_discounting(open_data(spark, data_dir).fact())


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deal counts, value and days to close by normalized stage."""
    return deals.stage_summary(open_data(spark, data_dir).deals())


def pipegen_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pipeline value generated per quarter, valuing open deals at list price."""
    return deals.compute_pipeline_generation(
        open_data(spark, data_dir).fact("products")
    )


def aov_by_segment(
    spark: SparkSession, data_dir: str, segment: str = "sector"
) -> DataFrame:
    """Compute average order value by customer segment, which can be any account attribute."""
    return deals.compute_order_value_by_segment(
        open_data(spark, data_dir).fact("accounts"), segment
    )


def deal_size_cycle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product series' won deals by deal size and sales cycle."""
    return deals.compute_size_cycle_mix(open_data(spark, data_dir).fact("products"))


def time_to_close_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of each product series' deals still open at each age, including deals not yet closed."""
    return deals.time_to_close_curve(open_data(spark, data_dir).fact("products"), as_of)


def rep_quota_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute quota attainment per rep and quarter, and flag reps at risk of missing their current quota."""
    data = open_data(spark, data_dir)
    return targets.compute_quota_risk(
        data.deals(), data.staged("sales_teams"), data.raw("quotas"), as_of
    )


def quota_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each office's ratio of open deal value to remaining quota for the current quarter."""
    data = open_data(spark, data_dir)
    return targets.quota_coverage(
        data.fact("products"), data.staged("sales_teams"), data.raw("quotas"), as_of
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manager's first and last forecast for a quarter with actual won revenue."""
    data = open_data(spark, data_dir)
    return targets.compute_forecast_accuracy(
        data.fact("sales_teams"), data.raw("forecast_calls")
    )


def new_vs_expansion_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly won revenue into new (first purchases) and expansion (repeat purchases)."""
    return customers.compute_new_vs_expansion(open_data(spark, data_dir).deals())


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by first-purchase quarter."""
    return customers.compute_cohort_retention(open_data(spark, data_dir).deals())


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by won revenue to show revenue concentration in the largest accounts."""
    return customers.compute_revenue_concentration(open_data(spark, data_dir).deals())


def annual_contract_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's annual contract value (ACV)."""
    return billing.compute_annual_contract_values(
        open_data(spark, data_dir).raw("bookings")
    )


def bookings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile won CRM deals against billing bookings by deal ID."""
    data = open_data(spark, data_dir)
    return billing.reconcile_bookings(data.deals(), data.raw("bookings"))


def contract_value_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly ACV bridge: new, expansion, contraction and churn."""
    return billing.build_contract_value_bridge(
        open_data(spark, data_dir).raw("bookings")
    )


def all_sources_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish quota, forecast, CRM revenue and bookings per manager and quarter, with a billing gap breakdown."""
    return mart.publish_mart(Warehouse(spark, target), open_data(spark, data_dir))


def manager_significance(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Test whether each manager's win rate, deal value and time to close differ significantly from the rest."""
    return significance.compute_manager_significance(
        open_data(spark, data_dir).fact("sales_teams"), false_discovery_rate
    )

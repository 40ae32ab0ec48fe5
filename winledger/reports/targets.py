"""Reports that compare actual results with rep quotas and manager forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import percent_change, ratio, total
from winledger.functions.labels import is_open
from winledger.functions.parsing import parse_date, parse_number
from winledger.functions.periods import (
    first_day_of_quarter,
    parse_quarter,
    date_to_quarter_label,
    quarter_start,
    utc_date,
)
from winledger.functions.text import filled_key, is_not_blank, match_key
from winledger.layers.fact import join_dimension
from winledger.operators.frames import alias_columns
from winledger.operators.selection import get_latest_per_key


def get_effective_quotas(quota_sheet: DataFrame) -> DataFrame:
    """Return the latest valid quota revision per rep and quarter, breaking ties by the highest quota."""
    quarter_label = F.trim("quota_quarter")
    parsed_quotas = quota_sheet.select(
        *alias_columns(
            agent_key=filled_key("sales_agent"),
            quota_quarter=quarter_label,
            revised_on=parse_date(F.col("revised_on")),
            quota=parse_number(F.col("quota_amount")),
            quarter=parse_quarter(quarter_label),
        )
    )
    valid_quotas = parsed_quotas.filter(
        "agent_key IS NOT NULL AND quarter IS NOT NULL AND quota > 0"
    )
    return get_latest_per_key(
        valid_quotas, ["agent_key", "quarter"], ["revised_on", "quota"]
    ).drop("revised_on")


def compute_quota_risk(
    deals: DataFrame, roster: DataFrame, quota_sheet: DataFrame, as_of: date
) -> DataFrame:
    """Compute quota attainment and pacing status per rep and quarter from deals won before `as_of`."""
    revenue = (
        deals.filter(F.col("is_won") & (F.col("close_date") < as_of))
        .groupBy(
            *alias_columns(
                agent_key=match_key("sales_agent"), quarter=quarter_start("close_date")
            )
        )
        .agg(F.sum("close_value").alias("won_revenue"))
    )
    quotas = (
        get_effective_quotas(quota_sheet)
        .join(revenue, ["agent_key", "quarter"], "left")
        .fillna({"won_revenue": 0})
    )
    return join_dimension(quotas, "sales_teams", roster).select(
        "agent_key",
        "quota_quarter",
        "manager",
        "quota",
        "won_revenue",
        *alias_columns(
            attainment=ratio("won_revenue", "quota"), status=_quota_status(as_of)
        ),
    )


def quota_coverage(
    fact: DataFrame, roster: DataFrame, quota_sheet: DataFrame, as_of: date
) -> DataFrame:
    """Compute each office's ratio of open pipeline value to remaining quota for the quarter of `as_of`."""
    current_quarter = first_day_of_quarter(date_to_quarter_label(as_of))
    close_date = F.col("close_date")
    is_won_this_quarter = (
        F.col("is_won") & (close_date >= current_quarter) & (close_date < as_of)
    )
    rep_totals = (
        fact.filter(is_won_this_quarter | is_open())
        .groupBy(match_key("sales_agent").alias("agent_key"))
        .agg(
            *alias_columns(
                won_revenue=total("close_value", F.col("is_won")),
                open_value=total("list_price", is_open()),
            )
        )
    )
    quotas = get_effective_quotas(quota_sheet).filter(
        F.col("quarter") == current_quarter
    )
    reps = quotas.join(rep_totals, "agent_key", "left").fillna({"won_revenue": 0})
    remaining_quota = F.greatest(F.sum("quota") - F.sum("won_revenue"), F.lit(0))
    return (
        join_dimension(reps, "sales_teams", roster)
        .groupBy("regional_office")
        .agg(
            *alias_columns(
                reps=F.count("*"),
                reps_at_risk=F.count_if(_quota_status(as_of) == "at_risk"),
                quota=F.sum("quota"),
                won_revenue=F.sum("won_revenue"),
                gap=remaining_quota,
                open_value=total("open_value"),
                coverage=ratio(total("open_value"), remaining_quota),
            )
        )
    )


def get_first_and_last_forecasts(forecast_calls: DataFrame) -> DataFrame:
    """Return each manager's first and last forecast per quarter, ignoring any submitted after quarter end."""
    quarter = parse_quarter(F.col("forecast_quarter"))
    sort_key = F.struct("submitted_at", "call_id")
    is_on_time = utc_date("submitted_at") < F.add_months(quarter, 3)
    return (
        forecast_calls.filter(
            is_not_blank("manager") & F.isnotnull("forecast_amount") & is_on_time
        )
        .groupBy(*alias_columns(manager_key=match_key("manager"), quarter=quarter))
        .agg(
            *alias_columns(
                forecast_quarter=F.min("forecast_quarter"),
                calls=F.count("*"),
                first_forecast=F.min_by("forecast_amount", sort_key),
                last_forecast=F.max_by("forecast_amount", sort_key),
            )
        )
    )


def compute_forecast_accuracy(fact: DataFrame, forecast_calls: DataFrame) -> DataFrame:
    """Compare the output of `get_first_and_last_forecasts` with each team's won revenue for the quarter."""
    forecasts = get_first_and_last_forecasts(forecast_calls)
    actuals = (
        fact.filter("is_won")
        .groupBy(
            *alias_columns(
                manager_key=match_key("manager"), quarter=quarter_start("close_date")
            )
        )
        .agg(F.sum("close_value").alias("actual_revenue"))
    )
    joined = forecasts.join(actuals, ["manager_key", "quarter"], "left").fillna(
        {"actual_revenue": 0}
    )
    error_exprs = {
        f"{prefix}_error_pct": percent_change(
            F.col(f"{prefix}_forecast"), F.col("actual_revenue")
        )
        for prefix in ("first", "last")
    }
    return joined.withColumns(error_exprs).drop("quarter")


def _quota_status(as_of: date) -> Column:
    """Classify a quota as `met`, `missed`, `at_risk` or `on_track`.

    Attainment is compared with the elapsed fraction of the quarter by cross-multiplying, to avoid rounding.
    """
    quarter_days = F.datediff(F.add_months("quarter", 3), "quarter")
    elapsed_days = F.greatest(F.datediff(F.lit(as_of), "quarter"), F.lit(0))
    revenue = F.col("won_revenue").cast("decimal(20,0)")
    quota = F.col("quota").cast("decimal(20,0)")
    return (
        F.when(revenue >= quota, "met")
        .when(elapsed_days >= quarter_days, "missed")
        .when(revenue * quarter_days < quota * elapsed_days, "at_risk")
        .otherwise("on_track")
    )

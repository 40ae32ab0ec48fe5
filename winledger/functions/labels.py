"""Business classifications for deals and reps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from winledger.functions.text import match_key

WON = "closed_won"
LOST = "closed_lost"
UNKNOWN = "unknown"
OPEN_STAGES = ("prospecting", "engaging", UNKNOWN)

# Maps the match key of each CRM stage to its warehouse stage name.
STAGES = {
    "won": WON,
    "lost": LOST,
    "engaging": "engaging",
    "prospecting": "prospecting",
}


def clean_stage(raw_stage: Column | str) -> Column:
    """Map a CRM stage to its warehouse name. Null and unrecognised stages map to `unknown`."""
    stage_map = F.create_map(*[F.lit(text) for pair in STAGES.items() for text in pair])
    return F.coalesce(F.try_element_at(stage_map, match_key(raw_stage)), F.lit(UNKNOWN))


def is_open() -> Column:
    """Return whether a deal is neither won nor lost. Deals in an unknown stage count as open."""
    return F.expr("NOT is_won AND NOT is_lost")


def deal_size(
    close_value: Column, medium_from: int = 10_000, large_from: int = 30_000
) -> Column:
    """Classify a deal as `Large`, `Medium` or `Small`, or `Unknown` if its value is null or not positive."""
    return (
        F.when(close_value >= large_from, "Large")
        .when(close_value >= medium_from, "Medium")
        .when(close_value > 0, "Small")
        .otherwise("Unknown")
    )


def sales_cycle(
    days_to_close: Column, fast_within: int = 30, normal_within: int = 60
) -> Column:
    """Classify a sales cycle as `Fast`, `Normal` or `Slow`. A null duration is `Slow`."""
    return (
        F.when(days_to_close <= fast_within, "Fast")
        .when(days_to_close <= normal_within, "Normal")
        .otherwise("Slow")
    )


def g4g_status(win_rate: Column, p50: Column, p75: Column) -> Column:
    """Classify a rep's win rate: `Green` in the top quartile, `Yellow` at or above the median, otherwise `Red`."""
    return (
        F.when(win_rate >= p75, "Green")
        .when(win_rate >= p50, "Yellow")
        .otherwise("Red")
    )


def closing_speed(avg_days: Column, p25: Column, p75: Column, p90: Column) -> Column:
    """Classify a rep's average days to close won deals against peer percentiles."""
    return (
        F.when(avg_days.isNull(), "No Closed Deals")
        .when(avg_days < p25, "Fast Closer")
        .when(avg_days <= p75, "Average")
        .when(avg_days <= p90, "Slow Closer")
        .otherwise("Needs Coaching")
    )

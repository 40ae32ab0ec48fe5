"""Reporting calendar defaults. Every job that uses one of these values also accepts it as a parameter."""

from datetime import date

# Snapshot date of the CRM export.
AS_OF = date(2026, 8, 17)

# Models are trained on deals closed before this date and tested on later ones.
TRAINING_CUTOFF = date(2026, 4, 1)

# Last completed quarter, used to backtest revenue forecasts.
FORECAST_QUARTER = "2026-Q2"

# Quarters with unrecorded losses, which inflate their win rate.
INCOMPLETE_QUARTERS = ("2023-Q4",)

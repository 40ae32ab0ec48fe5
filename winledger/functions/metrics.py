"""Shared sales metrics, defined as aggregates over staged deals or fact rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from winledger.functions.arithmetic import (
    rounded_decimal,
    rounded_mean,
    rounded_percent,
)


def if_won(column: str) -> Column:
    """Return the column's value for won deals and null otherwise."""
    return F.expr(f"CASE WHEN is_won THEN `{column}` END")


def deal_count() -> Column:
    """Count all deals."""
    return F.expr("count(*)")


def won_count() -> Column:
    """Count won deals."""
    return F.count_if("is_won")


def lost_count() -> Column:
    """Count lost deals."""
    return F.count_if("is_lost")


def open_count() -> Column:
    """Count deals that are neither won nor lost."""
    return F.expr("count_if(NOT is_won AND NOT is_lost)")


def win_rate() -> Column:
    """Return won deals as a percentage of all deals, including open ones, rounded to one decimal place."""
    return rounded_percent(won_count(), deal_count())


def won_revenue() -> Column:
    """Sum the value of won deals, returning 0 if there are no non-null values."""
    return F.expr("coalesce(sum(CASE WHEN is_won THEN close_value END), 0)")


def known_revenue() -> Column:
    """Sum revenue like `won_revenue`, but return null if every deal is won and has a null value."""
    return F.expr("sum(CASE WHEN is_won THEN close_value ELSE 0 END)")


def open_value() -> Column:
    """Sum open deals at list price, since they have no CRM value; null if all deals are open and unpriced."""
    return F.expr("sum(CASE WHEN is_won OR is_lost THEN 0 ELSE list_price END)")


def average_order_value() -> Column:
    """Return the mean value of won deals, rounded to whole currency units."""
    return rounded_mean(if_won("close_value"), 0)


def average_days_to_win() -> Column:
    """Return the mean days from engagement to close for won deals, rounded to one decimal place."""
    return rounded_mean(if_won("days_to_close"), 1)


def annual_value(amount: Column, contract_months: Column) -> Column:
    """Annualise each row's contract amount, rounded exactly to the cent; null if the term is null or zero."""
    return rounded_decimal(amount * 12, contract_months, 2)

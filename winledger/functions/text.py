"""String helpers for match keys and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(name: Column | str) -> Column:
    """Normalise a name for matching by trimming spaces and lowercasing it.

    Tabs, non-breaking spaces and accents are preserved so that they surface as orphan keys and get fixed.
    """
    return F.lower(F.trim(name))


def is_not_blank(text: Column | str) -> Column:
    """Return whether text is non-empty after trimming spaces. Nulls propagate, so a filter drops them too."""
    return F.trim(text) != ""


def filled_key(name: Column | str) -> Column:
    """Return the match key of a name, or null if the name is blank."""
    return F.when(is_not_blank(name), match_key(name))


def format_currency(amount: Column | str) -> Column:
    """Format an amount in whole currency units, such as `$1,234,567`, `$0` or `-$5`."""
    return F.regexp_replace(F.format_number(amount, 0), "^(-?)", r"$1\$")

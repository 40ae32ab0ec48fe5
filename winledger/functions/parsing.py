"""Safe parsing of exported text: a malformed value becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate the format first, because Spark's casts also accept tabs, time components and bare years.
_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *+\z"
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date such as `2025-03-01` or `2025-3-1`, returning null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a bigint, rounding half away from zero and returning null if invalid.

    `12.5` gives 13 and `1e3` gives 1000. `1,054`, `$5`, `NaN` and values outside the bigint range give null.
    """
    # Check the magnitude as a double first, because rescaling `1e-999999999` as a decimal hangs.
    magnitude = F.abs(text.try_cast("double"))
    rounded_value = F.trim(text).try_cast("decimal(38,0)").try_cast("bigint")
    parsed_value = F.when(magnitude < 0.25, 0).when(magnitude < 1e19, rounded_value)
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN), parsed_value
    )

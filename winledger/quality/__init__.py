"""Data quality checks: row counts, missing values, integrity, quarantine and the pre-publish quality gate."""


class QualityError(RuntimeError):
    """Raised when a failed data quality check prevents a table from being published."""

"""Default reporting period for date-based jobs."""

from datetime import date

REPORTING_MONTHS = (date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1))
REPORTING_PERIOD_END = date(2024, 3, 31)
# Holds out the last two weeks of the period for forecast evaluation.
FORECAST_CUTOFF = date(2024, 3, 18)

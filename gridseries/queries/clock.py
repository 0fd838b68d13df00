"""Default reference times for the predefined queries, fixed to keep results reproducible."""

from datetime import datetime, timezone

from gridseries.functions.instants import WEEK

NOW = datetime(2024, 4, 8, 12, tzinfo=timezone.utc)
TODAY = NOW.date()
MIDNIGHT = NOW.replace(hour=0)
START_OF_LAST_MONTH = datetime(2024, 3, 1, tzinfo=timezone.utc)

# The latest forecast origin whose full one-week horizon can be evaluated against actuals.
FORECAST_ORIGIN = NOW - WEEK

"""Default dates for the built-in queries."""

from datetime import date, datetime

from quayside.functions.dates import date_range

BUSINESS_DATE = date(2025, 4, 1)
PERIOD = date_range(date(2025, 3, 17), date(2025, 4, 18))
# As-of timestamp that splits the period into historical data and later arrivals.
CUTOFF = datetime(2025, 4, 8)

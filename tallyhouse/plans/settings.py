"""Dates and value lists shared across jobs."""

from datetime import date, datetime

# The last day with complete feeds, and the cutoff at the end of that day (midnight UTC).
LAST_DAY = date(2022, 9, 12)
CUTOFF_TIME = datetime(2022, 9, 13)

# The default load date, and the first day of a backfill.
DEFAULT_TARGET_DAY = date(2022, 9, 11)
FIRST_BACKFILL_DAY = date(2022, 9, 10)

# Calendar date range: start inclusive, end exclusive.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2022, 12, 31)

LOCAL_TIMEZONE = "America/Los_Angeles"

CURRENCIES = ("USD", "EUR")
CHANNELS = ("Branch", "Web", "Mobile App", "Call-Center", "Broker", "ATM")
SEGMENTS = ("STARTER", "MASS", "AFFLUENT", "PREMIUM", "PRIVATE")
PII_COLUMNS = ("first_name", "last_name", "phone", "email", "address")

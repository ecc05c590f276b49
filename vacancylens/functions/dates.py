"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_LEADING_ISO_DATE = r"^ *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|\z)"


def parse_leading_iso_date(text: Column | str) -> Column:
    """Parse the leading yyyy-mm-dd of an ISO timestamp, ignoring its UTC offset. Return null for any other text."""
    return F.regexp_extract(text, _LEADING_ISO_DATE, 1).try_cast("date")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")

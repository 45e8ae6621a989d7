"""UTC calendar keys derived from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EPOCH_YEAR = 1970
MAX_EPOCH_SECONDS = 4_102_444_799


def utc_date(ts: Column) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).try_cast("int"))


def nearest_year(ts: Column) -> Column:
    """Return the year whose 1 January is nearest to `ts`. The exact midpoint rounds up.

    Returns null for timestamps outside 1970 to 2099, which are invalid for a rating.
    """
    year = F.year(utc_date(F.when(ts.between(0, MAX_EPOCH_SECONDS), ts)))
    midpoint = (_year_start_seconds(year) + _year_start_seconds(year + 1)) / 2
    return year + (ts >= midpoint).cast("int")


def nearest_new_year(ts: Column) -> Column:
    """Return the timestamp of midnight UTC on 1 January of `nearest_year(ts)`."""
    return F.timestamp_seconds(_year_start_seconds(nearest_year(ts)))


def weekday(ts: Column) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday), or 0 if unknown."""
    return F.coalesce(F.dayofweek(utc_date(ts)), F.lit(0))


def _year_start_seconds(year: Column) -> Column:
    return (
        F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long")
        * SECONDS_PER_DAY
    )

"""Calendar fields and durations for ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and similar functions convert these timestamps to the session time zone first,
which shifts times in the daylight saving gap. The expressions here avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time-of-day periods for reports, as (name, first hour, last hour). All other hours are evening.
DAY_PERIODS = (("Night", 0, 6), ("Morning", 7, 12), ("Afternoon", 13, 18))
LAST_DAY_PERIOD = "Evening"


def timestamp_ntz_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from a ``yyyy-MM-dd HH:mm:ss`` string."""
    return F.lit(text).cast("timestamp_ntz")


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    # Stripping the day from the date string is about twice as fast as date_format.
    return F.substring_index(F.to_date(timestamp).cast("string"), "-", 2)


def parse_month_start(month: Column | str) -> Column:
    """Return the first day of a ``yyyy-MM`` month, or null for invalid input."""
    valid_month = F.regexp_substr(month, F.lit(r"\A\d{4}-(0[1-9]|1[0-2])\z"))
    return valid_month.cast("date")


def month_label(month: Column | str) -> Column:
    """Format a month such as ``2024-01`` as ``Jan 2024``, or return null for invalid input."""
    return F.concat(
        F.monthname(parse_month_start(month)),
        F.lit(" "),
        F.substring_index(month, "-", 1),
    )


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(timestamp))


def day_period(hour: Column) -> Column:
    """Map an hour to its time-of-day period."""
    periods = [
        F.when(hour.between(first_hour, last_hour), name)
        for name, first_hour, last_hour in DAY_PERIODS
    ]
    return F.coalesce(*periods, F.lit(LAST_DAY_PERIOD))


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_to_interval(seconds: Column | int) -> Column:
    """Convert whole seconds to an interval, for comparison with a timestamp difference."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def interval_to_seconds(interval: Column) -> Column:
    """Convert a timestamp difference to fractional seconds."""
    return interval.cast("decimal(20,6)").cast("double")


def to_ordinal_seconds(timestamp_col: str) -> Column:
    """Return the number of whole seconds since 0001-01-01 00:00:00."""
    return (F.col(timestamp_col) - timestamp_ntz_literal("0001-01-01 00:00:00")).cast(
        "long"
    )


def time_bucket(timestamp_col: str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp. Buckets are aligned to midnight."""
    if seconds <= 0 or SECONDS_PER_DAY % seconds:
        raise ValueError(
            f"a slice must divide a day evenly, but it is {seconds} seconds long"
        )
    return F.floor(to_ordinal_seconds(timestamp_col) / seconds)

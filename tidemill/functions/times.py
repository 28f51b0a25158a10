"""UTC timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86_400


def format_utc_date(time: Column) -> Column:
    """Format a timestamp's UTC date as `yyyy-MM-dd`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / _SECONDS_PER_DAY).cast("int")
    ).cast("string")


def utc_hour_text(time: Column) -> Column:
    """Truncate a timestamp to the UTC hour and format it as `yyyy-MM-dd HH:00:00`."""
    hour = F.floor(
        F.pmod(F.unix_seconds(time), F.lit(_SECONDS_PER_DAY)) / _SECONDS_PER_HOUR
    )
    return F.concat(
        format_utc_date(time),
        F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":00:00"),
    )


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

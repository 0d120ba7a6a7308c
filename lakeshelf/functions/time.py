"""Time conversions that do not depend on the session time zone.

Epoch seconds are turned into instants and UTC dates by integer arithmetic,
so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(seconds)


def epoch_utc_date(seconds: Column) -> Column:
    """Calendar date in UTC of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def epoch_utc_day_start(seconds: Column) -> Column:
    """Start of the UTC day of epoch seconds, still a timestamp."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY)))


def utc_month_start(seconds: Column) -> Column:
    """First day of the UTC month of epoch seconds, as a date."""
    return F.trunc(epoch_utc_date(seconds), "month")


def timestamp_utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return epoch_utc_date(F.unix_seconds(ts))


# Text forms of a customer's last-change time: ISO instants with a zone
# suffix, and "yyyy/MM/dd HH:mm" wall-clock times that are meant as UTC.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
SLASH_MINUTE_PATTERN = "yyyy/MM/dd HH:mm Z"


def parse_update_time(text: Column) -> Column:
    """Instant of an update time in either export form; null if unreadable."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN)),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(SLASH_MINUTE_PATTERN)),
    )

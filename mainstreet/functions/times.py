"""UTC date and week helpers, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    unix_seconds,
    weekday,
)

_SECONDS_PER_DAY = 86_400


def to_utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(moment: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    utc_date = to_utc_date(moment)
    return date_sub(utc_date, weekday(utc_date))


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO date or datetime into a timestamp literal, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))

"""Date expressions. Dates are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.scalar import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_AND_OFFSET_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def parse_utc_date(text: ColumnOrName) -> Column:
    """The UTC day of '2024-01-05' or '2024-01-05 21:00:00-05:00'; null for any other text."""
    text = as_column(text)
    return F.when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date")).when(
        text.rlike(rf"{_DATE_PATTERN}{_TIME_AND_OFFSET_PATTERN}\z"),
        to_utc_date(text.try_cast("timestamp")),
    )


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the Monday-to-Friday dates in ``[start, end]``, ascending. Requires start <= end."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end), F.lit(1))
    return F.filter(
        F.transform(epoch_days, F.date_from_unix_date), lambda date: F.weekday(date) < 5
    )


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Return the day-of-week (Monday is 0), month and year columns."""
    return {
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "year": F.year(date),
    }

"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    date_sub,
    floor,
    month,
    unix_date,
    unix_seconds,
    when,
    year,
)

from tenorline.conventions import Horizon

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_number(day: Column | str) -> Column:
    """Return a month index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def day_block(day: Column | str, length: int = 64) -> Column:
    """Return the index of the ``length``-day bucket containing ``day``."""
    return floor(unix_date(day) / length)


def horizon_cutoff(end_date: Column | str, horizon: Horizon) -> Column:
    """Return the *exclusive* start date of the horizon ending on ``end_date``."""
    return date_sub(add_months(end_date, -12 * horizon.years), horizon.days)

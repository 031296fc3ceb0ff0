"""Calendar keys of a zone-less timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """The calendar day; midnight starts a day."""
    return F.to_date(ts)


def month_of(ts: Column) -> Column:
    """The month as ``yyyy-MM`` text, whatever the session's time zone."""
    return F.substring(ts.cast("string"), 1, 7)


def iso_week_of(ts: Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(ts)


def iso_year_of(ts: Column) -> Column:
    """The ISO week-numbering year, so 2021-01-01 belongs to 2020."""
    return F.extract(F.lit("YEAROFWEEK"), ts)

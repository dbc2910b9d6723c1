"""Day keys: ``yyyyMMdd`` strings, as the daily partitions are named."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "%Y%m%d"


def shift_day(day: str, n: int) -> str:
    """``day`` plus ``n`` calendar days (``n`` may be negative)."""
    d = _dt.datetime.strptime(day, DAY_FORMAT).date() + _dt.timedelta(days=n)
    return d.strftime(DAY_FORMAT)


def day_no(day: str) -> int:
    """Days since 1970-01-01 of a day key."""
    return (_dt.datetime.strptime(day, DAY_FORMAT).date() - _dt.date(1970, 1, 1)).days


def day_number(day_key: Column) -> Column:
    """Days since 1970-01-01 of a day-key column, as an int."""
    return F.datediff(F.to_date(day_key, "yyyyMMdd"), F.lit(_dt.date(1970, 1, 1)))


def day_key_of(day_no: Column) -> Column:
    """Inverse of :func:`day_number`."""
    return F.date_format(F.date_add(F.lit(_dt.date(1970, 1, 1)), day_no), "yyyyMMdd")


def shift_day_key(day_key: Column, n: int) -> Column:
    """Day-key column minus ``n`` calendar days."""
    return F.date_format(F.date_sub(F.to_date(day_key, "yyyyMMdd"), n), "yyyyMMdd")

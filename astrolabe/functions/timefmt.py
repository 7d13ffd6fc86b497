"""Calendar and epoch expressions.

Times are UTC. Day-of-year text ``yyyy-DDDTHH:mm:ss[.SSS]`` is read field by
field so that impossible dates (day 0, day 366 of a common year, hour 24)
are rejected instead of rolled over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Year, day of year, hour, minute, second and optional milliseconds.
YDOY_PATTERN = r"^([0-9]{4})-([0-9]{3})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{3}))?$"

# Output text forms of a timestamp.
DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ISO_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
YDOY_TEXT = "yyyy.DDD"


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def ydoy_fields(text: Column) -> dict[str, Column]:
    """Integer fields of day-of-year text; all null when the shape does not fit."""
    fits = text.rlike(YDOY_PATTERN)

    def grp(i):
        return F.when(fits, F.regexp_extract(text, YDOY_PATTERN, i).cast("int"))

    ms = F.when(fits, F.coalesce(F.nullif(F.regexp_extract(text, YDOY_PATTERN, 7), F.lit("")).cast("int"),
                                 F.lit(0)))
    return {"year": grp(1), "doy": grp(2), "hour": grp(3), "minute": grp(4), "second": grp(5), "millis": ms}


def ydoy_epoch_ms(f: dict[str, Column]) -> Column:
    """Milliseconds since the epoch of day-of-year fields, null for impossible dates."""
    year, doy = f["year"], f["doy"]
    days_in_year = F.when(is_leap(year), 366).otherwise(365)
    valid = ((doy >= 1) & (doy <= days_in_year) & (f["hour"] <= 23) & (f["minute"] <= 59) & (f["second"] <= 59))
    jan1 = F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long")
    secs = (jan1 + doy - 1) * 86400 + f["hour"] * 3600 + f["minute"] * 60 + f["second"]
    return F.when(valid, secs * 1000 + f["millis"])


def epoch_to_timestamp(epoch: Column, unit: Column) -> Column:
    """Timestamp of an integer epoch in an explicit unit: ``s``, ``ms`` or ``us``."""
    return (F.when(unit == "s", F.timestamp_seconds(epoch))
            .when(unit == "ms", F.timestamp_millis(epoch))
            .when(unit == "us", F.timestamp_micros(epoch)))


def render(ts: Column) -> dict[str, Column]:
    """Text forms of a UTC timestamp."""
    return {"ts_text": F.date_format(ts, DATETIME_TEXT), "iso": F.date_format(ts, ISO_TEXT),
            "ydoy": F.date_format(ts, YDOY_TEXT)}

"""Date and time expressions.

Every expression here gives the same answer whatever the session time zone:
instants are moved to a named zone with ``convert_timezone`` instead of being
read in the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"
# Twelve-hour local text used by the reports and the prediction log.
LOCAL_TEXT_FORMAT = "yyyy-MM-dd hh:mm a"

# Date text accepted by parse_date: YYYY-MM-DD, YYYY/MM/DD or YYYYMMDD (one
# separator throughout), optionally followed by 'T' or a space and a clock time.
DATE_TEXT_PATTERN = (
    r"^(\d{4})([-/]?)(\d{2})\2(\d{2})"
    r"(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Date text to a date; text that is not a real calendar date gives null."""
    text = F.trim(_col(c))
    ok = text.rlike(DATE_TEXT_PATTERN)
    iso = F.concat_ws("-",
                      F.regexp_extract(text, DATE_TEXT_PATTERN, 1),
                      F.regexp_extract(text, DATE_TEXT_PATTERN, 3),
                      F.regexp_extract(text, DATE_TEXT_PATTERN, 4))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def to_zone_wall_clock(ts: Column | str, zone: str) -> Column:
    """Wall-clock time (timestamp without zone) of an instant in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone),
                              _col(ts).cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(to_zone_wall_clock(ts, "UTC"))


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(to_zone_wall_clock(ts, zone))


def forecast_date(text: Column | str) -> Column:
    """ISO timestamp text with an offset to its UTC calendar date.

    ``2023-11-10T21:00:00-05:00`` gives 2023-11-11; unparseable text gives null.
    """
    return utc_date(F.try_to_timestamp(_col(text)))


def format_local_time(ts: Column | str, zone: str = LOCAL_ZONE,
                      fmt: str = LOCAL_TEXT_FORMAT) -> Column:
    """Instant to local twelve-hour text, daylight saving applied."""
    return F.date_format(to_zone_wall_clock(ts, zone), fmt)


def epoch_millis_to_local_text(ms: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Epoch milliseconds to local twelve-hour text."""
    return format_local_time(F.timestamp_millis(_col(ms)), zone)


def parse_local_time(text: Column | str, zone: str = LOCAL_ZONE,
                     fmt: str = LOCAL_TEXT_FORMAT) -> Column:
    """Local twelve-hour text back to an instant."""
    wall = F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from one instant to a later one, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def calendar_columns(c: str) -> dict[str, Column]:
    """The fifteen calendar predictors of a date column, prefixed with its name.

    week counts 7-day blocks from 1 January (not ISO weeks); wday and mweek use
    Sunday = 1; mday7 is ``day div 7 + 1``.
    """
    d = F.col(c)
    day = F.dayofmonth(d)
    yday = F.dayofyear(d)
    week = F.floor((yday - 1) / 7) + 1
    first_wday = F.dayofweek(F.trunc(d, "month"))
    parts = {
        "year": F.year(d),
        "half": F.when(F.month(d) <= 6, 1).when(d.isNotNull(), 2),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": day,
        "wday": F.dayofweek(d),
        "mday": day,
        "qday": F.datediff(d, F.trunc(d, "quarter")) + 1,
        "yday": yday,
        "mweek": F.floor((day + first_wday - 2) / 7) + 1,
        "week": week,
        "week2": week % 2,
        "week3": week % 3,
        "week4": week % 4,
        "mday7": F.floor(day / 7) + 1,
    }
    return {f"{c}_{k}": v.cast("int") for k, v in parts.items()}

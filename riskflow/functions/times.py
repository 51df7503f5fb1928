"""UTC date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.numbers import floor_to_multiple
from riskflow.functions.text import is_full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_FIRST_DATE = r"(\d\d)/(\d\d)/(\d{4})"
_ISO_LOCAL_TIME = _ISO_DATE + r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(is_full_match(text, _ISO_DATE), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    utc_text = F.concat(text, F.lit("Z"))
    return F.when(
        is_full_match(text, _ISO_DATE + r" \d\d:\d\d:\d\d"),
        utc_text.try_cast("timestamp"),
    )


def birth_date(text: Column) -> Column:
    """Parse a date in either export format, ``yyyy-MM-dd`` or ``dd/MM/yyyy``, returning null if invalid."""
    return parse_iso_date(F.regexp_replace(text, rf"\A{_DAY_FIRST_DATE}\z", "$3-$2-$1"))


def parse_payment_time(text: Column) -> Column:
    """Parse an export timestamp, ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm``, returning null if invalid."""
    return parse_iso_timestamp(
        F.regexp_replace(text, rf"\A{_DAY_FIRST_DATE} (\d\d:\d\d)\z", "$3-$2-$1 $4:00")
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 extended-format timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    with_offset = F.when(
        is_full_match(text, _ISO_LOCAL_TIME + _ISO_OFFSET), with_seconds
    ).when(is_full_match(text, _ISO_LOCAL_TIME), F.concat(with_seconds, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).try_cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_date(epoch_seconds), "month")


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(timestamp), period_seconds)
    )


def age_in_years(dob: Column, as_of_date: Column) -> Column:
    """Return the age on ``as_of_date``, or null before birth. Leap-day birthdays fall on 1 March in non-leap years."""

    def month_and_day(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    before_birthday = (month_and_day(as_of_date) < month_and_day(dob)).cast("int")
    return F.when(dob <= as_of_date, F.year(as_of_date) - F.year(dob) - before_birthday)

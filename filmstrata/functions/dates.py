"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MICROSECONDS_PER_DAY = _SECONDS_PER_DAY * 1_000_000

# ISO 8601 timestamps: the common format used by exports, then the general one (basic or extended, any precision).
_COMMON_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
_ISO_DATE_PATTERN = r"(\d{4})(-?)(\d\d\2\d\d|W\d\d\2[1-7]|\d{3})"
_ISO_TIME_PATTERN = (
    r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?"
)
_ISO_TIMESTAMP_PATTERN = rf"^{_ISO_DATE_PATTERN}(?:[T ]{_ISO_TIME_PATTERN})?\z"


def inclusive_date_range(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the range from {first_day} to {last_day} ends before it begins"
        )
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds, or return null if invalid. The zone defaults to UTC."""
    fast_path = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    # A single-element array binds the input to a lambda variable, so the plan does not repeat it for each component.
    fallback = F.get(F.transform(F.array(text), _parse_general_iso_timestamp), 0)
    return F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), fast_path).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), fallback
    )


def _parse_general_iso_timestamp(text: Column) -> Column:
    time_on_epoch_date = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "1970-01-01 $4:$5:$6.$70 UTC$8"
    )
    time_of_day = F.regexp_replace(
        time_on_epoch_date, "(?<=[ :])(?=[:.])", "00"
    ).try_cast("timestamp_ltz")
    day = _parse_iso_date(
        F.left(text, F.lit(4)),
        F.replace(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 3), F.lit("-")),
    )
    return F.timestamp_micros(
        F.unix_date(day) * _MICROSECONDS_PER_DAY + F.unix_micros(time_of_day)
    )


def _parse_iso_date(year: Column, suffix: Column) -> Column:
    """Parse a year plus a calendar (0403), week (W136) or ordinal (093) date suffix; return null if invalid."""

    def slice_suffix(start: int, length: int) -> Column:
        return F.substring(suffix, start, length)

    week, weekday, day_of_year = (
        slice_suffix(*span).try_cast("int") for span in [(2, 2), (4, 1), (1, 3)]
    )
    jan_4 = F.concat(year, F.lit("-01-04")).try_cast("date")
    week_date = F.date_add(jan_4, 7 * (week - 1) + weekday - 1 - F.weekday(jan_4))
    ordinal_date = F.date_add(jan_4, day_of_year - 4)
    return (
        F.when(
            suffix.startswith("W"), F.when(F.weekofyear(week_date) == week, week_date)
        )
        .when(
            F.length(suffix) == 3,
            F.when(F.dayofyear(ordinal_date) == day_of_year, ordinal_date),
        )
        .otherwise(
            F.concat_ws("-", year, slice_suffix(1, 2), slice_suffix(3, 2)).try_cast(
                "date"
            )
        )
    )

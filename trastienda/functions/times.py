"""Date and time expressions. Timestamps are naive UTC, regardless of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    minute,
    month,
    quarter,
    rpad,
    timestamp_add,
    trunc,
    unix_micros,
    weekofyear,
    when,
    year,
)

from trastienda.functions import ColumnOrName, as_column
from trastienda.tables.declaration import TIME

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_POS_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_UTC_OFFSET_PATTERN = r"[T ].*[+-][0-9:]+\z"

# Day and month names are padded with spaces to the length of the longest one.
_CALENDAR_NAME_WIDTH = 9


def timestamp_literal(value: datetime | None) -> Column:
    """Build a timestamp literal. Plain `F.lit` would interpret it in the system time zone."""
    return lit(value and value.isoformat()).cast(TIME)


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal, comparable with the difference of two timestamps."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def parse_pos_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_POS_TIMESTAMP_PATTERN), text.try_cast(TIME))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp to UTC, returning null if invalid. No offset means UTC."""
    text = as_column(text)
    epoch_micros = unix_micros(text.try_cast("timestamp_ltz"))
    utc_timestamp = timestamp_add(
        "MICROSECOND", epoch_micros, timestamp_literal(datetime(1970, 1, 1))
    )
    parsed = when(text.rlike(_UTC_OFFSET_PATTERN), utc_timestamp).otherwise(
        text.try_cast(TIME)
    )
    return when(text.rlike(_DATE_PATTERN), parsed)


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(day_of(time), "month")


def floor_timestamp(time: ColumnOrName, minutes: int) -> Column:
    """Round `time` down to the start of its `minutes`-long window, aligned to midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    midnight = day_of(time).cast(TIME)
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return a date's calendar attributes. Weeks are ISO weeks, and weekday 1 is Sunday."""
    return {
        "anio": year(day),
        "mes": month(day),
        "dia": dayofmonth(day),
        "trimestre": quarter(day),
        "semana": weekofyear(day),
        "dia_semana": dayofweek(day),
        "es_fin_semana": dayofweek(day).isin(1, 7),
    }


def calendar_names(day: ColumnOrName) -> dict[str, Column]:
    """Return a date's English weekday and month names, padded to a fixed width."""
    return {
        "nombre_dia": rpad(date_format(day, "EEEE"), _CALENDAR_NAME_WIDTH, " "),
        "nombre_mes": rpad(date_format(day, "MMMM"), _CALENDAR_NAME_WIDTH, " "),
    }

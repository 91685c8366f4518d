"""Parse timestamps and assign them to windows and timeframes. The session time zone must be UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertworth.functions.logic import any_of, as_column, keys_where
from alertworth.functions.text import stripped
from alertworth.settings import Settings, Timeframe

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?)?\z"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a timestamp; null for other formats and invalid values.

    The format is validated first because a plain cast parses '45000' as a year. The cast also accepts
    an offset only after seconds, so missing seconds are filled in.
    """
    text = stripped(text)
    with_seconds = F.regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00")
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(_ISO_TIME_PATTERN), timestamp)


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(time), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(time: Column, delta: timedelta) -> Column:
    """Add `delta` to a timestamp. Unlike Python's datetime, this supports results before year 1."""
    return F.timestamp_micros(F.unix_micros(time) + delta // timedelta(microseconds=1))


def first_run_date_at_or_after(time: Column, settings: Settings) -> Column:
    """Return the date of the first run at or after `time`, given daily runs at the time of day of `settings.as_of`."""
    return F.date_add(
        F.to_date(
            shift_timestamp(
                time, settings.today - settings.as_of - timedelta(microseconds=1)
            )
        ),
        1,
    )


def windows_containing(time: Column, settings: Settings) -> Column:
    """Return the names of the trailing windows whose cutoff is at or before `time`, shortest first."""
    return keys_where(
        {
            window.name: time >= settings.cutoff(window.days)
            for window in settings.windows
        }
    )


def window_position(name: Column | str, settings: Settings) -> Column:
    """Return a window's 1-based position, with windows ordered shortest first."""
    return F.array_position(
        F.lit([window.name for window in settings.windows]), as_column(name)
    )


def in_timeframe(time: Column, timeframe: Timeframe, settings: Settings) -> Column:
    start = timeframe.start(settings.today)
    end = timeframe.end(settings.today)
    return time >= start if end is None else time.between(start, end)


def in_any_timeframe(time: Column, settings: Settings) -> Column:
    """Check whether `time` is in any timeframe. Unlike `timeframes_containing`, this allows predicate pushdown."""
    return any_of(in_timeframe(time, frame, settings) for frame in settings.timeframes)


def timeframes_containing(time: Column, settings: Settings) -> Column:
    """Return the names of the replay timeframes that contain `time`."""
    return keys_where(
        {
            frame.name: in_timeframe(time, frame, settings)
            for frame in settings.timeframes
        }
    )


def explode_timeframes(settings: Settings) -> Column:
    """Explode each row into one row per timeframe, adding timeframe, lower_bound and upper_bound."""
    structs = [
        F.struct(
            F.lit(frame.name).alias("timeframe"),
            F.lit(frame.start(settings.today)).alias("lower_bound"),
            F.lit(frame.end(settings.today)).cast("timestamp").alias("upper_bound"),
        )
        for frame in settings.timeframes
    ]
    return F.inline(F.array(*structs))

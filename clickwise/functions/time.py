"""Event-time helpers.

Event times are kept as epoch numbers (seconds or milliseconds) end to end.
Window bounds are epoch seconds as well, so no result depends on the session
time zone; text rendering is an explicit, UTC-pinned step. Where a day or a
clock time belongs to a place, its zone is named (``America/New_York``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"

# Layout of the access-log time field: two-digit day and month, four-digit
# year, 24-hour clock, for example 04/03/2024:00:05:57.
_LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(col: Column | str, step: int) -> Column:
    """Round an epoch number down to a multiple of ``step`` (also for negative times)."""
    c = _col(col)
    return c - F.pmod(c, F.lit(step))


def sliding_window_ends(t: Column | str, size: int, slide: int) -> Column:
    """Array of the ends of every ``size``-long window, sliding by ``slide``, that holds ``t``.

    Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide``; a time
    ``t`` lies in the windows whose end is in ``(t, t + size]``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    first = floor_to(t, slide) + F.lit(slide)
    return F.sequence(first, first + F.lit(size - slide), F.lit(slide))


def parse_log_time(col: Column | str, zone: str = UTC) -> Column:
    """Epoch seconds of a ``dd/MM/yyyy:HH:mm:ss`` text read as clock time in ``zone``; null when it is not a real time.

    The shape check rejects one-digit fields and two-digit years; the cast
    rejects day 32, month 13, 31 February, hour 24 and similar. A time that
    the clocks skip in spring counts on from the last one before the gap; of a
    time that occurs twice in autumn, the first is taken.
    """
    c = _col(col)
    clock = F.concat(c.substr(7, 4), F.lit("-"), c.substr(4, 2), F.lit("-"), c.substr(1, 2), F.lit(" "), c.substr(12, 8))
    if zone == UTC:  # a time without a zone is read several times as fast as one with a zone's name
        since = clock.try_cast("timestamp_ntz") - F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
        seconds = since.cast("interval second").cast("bigint")
    else:
        seconds = F.unix_seconds(F.concat(clock, F.lit(f" {zone}")).try_cast("timestamp"))
    return F.when(c.rlike(_LOG_TIME_SHAPE), seconds)


def local_time(epoch_s: Column | str, zone: str) -> Column:
    """Date and clock time in ``zone`` (without a zone of its own) at an epoch-seconds column; null beyond the year 5138."""
    c = _col(epoch_s)
    since = F.make_dt_interval(secs=F.when(F.abs(c) < 10**11, c))
    return F.convert_timezone(F.lit(UTC), F.lit(zone), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + since)


def day_of(epoch_s: Column | str, zone: str = UTC) -> Column:
    """Calendar date of an epoch-seconds column in ``zone``, whose days may have 23 or 25 hours."""
    if zone != UTC:
        return local_time(epoch_s, zone).cast("date")
    return F.date_from_unix_date(F.floor(_col(epoch_s) / F.lit(86400)).cast("int"))


def day_number(epoch_s: Column | str) -> Column:
    """Whole days from 1970-01-01 to an epoch-seconds column, rounded down; exact for any 64-bit number."""
    c = _col(epoch_s)
    whole = F.call_function("div", c, F.lit(86400))
    return F.when(c % 86400 < 0, whole - 1).otherwise(whole)


def format_epoch_ms(epoch_ms: Column | str, fraction_digits: int = 1) -> Column:
    """Render epoch milliseconds in UTC as ``yyyy-MM-dd HH:mm:ss`` plus a fraction.

    ``fraction_digits`` is 1 for tenths (``.0``), 3 for milliseconds (``.123``)
    and 0 for none. The text is built from the zone-free calendar date and the
    time of day, so the session time zone has no effect; text order equals time
    order for the week-scale ranges the jobs cover.
    """
    ms = _col(epoch_ms)
    day = F.floor(ms / F.lit(86_400_000))
    ms_of_day = ms - day * F.lit(86_400_000)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    sec_of_day = F.floor(ms_of_day / F.lit(1000))
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(sec_of_day / F.lit(3600)).cast("int"),
        F.floor(F.pmod(sec_of_day, F.lit(3600)) / F.lit(60)).cast("int"),
        F.pmod(sec_of_day, F.lit(60)).cast("int"),
    )
    text = F.concat_ws(" ", date_text, clock)
    if fraction_digits <= 0:
        return text
    frac = F.lpad(F.pmod(ms_of_day, F.lit(1000)).cast("string"), 3, "0").substr(1, fraction_digits)
    return F.concat(text, F.lit("."), frac)

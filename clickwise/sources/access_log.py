"""Ingest of raw web-server access log lines.

A line looks like ``IP - - dd/MM/yyyy:HH:mm:ss ZONE METHOD URL [PROTO STATUS BYTES]``.
It is split on single spaces with no trimming, so a doubled or leading space
makes an empty field. Field 0 is the client IP, 3 the time (in the zone that
the caller names, UTC by default; the line's zone field is ignored), 5 the method and 6 the URL. A line is malformed when it
has fewer than 7 fields, field 3 is not a real ``dd/MM/yyyy:HH:mm:ss`` time, or
the URL is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import UTC, parse_log_time


def _split(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``lines`` with their parts as ``_parts``; by way of ``explode``, since Spark would split a line anew at each use of a plain column."""
    return lines.select("*", F.explode(F.array(F.split(F.col(value_col), " ", -1))).alias("_parts"))


def _fields(zone: str = UTC) -> dict[str, Column]:
    parts = F.col("_parts")
    event_time = parse_log_time(F.get(parts, 3), zone)
    url = F.get(parts, 6)
    ok = (F.size(parts) >= F.lit(7)) & event_time.isNotNull() & (url != F.lit(""))
    return {
        "ip": F.get(parts, 0),
        "event_time": event_time,
        "method": F.get(parts, 5),
        "url": url,
        "well_formed": F.coalesce(ok, F.lit(False)),
    }


def tag_access_log(lines: DataFrame, value_col: str = "value", zone: str = UTC) -> DataFrame:
    """All lines with the parsed fields and a ``well_formed`` flag."""
    f = _fields(zone)
    others = [c for c in lines.columns if c != value_col]
    return _split(lines, value_col).select(
        *others,
        F.col(value_col),
        f["well_formed"].alias("well_formed"),
        f["ip"].alias("ip"),
        f["event_time"].alias("event_time"),
        f["method"].alias("method"),
        f["url"].alias("url"),
    )


def parse_access_log(lines: DataFrame, zone: str = UTC) -> DataFrame:
    """Typed requests ``(line_no, ip, event_time, method, url)`` of the well-formed lines."""
    f = _fields(zone)
    return _split(lines).where(f["well_formed"]).select(
        "line_no",
        f["ip"].alias("ip"),
        f["event_time"].alias("event_time"),
        f["method"].alias("method"),
        f["url"].alias("url"),
    )


def malformed_access_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with their ``line_no``, for a quarantine table."""
    f = _fields()
    return _split(lines).where(~f["well_formed"]).select("line_no", "value")


def status_of_line(value: Column) -> Column:
    """The HTTP status in field 8 of a line; null where the field is missing or is not three digits."""
    status = F.get(F.split(value, " ", -1), 8)
    return F.when(status.rlike("^[0-9]{3}\\z"), status.cast("int"))

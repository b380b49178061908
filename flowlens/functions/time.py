"""Time windows and UTC buckets.

Buckets are computed from epoch seconds, so they are UTC whatever the session time
zone is, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME = "TimeReceived"


def as_instant(as_of: str | datetime | None) -> datetime | None:
    """Parse an ``as_of`` argument; naive values are taken as UTC."""
    if as_of is None:
        return None
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def instant_lit(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime (independent of session time zone)."""
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def in_window(df: DataFrame, as_of: str | datetime | None, *, days: float = 0, hours: float = 0,
              minutes: float = 0, column: str = TIME) -> DataFrame:
    """Rows with ``as_of - length < time <= as_of``.

    With ``as_of=None`` the window ends at ``current_timestamp()``.  When the frame is
    date-partitioned (``flow_date`` column) the matching partition predicate is added
    too, since a predicate on the time column alone does not prune partitions.
    """
    length = timedelta(days=days, hours=hours, minutes=minutes)
    moment = as_instant(as_of)
    if moment is None:
        end = F.current_timestamp()
        start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(length.total_seconds()))
        out = df.filter((F.col(column) > start) & (F.col(column) <= end))
        if "flow_date" in df.columns:
            out = out.filter(F.col("flow_date") >= utc_date(start))
        return out
    start_m = moment - length
    out = df.filter((F.col(column) > instant_lit(start_m)) & (F.col(column) <= instant_lit(moment)))
    if "flow_date" in df.columns:
        out = out.filter((F.col("flow_date") >= F.lit(start_m.date())) & (F.col("flow_date") <= F.lit(moment.date())))
    return out


def up_to(df: DataFrame, as_of: str | datetime | None, column: str = TIME) -> DataFrame:
    """Rows with ``time <= as_of`` (everything when ``as_of`` is None)."""
    moment = as_instant(as_of)
    if moment is None:
        return df.filter(F.col(column) <= F.current_timestamp())
    out = df.filter(F.col(column) <= instant_lit(moment))
    if "flow_date" in df.columns:
        out = out.filter(F.col("flow_date") <= F.lit(moment.date()))
    return out


def floor_seconds(col: Column | str, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)) * F.lit(seconds))


def utc_minute(col: Column | str = TIME) -> Column:
    return floor_seconds(col, 60)


def utc_hour(col: Column | str = TIME) -> Column:
    return floor_seconds(col, 3600)


def utc_date(col: Column | str = TIME) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400 * 1_000_000)).cast("int"))


def hour_in_tz(col: Column | str, tz: str) -> Column:
    """Start of the hour in time zone ``tz``, as an instant."""
    if tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc_hour(col)
    c = F.col(col) if isinstance(col, str) else col
    local = F.from_utc_timestamp(c, tz)
    return F.to_utc_timestamp(utc_hour(local), tz)


def hour_of_day(col: Column | str, tz: str = "UTC") -> Column:
    """Hour of day 0..23 of the instant in time zone ``tz``."""
    c = F.col(col) if isinstance(col, str) else col
    if tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        secs = F.floor(F.unix_micros(c) / F.lit(1_000_000))
    else:
        secs = F.floor(F.unix_micros(F.from_utc_timestamp(c, tz)) / F.lit(1_000_000))
    return F.pmod(F.floor(secs / F.lit(3600)), F.lit(24)).cast("int")


def utc_text(col: Column | str, microseconds: bool = False) -> Column:
    """The instant as UTC text such as 2024-01-01T22:59:59, whatever the session time
    zone, also in hours that the zone skips or repeats."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    # A timestamp without time zone is written as it stands.
    utc = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string")
    text = F.replace(F.substring(utc, 1, 19), F.lit(" "), F.lit("T"))
    if not microseconds:
        return text
    return F.concat(text, F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in minutes as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(60_000_000.0)

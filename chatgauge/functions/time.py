"""Epoch-based UTC time arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
DAY_MS = DAY_S * 1_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(moment: datetime | None = None) -> datetime:
    """Convert `moment` (default: now) to UTC. Naive datetimes are assumed to be in UTC."""
    if moment is None:
        return datetime.now(timezone.utc)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def timestamp_literal(moment: datetime | None = None) -> Column:
    """Return `utc(moment)` as a timestamp literal."""
    return F.timestamp_micros(F.lit((utc(moment) - EPOCH) // timedelta(microseconds=1)))


def utc_date_key(as_of: datetime | None = None) -> str:
    """Format the UTC date of `as_of` as a yyyyMMdd date key."""
    return utc(as_of).strftime("%Y%m%d")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    """Add `seconds` of elapsed time to `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def just_before(ts: Column | str) -> Column:
    """Return the timestamp one microsecond before `ts`."""
    return F.timestamp_micros(F.unix_micros(ts) - 1)


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed microseconds from `start_ts` to `end_ts`."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def slot(ts: Column | str, bucket_s: int) -> Column:
    """Return the index of the epoch-aligned bucket of `bucket_s` seconds that contains `ts`."""
    return floor_div(F.unix_micros(ts), bucket_s * MICROS_PER_SECOND)


def floor_timestamp(ts: Column | str, bucket_s: int) -> Column:
    """Return the start of the epoch-aligned bucket of `bucket_s` seconds that contains `ts`."""
    return F.timestamp_seconds(slot(ts, bucket_s) * bucket_s)


def epoch_day(ts: Column | str) -> Column:
    """Return the number of UTC days since the Unix epoch."""
    return slot(ts, DAY_S).cast("int")


def day_key(day: Column | str) -> Column:
    """Format an `epoch_day` as yyyyMMdd."""
    date = F.date_from_unix_date(day)
    date_int = F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    return F.lpad(date_int.cast("string"), 8, "0")


def date_key(ts: Column | str) -> Column:
    """Format the UTC date of `ts` as yyyyMMdd."""
    return day_key(epoch_day(ts))


def time_ms(ts: Column | str) -> Column:
    """Return the milliseconds from UTC midnight to `ts`."""
    return F.pmod(F.unix_millis(ts), F.lit(DAY_MS))


def from_history_key(
    date: Column | str = "date_key", time: Column | str = "time_ms"
) -> Column:
    """Reconstruct a timestamp from its `date_key` and `time_ms`."""
    parts = (
        F.substring(date, pos, width).cast("int")
        for pos, width in ((1, 4), (5, 2), (7, 2))
    )
    midnight_ms = F.unix_date(F.make_date(*parts)).cast("long") * DAY_MS
    return F.timestamp_millis(
        midnight_ms + (F.col(time) if isinstance(time, str) else time)
    )


def iso_time(ts: Column | str) -> Column:
    """Format `ts` in the ISO 8601 wire format, such as 2024-02-29T23:59:41.250Z."""
    millis = time_ms(ts)

    def format_part(unit_ms: int, modulus: int, width: int) -> Column:
        return F.lpad((F.floor(millis / unit_ms) % modulus).cast("string"), width, "0")

    date_str = F.date_from_unix_date(epoch_day(ts)).cast("string")
    time_str = F.concat_ws(
        ":",
        format_part(3_600_000, 24, 2),
        format_part(60_000, 60, 2),
        format_part(1_000, 60, 2),
    )
    return F.concat(
        date_str, F.lit("T"), time_str, F.lit("."), format_part(1, 1_000, 3), F.lit("Z")
    )

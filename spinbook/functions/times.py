"""Parsing and arithmetic for timezone-naive timestamps (``timestamp_ntz``).

Several built-ins (``date_trunc``, ``date_format``, ``timestampdiff``) convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_TIME_PATTERN = rf"^{_DATE_PATTERN}([ T]{_TIME_PATTERN}(\.[0-9]+)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?\z"
_FEED_TIME_PATTERN = rf"^{_DATE_PATTERN} {_TIME_PATTERN}\.[0-9]{{1,6}} UTC\z"


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, ignoring fractional seconds and any UTC offset. Return null if invalid."""
    return F.when(
        text.rlike(_ISO_TIME_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_feed_time(text: Column) -> Column:
    """Parse a feed timestamp such as ``2024-03-14 09:30:00.12345 UTC``. Return null for any other format."""
    return F.when(
        text.rlike(_FEED_TIME_PATTERN),
        F.substring_index(text, " ", 2).try_cast("timestamp_ntz"),
    )


def format_feed_time(timestamp: Column) -> Column:
    """Format a feed timestamp with six fractional digits. Inverse of :func:`parse_feed_time`."""
    with_dot = F.overlay(timestamp.cast("string"), F.lit("."), 20)
    return F.concat(F.rpad(with_dot, 26, "0"), F.lit(" UTC"))


def microseconds_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def truncate_to_minute(timestamp: Column) -> Column:
    return timestamp - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), timestamp))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return a monotonic time bucket index that increases by one every ``bucket_seconds``."""
    epoch_seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )
    return F.floor(epoch_seconds / bucket_seconds)


def parse_day_key(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` key as a date. Return null unless it is a valid date in exactly that format."""
    return F.when(
        text.rlike(r"^[0-9]{8}\z"),
        F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3").try_cast("date"),
    )


def list_day_keys(start: date | None = None, end: date | None = None) -> list[str]:
    """Return the ``yyyyMMdd`` keys from ``start`` to ``end`` inclusive. Both default to yesterday."""
    yesterday = date.today() - timedelta(days=1)
    start, end = start or yesterday, end or yesterday
    return [
        f"{start + timedelta(days=n):%Y%m%d}" for n in range((end - start).days + 1)
    ]

"""Time bucketing and ISO 8601 parsing and formatting, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.functions import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Accepted format: a date and time with up to six fractional digits and an optional UTC offset.
_ISO_LOCAL = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_ISO_ZONE = r"([Zz]|[+-]\d\d:?\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_datetime(dt: datetime, width: timedelta) -> datetime:
    """Round a timezone-aware datetime down to a bucket boundary."""
    return dt - (dt - EPOCH) % width


def ceil_datetime(dt: datetime, width: timedelta) -> datetime:
    """Round a timezone-aware datetime up to a bucket boundary."""
    return dt + (EPOCH - dt) % width


def bucket_offset_micros(ts: ColumnOrName, width: timedelta) -> Column:
    """Return a timestamp's offset from the start of its bucket, in microseconds."""
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(width)))


def floor_time(ts: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    return F.timestamp_micros(F.unix_micros(ts) - bucket_offset_micros(ts, width))


def minute_bucket(ts: ColumnOrName = "ts") -> Column:
    """Truncate a timestamp to its UTC minute, aliased as ``minute_bucket``."""
    return floor_time(ts, MINUTE).alias("minute_bucket")


def bucket_number(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of a timestamp's bucket, counted from the epoch."""
    return F.call_function(
        "div",
        F.unix_micros(ts) - bucket_offset_micros(ts, width),
        F.lit(to_micros(width)),
    )


def minute_number(ts: ColumnOrName = "minute_bucket") -> Column:
    """Return whole minutes since the epoch, for computing differences between minutes."""
    return bucket_number(ts, MINUTE)


def shift_time(
    ts: ColumnOrName, step: timedelta, num_steps: Column | int = 1
) -> Column:
    """Shift a timestamp by ``step * num_steps``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(to_micros(step)).cast("long") * num_steps
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    text = as_column(text)
    with_zone = F.when(text.rlike(rf"\A{_ISO_LOCAL}{_ISO_ZONE}\z"), F.upper(text)).when(
        text.rlike(rf"\A{_ISO_LOCAL}\z"), F.concat(text, F.lit("Z"))
    )
    return with_zone.try_cast("timestamp")


def iso_text(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``, omitting a zero fraction."""
    fraction = F.when(
        bucket_offset_micros(ts, SECOND) > 0, _format_fractional_seconds(ts, 6)
    ).otherwise("")
    return F.concat(
        F.replace(_format_utc(ts), F.lit(" "), F.lit("T")), fraction, F.lit("+00:00")
    )


def format_time_of_day(ts: ColumnOrName, digits: int = 0) -> Column:
    """Format the UTC time as ``HH:mm:ss``, truncating fractional seconds to ``digits`` digits."""
    hms = F.right(_format_utc(ts), F.lit(len("HH:mm:ss")))
    return F.concat(hms, _format_fractional_seconds(ts, digits)) if digits else hms


def _format_utc(ts: ColumnOrName) -> Column:
    # Format via timestamp_ntz, because date_format would apply the session time zone.
    since_epoch = F.lit(SECOND) * F.unix_seconds(ts)
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def _format_fractional_seconds(ts: ColumnOrName, digits: int) -> Column:
    padded = F.lpad(bucket_offset_micros(ts, SECOND).cast("string"), 6, "0")
    return F.concat(F.lit("."), F.substring(padded, 1, digits))

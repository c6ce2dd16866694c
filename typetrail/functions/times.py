"""UTC timestamp and date helpers. All results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# The interval between scheduled loads, and the rebuild lookback window for late-arriving files.
LOAD_INTERVAL = timedelta(hours=6)
LOOKBACK = timedelta(days=7)

# An ISO 8601 extended date with an optional time, which may include a UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)?)?\z"
)
# The timestamp format that browsers send.
BROWSER_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"

# Epoch values above this threshold are treated as milliseconds, all others as seconds.
MAX_EPOCH_SECONDS = 10**10
# Epoch milliseconds at the start of year 1 (inclusive) and year 10000 (exclusive).
VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_800_000)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC."""
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return duration_to_micros(to_utc(timestamp) - EPOCH)


def timestamp_lit(timestamp: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_epoch_micros(timestamp)))


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse the named string column as an ISO 8601 timestamp, returning null for invalid values.

    Spark's cast accepts unwanted input ('2026', padded text), rejects valid input (an offset after minutes),
    and defaults to the session time zone. The format is therefore validated and normalized before the cast.
    """
    time_part = rf"regexp_extract({col_name}, r'[T ]([\d:.]+)')"
    offset = rf"regexp_extract({col_name}, r':.*([+-].*)')"
    normalized = f"concat(left({col_name}, 10), 'T', {time_part}, substr('00:00:00', length({time_part}) + 1), 'UTC', {offset})"
    return F.expr(
        f"""
        try_cast(CASE WHEN {col_name} RLIKE r'{BROWSER_TIMESTAMP_PATTERN}' THEN {col_name}
                      WHEN {col_name} RLIKE r'{ISO_TIMESTAMP_PATTERN}' THEN {normalized} END AS timestamp)"""
    )


def epoch_to_timestamp(epoch_value: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    millis = F.when(epoch_value > MAX_EPOCH_SECONDS, epoch_value).otherwise(
        epoch_value * 1000
    )
    return F.timestamp_millis(
        F.when(_is_valid_epoch_millis(millis), F.floor(millis).cast("bigint"))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as browsers do: 'YYYY-MM-DDTHH:MM:SS.mmmZ'."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    return F.when(F.isnotnull(timestamp), F.to_csv(F.struct(timestamp), options))


def day_partition_path(zone: str, timestamp: Column | str) -> Column:
    """Build the partition path '<zone>/YYYY/MM/DD' from a timestamp's UTC date."""
    return F.concat(
        F.lit(f"{zone}/"), F.translate(to_utc_date(timestamp).cast("string"), "-", "/")
    )


def format_short_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format the date in the given time zone like 'Feb 3', or as '-' if it is null or outside the years 1 to 9999."""
    local_timestamp = F.from_utc_timestamp(timestamp, time_zone)
    day = to_utc_date(local_timestamp)
    label = F.concat_ws(" ", F.monthname(day), F.dayofmonth(day))
    return F.when(
        _is_valid_epoch_millis(F.unix_millis(local_timestamp)), label
    ).otherwise("-")


def next_load_time(
    timestamp: Column | str, interval: timedelta = LOAD_INTERVAL
) -> Column:
    """Return the first scheduled load time at or after a timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(duration_to_micros(interval)))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_to_micros(duration))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncating each to a browser's millisecond precision."""
    return F.unix_millis(end) - F.unix_millis(start)


def _is_valid_epoch_millis(millis: Column) -> Column:
    return (millis >= VALID_EPOCH_MS_RANGE[0]) & (millis < VALID_EPOCH_MS_RANGE[1])

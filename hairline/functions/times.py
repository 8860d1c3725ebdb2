"""UTC time arithmetic that doesn't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
)

# Durations are in integer microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def floor_to(micros: Column, duration: int) -> Column:
    return micros - pmod(micros, lit(duration))


def ceil_to(micros: Column, duration: int) -> Column:
    return micros + pmod(-micros, lit(duration))


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(floor_to(unix_micros(timestamp), HOUR))


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses to_csv because date_format has no time zone argument."""
    return to_csv(struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern})

"""Parsing of event-time text, and column names taken from the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date and time written yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss,
# optionally followed by a fraction of a second.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?\z"


def parse_event_time(c: str | Column) -> Column:
    """Read order time text as a UTC timestamp; anything else gives NULL.

    Only the two ISO layouts are accepted; junk, epoch digits, other layouts and
    impossible dates (month 13, 30 February) give NULL instead of an error.
    The session time zone must be UTC.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def quoted(name: str) -> str:
    """A column name as Spark reads it literally, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"

"""Event-time column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gridlens.config import DEFAULT_CONFIG, GridConfig

# ISO-8601 date and time, 'T' or space separated, optional fraction, optional
# 'Z' or numeric offset. Text without a zone is read in the session time zone,
# which the library pins to UTC.
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                r"(Z|[+-]\d{2}(:?\d{2})?)?$")


def parse_iso_time(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; anything else gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(c))


def parse_event_time(text: Column | str, now: Column | None = None) -> Column:
    """ISO-8601 text to a timestamp, falling back to ``now`` when unusable."""
    fallback = now if now is not None else F.current_timestamp()
    return F.coalesce(parse_iso_time(text), fallback)


def time_features(ts: Column | str) -> tuple[Column, Column]:
    """Hour of day (UTC) and weekday with Monday = 0; both 0 for a null time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.coalesce(F.hour(c), F.lit(0)).cast("int")
    weekday = F.coalesce(F.weekday(c), F.lit(0)).cast("int")
    return hour, weekday


def minute_label(ts: Column | str, pattern: str = "HH:mm") -> Column:
    """Floors a timestamp to the minute and writes it with ``pattern``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.date_trunc("minute", c), pattern)


def cycle_start(cycle: Column, cfg: GridConfig = DEFAULT_CONFIG) -> Column:
    """When a cycle begins; it ends when the next one begins."""
    first = F.unix_micros(F.lit(cfg.first_cycle_start).cast("timestamp"))
    return F.timestamp_micros(first + (cycle.cast("long") - 1) * cfg.cycle_minutes * 60_000_000)


def cycle_at(time: Column, cfg: GridConfig = DEFAULT_CONFIG) -> Column:
    """The cycle that a time falls into."""
    since = F.unix_micros(time) - F.unix_micros(F.lit(cfg.first_cycle_start).cast("timestamp"))
    return (F.floor(since / (cfg.cycle_minutes * 60_000_000)) + 1).cast("int")

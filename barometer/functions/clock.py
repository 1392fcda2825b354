"""Wall clocks, event times and zone conversions.

Readings carry their event time as local wall-clock text with no offset.
We represent such a wall clock as the timestamp whose UTC wall clock equals
the text, exactly as Spark's parser does in a UTC session, so truncation,
dates and differences are plain timestamp arithmetic.  Conversions to and
from true instants name the zone explicitly.  Callers run the session in
UTC (``barometer.session.pin_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barometer import presets

# Text shape of a wall clock in presets.TIME_FORMAT; the parser then rejects
# impossible dates and times.
WALL_CLOCK_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly; null for any other text or an impossible date."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(WALL_CLOCK_SHAPE), parsed)


def event_date(text: Column) -> Column:
    """Date of a valid wall-clock text, else null."""
    return F.to_date(event_time(text))


def local_text(instant: Column, zone: str = presets.DISPLAY_ZONE,
               fmt: str = presets.TIME_FORMAT) -> Column:
    """Format an instant as wall-clock text in ``zone``; fractions are truncated.

    Around a backward clock change two instants an hour apart give the same text.
    """
    return F.date_format(F.from_utc_timestamp(instant, zone), fmt)


def local_to_utc(wall: Column, zone: str = presets.DISPLAY_ZONE) -> Column:
    """True instant of a wall clock read in ``zone``.

    A wall clock that occurs twice takes the earlier instant; one that never
    occurs (skipped by a forward change) gives null.
    """
    instant = F.to_utc_timestamp(wall, zone)
    return F.when(F.from_utc_timestamp(instant, zone) == wall, instant)


def nonexistent_local_time(wall: Column, zone: str = presets.DISPLAY_ZONE) -> Column:
    """True when the wall clock is skipped by a forward clock change in ``zone``."""
    return F.from_utc_timestamp(F.to_utc_timestamp(wall, zone), zone) != wall


def ambiguous_local_time(wall: Column, zone: str = presets.DISPLAY_ZONE,
                         shift: str = "1 HOUR") -> Column:
    """True when the wall clock occurs twice because the clocks went back by ``shift``."""
    later = F.to_utc_timestamp(wall, zone) + F.expr(f"INTERVAL {shift}")
    return F.from_utc_timestamp(later, zone) == wall

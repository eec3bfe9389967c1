"""Clock arithmetic that does not depend on the session time zone.

Deliveries carry a local wall-clock arrival (``timestamp_ntz``) and a UTC
receive instant (``timestamp``).  Lateness compares the receive instant read
as a UTC wall clock with the arrival wall clock, so both sides are turned
into microseconds on one wall-clock axis with zone-free arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` wall clock."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.unix_date(F.to_date(c)).cast("long") * MICROS_PER_DAY
        + F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    )


def utc_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a ``timestamp`` instant (its UTC wall clock)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a ``timestamp`` instant."""
    return F.date_from_unix_date(F.floor(utc_micros(col) / MICROS_PER_DAY).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """The UTC hour of day, 0-23, of a ``timestamp`` instant."""
    return (F.pmod(utc_micros(col), F.lit(MICROS_PER_DAY)) / 3_600_000_000).cast("int")


def lag_micros(lag: dt.timedelta) -> int:
    return int(lag / dt.timedelta(microseconds=1))


def is_late(received: str = "received_utc", arrival: str = "arrival_local",
            lag: dt.timedelta = dt.timedelta(days=7)) -> Column:
    """True when a delivery reached the server more than ``lag`` after the visit began."""
    return (utc_micros(received) - wall_clock_micros(arrival)) > F.lit(lag_micros(lag))

"""Time parsing and age expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

# Fixed reference date for channel ages, so results are repeatable.
DEFAULT_AS_OF = dt.datetime(2025, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_utc_text(col: Column) -> Column:
    """Parse creation-time text to a UTC timestamp, NULL when unparseable.

    Accepted: ISO-8601 ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and a
    ``Z`` or ``±HH:MM`` offset (converted to UTC), and ``YYYY-MM-DD HH:MM:SS``
    taken as UTC. Everything else (NULL, empty, ``unknown``, other layouts,
    impossible dates) gives NULL.
    """
    plain_as_iso = F.concat(F.regexp_replace(col, " ", "T"), F.lit("Z"))
    text = (F.when(col.rlike(_ISO_ZONED), col)
             .when(col.rlike(_PLAIN_UTC), plain_as_iso))
    return text.try_cast("timestamp")


def as_of_literal(as_of: dt.datetime | None = None) -> Column:
    """The reference instant as a timestamp column (UTC); defaults to 2025-03-01 00:00."""
    value = as_of or DEFAULT_AS_OF
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def whole_days_until(ts: Column, as_of: dt.datetime | None = None) -> Column:
    """Whole 24-hour periods from ``ts`` to ``as_of``; NULL when ``ts`` is NULL or later."""
    ref = as_of_literal(as_of)
    diff = F.unix_micros(ref) - F.unix_micros(ts)
    return F.when(ts <= ref, F.floor(diff / F.lit(DAY_MICROS)).cast("long"))


def channel_age_days(text: Column, as_of: dt.datetime | None = None) -> Column:
    """Age in whole days of a channel from its creation text."""
    return whole_days_until(parse_utc_text(text), as_of)

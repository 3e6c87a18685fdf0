"""Typing of the raw meter text.

Bronze keeps every measure as the logger wrote it; silver gives it a type.
Measures are cast leniently (junk such as ``n/a`` or ``--`` becomes NULL and
the reading stays), while timestamps are parsed strictly and checked by a gate
before silver is replaced (see ``operators.quality.timestamp_gate``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading time as written by the loggers: ISO seconds with a UTC offset,
# e.g. 2021-11-19T17:37:31+00:00 or 2021-11-19T10:37:31-07:00.
READING_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"

# Session start text built from a file name: yyyy-MM-ddTHH:mm:ss.<fraction>.
START_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A double's text may also end in a letter for the cast (``1.5f``, ``16d``); a measure may not.
TYPE_SUFFIX = r"[dDfF]\s*$"


def parse_measure(c: Column | str) -> Column:
    """Text to double; text that is not a number gives NULL, ``NaN`` gives NaN."""
    text = _col(c)
    return F.when(~text.rlike(TYPE_SUFFIX), text.try_cast("double"))


def parse_reading_ts(c: Column | str) -> Column:
    """Reading text with offset to an instant (NULL when unparseable)."""
    return F.try_to_timestamp(_col(c), F.lit(READING_TS_FORMAT))


def parse_start_ts(c: Column | str) -> Column:
    """Session start text to a zoneless timestamp (NULL when invalid).

    The shape is checked first, so only ``yyyy-MM-ddTHH:mm:ss.<fraction>`` is
    accepted; the cast then rejects impossible dates and times. The result
    does not depend on the session time zone.
    """
    s = _col(c)
    return F.when(s.rlike(START_TEXT_PATTERN), s.try_cast("timestamp_ntz"))


def ntz_as_utc(c: Column | str) -> Column:
    """Read a zoneless timestamp as a UTC instant, whatever the session zone.

    The wall-clock text with an explicit ``Z`` suffix casts to the instant.
    """
    return F.concat(_col(c).cast("string"), F.lit("Z")).cast("timestamp")

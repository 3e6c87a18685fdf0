"""Provenance keys carried by a meter file's path.

A landed meter file lives at ``<site>/[subfolders/]<name>`` and its name has
the shape ``<station>-<yyyy-MM-dd>T<HH>-<mm>-<ss>-<digits>.csv.gz``: the
station id (which itself contains hyphens) followed by the session start in
UTC with hyphens where ISO text has colons and a dot. The file's rows carry no
session identity of their own, so every key below comes from the path.

All helpers are column expressions: they run inside the scan's projection and
stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of the files that hold meter readings; other files in the landing
# folder (listings, notes) are ignored.
METER_SUFFIX = ".csv.gz"

# The meter file name: station id, then the start stamp
# yyyy-MM-ddTHH-mm-ss-<fraction digits>, then the suffix.
METER_NAME_PATTERN = r"^(.+)-(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+)\.csv\.gz$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def path_site(path: Column | str) -> Column:
    """First segment of the path below the landing root: the site."""
    return F.substring_index(_col(path), "/", 1)


def is_meter_file(path: Column | str) -> Column:
    """The path names a meter CSV file (case-sensitive suffix test)."""
    return _col(path).endswith(METER_SUFFIX)


# The start stamp yyyy-MM-ddTHH-mm-ss-<digits> has exactly six hyphen-separated
# fields, so it is the last six fields of the name without its suffix, and the
# station is everything before them. Splitting with string functions and
# checking only the short stamp is equivalent to matching METER_NAME_PATTERN,
# and much cheaper per row than a backtracking match on the whole name.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}-\d+$"


def _base(path: Column | str) -> Column:
    name = file_name(path)
    return F.substring(name, 1, F.length(name) - len(METER_SUFFIX))


def _stamp(path: Column | str) -> Column:
    return F.substring_index(_base(path), "-", -6)


def _station_raw(path: Column | str) -> Column:
    base = _base(path)
    return F.substring(base, 1, F.length(base) - F.length(_stamp(path)) - 1)


def is_well_named(path: Column | str) -> Column:
    """The file name has the station-and-start shape."""
    return (
        is_meter_file(path)
        & _stamp(path).rlike(STAMP_PATTERN)
        & (F.length(_station_raw(path)) > 0)
    )


def name_station(path: Column | str) -> Column:
    """Station id: the whole text before ``-<date>T`` in the file name (empty if misnamed)."""
    return F.when(is_well_named(path), _station_raw(path)).otherwise(F.lit(""))


def name_start_text(path: Column | str) -> Column:
    """Session start as ISO text ``yyyy-MM-ddTHH:mm:ss.<digits>``, digits as written (empty if misnamed)."""
    s = _stamp(path)
    text = F.concat(
        F.substring(s, 1, 13),
        F.lit(":"),
        F.substring(s, 15, 2),
        F.lit(":"),
        F.substring(s, 18, 2),
        F.lit("."),
        F.substring(s, 21, 1 << 20),
    )
    return F.when(is_well_named(path), text).otherwise(F.lit(""))


def name_date_text(path: Column | str) -> Column:
    """The date part ``yyyy-MM-dd`` of the file name's start stamp."""
    return F.substring(name_start_text(path), 1, 10)


def name_date(path: Column | str) -> Column:
    """Session date from the file name (NULL if the name has no valid date)."""
    return F.try_to_date(name_date_text(path), "yyyy-MM-dd")


def session_uid(site: Column | str, station: Column | str, start_text: Column | str) -> Column:
    """Composite session key ``site:station:start text``.

    Built from the start *text*, fraction included, so it holds more than two
    colons. The station id alone is shared by every session of a charger.
    """
    return F.concat_ws(":", _col(site), _col(station), _col(start_text))


def fail_on_bad_name(path: Column | str) -> Column:
    """An expression that raises, naming the file, when a meter file is misnamed.

    Evaluates to NULL for good names. Placing it in a projection makes the job
    fail during the scan without a separate validation pass.
    """
    p = _col(path)
    return F.when(
        is_meter_file(p) & ~is_well_named(p),
        F.raise_error(F.concat(F.lit("meter file name not understood: "), p)),
    )

"""Column expressions used across the layers: parsing, file-name keys, rounding."""

from chargelake.functions.filenames import (
    METER_NAME_PATTERN,
    fail_on_bad_name,
    file_name,
    is_meter_file,
    is_well_named,
    name_date,
    name_date_text,
    name_start_text,
    name_station,
    path_site,
    session_uid,
)
from chargelake.functions.numeric import exact_mean, exact_sum, is_finite_number, rnd
from chargelake.functions.parsing import (
    ntz_as_utc,
    parse_measure,
    parse_reading_ts,
    parse_start_ts,
)

__all__ = [
    "METER_NAME_PATTERN",
    "exact_mean",
    "exact_sum",
    "fail_on_bad_name",
    "file_name",
    "is_finite_number",
    "is_meter_file",
    "is_well_named",
    "name_date",
    "name_date_text",
    "name_start_text",
    "name_station",
    "ntz_as_utc",
    "parse_measure",
    "parse_reading_ts",
    "parse_start_ts",
    "path_site",
    "rnd",
    "session_uid",
]

"""The medallion chain as lazy DataFrames over a folder of input tables.

Each function returns a plan, not data: Catalyst sees the whole chain from
the meter log scan to the mart, prunes the columns each report needs and
pushes filters to the scan. The jobs in ``plans.jobs`` materialise the same
layers as files and tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chargelake.functions import parse_reading_ts
from chargelake.operators import bronze, gold, sequences, silver
from chargelake.sources.tables import Tables


def bronze_rows(t: Tables, site: str | None = None) -> DataFrame:
    return bronze.to_bronze(t.meter_log, site)


def silver_readings(t: Tables) -> DataFrame:
    return silver.readings(bronze_rows(t))


def silver_sessions(t: Tables) -> DataFrame:
    # Reduced per file before the session keys are derived; same rows as
    # silver.sessions(silver_readings(t)).
    return silver.sessions_from_meter_lines(t.meter_log)


def timed_sessions(t: Tables) -> DataFrame:
    """Sessions from the readings that have a valid time."""
    return silver.sessions_from_meter_lines(t.meter_log.where(parse_reading_ts("reading_ts_raw").isNotNull()))


def session_hourly_energy(t: Tables) -> DataFrame:
    # Same rows as from silver_readings(t), of which only the hours' largest energies matter.
    return sequences.session_hourly_energy(silver.hour_tops(t.meter_log))


def session_summary(t: Tables) -> DataFrame:
    return gold.session_summary(silver_sessions(t))


def daily_site_energy(t: Tables) -> DataFrame:
    return gold.daily_site_energy(session_summary(t))


def register_views(spark, folder: str) -> list[str]:
    """Register the input tables and every layer as temporary views for SQL users.

    The views are lazy plans: ``spark.sql("select * from daily_site_energy")``
    runs the same chain as the DataFrame functions above.
    """
    t = Tables(spark, folder)
    views = {
        "meter_log": t.meter_log,
        "bronze_meter_readings": bronze_rows(t),
        "charging_meter_readings": silver_readings(t),
        "charging_sessions": silver_sessions(t),
        "mart_session_summary": session_summary(t),
        "mart_daily_site_energy": daily_site_energy(t),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)

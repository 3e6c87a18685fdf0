"""The gold model as a star: dimensions, facts and the solar-offset mart, published together.

All tables are built from one pass over the meter lines, tested, and then
committed at once, so a dashboard never joins tables of different builds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargelake.functions import exact_sum
from chargelake.operators import bronze, calendar, energy_cost, gold, quality, sequences, silver, solar, stations
from chargelake.plans.snapshots import SnapshotTable
from chargelake.plans.storage import Lake

#: Key of each table, in the order they are built.
KEYS = {
    "dim_charging_station": ["site", "station_id", "valid_from"],
    "dim_pv_system": ["system_id"],
    "fct_charging_session": ["session_uid"],
    "fct_solar_production_hourly": ["system_id", "hour"],
    "dim_date": ["date"],
    "mart_prosumer_offset": ["site", "hour"],
}
MART = "mart_prosumer_offset"

#: What the facts need of a reading.
READING_COLUMNS = [
    "session_uid", "site", "station_id", "session_start_ts", "session_dt", "reading_ts",
    "energy_delivered_kwh", "power_kw", "charging_current_a",
]


class StarSchema:
    """The star's tables in a lake, as last published."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.table = spark, SnapshotTable(spark, lake.table("star_schema"))

    def folders(self) -> dict[str, str]:
        """Data folder of each published table."""
        return {folder.split("-")[0]: folder for folder in self.table.folders()}

    def stored(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.table.path}/data/{folder}")

    def read(self, name: str) -> DataFrame:
        """Rows of a published table."""
        folder = self.folders().get(name)
        if folder is None:
            raise FileNotFoundError(f"{name} has not been published")
        return self.stored(folder)


def faulty_keys(rows: DataFrame, key: list[str]) -> int:
    """Number of keys that occur more than once or have a NULL."""
    missing = F.lit(False)
    for column in key:
        missing = missing | F.col(column).isNull()
    return rows.groupBy(*key).count().where((F.col("count") > 1) | missing).count()


def session_facts(readings: DataFrame, station_history: DataFrame) -> DataFrame:
    """The session summary with the station version that was valid when the session started."""
    summary = gold.session_summary(silver.sessions(readings))
    versions = stations.as_of(summary, station_history).select(
        "session_uid", *stations.ATTRIBUTES, F.col("valid_from").alias("station_valid_from")
    )
    return summary.join(versions, "session_uid", "left")


def merged_sessions(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """``new`` with the stored sessions that it does not replace."""
    if stored is None:
        return new
    return new.unionByName(stored.join(new.select("session_uid"), "session_uid", "left_anti"))


def build_star_schema(
    spark: SparkSession,
    meter_log: DataFrame,
    station_snapshots: DataFrame,
    pv_systems: DataFrame,
    pv_readings: DataFrame,
    lake: Lake,
) -> DataFrame:
    """Build, test and publish the star; return one row per table built.

    ``rows``; ``orphans``: facts without their dimension row (they stay in the
    table); ``control_kwh``: the table's energy, to compare with its sources.
    Sessions are merged by key: those of an earlier build that the meter log no
    longer holds stay. If the key of any table repeats or is missing, the mart
    keeps its last published rows and is left out of the result. Bad timestamps
    stop the job, and everything stays as it was.
    """
    star = StarSchema(spark, lake)
    before, built = star.folders(), {}

    def build(name: str, rows: DataFrame) -> DataFrame:
        built[name] = star.table.write(rows, name)
        return star.stored(built[name])

    counts = Observation()
    typed = silver.readings(bronze.to_bronze(meter_log)).observe(counts, *quality.bad_timestamp_counts())
    readings = star.stored(star.table.write(typed.select(*READING_COLUMNS), "readings"))
    if not readings.isEmpty():  # without rows nothing is counted
        quality.require_timestamps(counts.get)

    history = build("dim_charging_station", stations.history(station_snapshots))
    systems = build("dim_pv_system", solar.system_dimension(pv_systems))
    new_sessions = session_facts(readings, history)
    stored = star.stored(before["fct_charging_session"]) if "fct_charging_session" in before else None
    sessions = build("fct_charging_session", merged_sessions(stored, new_sessions))
    production = build("fct_solar_production_hourly", solar.hourly_production(pv_readings))
    site_solar = solar.site_hourly_production(production, systems)
    offset = build(MART, energy_cost.solar_offset_hourly(sequences.session_hourly_energy(readings), site_solar))
    dates = sessions.select("session_dt").unionAll(production.select(F.to_date("hour"))).unionAll(offset.select(F.to_date("hour")))
    build("dim_date", calendar.date_dimension(dates))

    if any(faulty_keys(star.stored(built[name]), key) for name, key in KEYS.items()):
        del built[MART]
    star.table.commit(list({**before, **built}.values()))
    return table_report(star, built)


def table_report(star: StarSchema, built: dict[str, str]) -> DataFrame:
    """Rows, orphans and energy of the tables in ``built``."""
    no_kwh, no_orphans = F.lit(None).cast("double"), F.lit(0).cast("long")

    def report(name: str, rows: DataFrame, orphans: Column = no_orphans, kwh: Column = no_kwh) -> DataFrame:
        return rows.agg(F.count("*").alias("rows"), orphans.alias("orphans"), kwh.alias("control_kwh")).select(
            F.lit(name).alias("table_name"), "rows", "orphans", "control_kwh"
        )

    def number(column: str) -> Column:
        return F.when(~F.isnan(column), F.col(column))

    systems = star.stored(built["dim_pv_system"]).select("system_id", F.lit(True).alias("known"))
    parts = []
    for name, folder in built.items():
        rows = star.stored(folder)
        if name == "fct_charging_session":
            parts.append(report(name, rows, F.count_if(F.col("station_valid_from").isNull()), exact_sum(number("energy_kwh"))))
        elif name == "fct_solar_production_hourly":
            known = rows.join(systems, "system_id", "left")
            parts.append(report(name, known, F.count_if(F.col("known").isNull()), F.sum(number("kwh"))))
        elif name == MART:
            parts.append(report(name, rows, kwh=F.sum(number("ev_kwh"))))
        else:
            parts.append(report(name, rows))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""The star schema against the reference SQL of its tables, its key tests and repeated builds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargelake.operators import sql as reference_sql
from chargelake.operators.quality import QualityError
from chargelake.plans import star_schema
from chargelake.plans.storage import Lake
from chargelake.sources.tables import Tables
from tests.meter_rows import SCHEMA, line, small_meter_log
from tests.oracle import assert_same_rows, duck

STATIONS = "site string, station_id string, max_pilot_a double, evse_model string, firmware string, is_active boolean, updated_at timestamp"
SYSTEMS = "system_id long, site string, rated_kw string, expected_kwh_per_day string, tilt_deg string, mount_type string, updated_at timestamp"
SOLAR = "system_id long, ts timestamp, ac_power_kw double, year int, month int, day int"


def rows_of(star):
    return {name: sorted(map(str, star.read(name).collect())) for name in star_schema.KEYS}


def test_tables_match_their_reference_sql(spark, sf_tiny, scratch_dir):
    t, lake = Tables(spark, sf_tiny), Lake(scratch_dir)
    report = star_schema.build_star_schema(
        spark, t.meter_log, t.station_snapshots, t.site_solar_systems, t.site_solar_readings, lake
    )
    con = duck(sf_tiny)
    con.execute("CREATE OR REPLACE VIEW pv_systems AS SELECT * FROM site_solar_systems")
    con.execute("CREATE OR REPLACE VIEW pv_readings AS SELECT * FROM site_solar_readings")
    star = star_schema.StarSchema(spark, lake)
    expected = {
        "dim_charging_station": "station_scd2",
        "dim_pv_system": "pv_system_dim",
        "fct_solar_production_hourly": "hourly_solar_production",
        "mart_prosumer_offset": "solar_offset_hourly",
    }
    for name, query in expected.items():
        assert_same_rows(star.read(name), con, reference_sql.load(query))
    facts = star.read("fct_charging_session")
    versions = ["max_pilot_a", "evse_model", "firmware", "is_active", "station_valid_from"]
    assert_same_rows(facts.drop(*versions), con, reference_sql.load("session_summary"))
    as_of = facts.select("session_uid", "site", "station_id", "session_start_ts", *versions).withColumnRenamed("station_valid_from", "valid_from")
    assert_same_rows(as_of, con, reference_sql.load("sessions_station_as_of"))
    days = [r.date for r in star.read("dim_date").orderBy("date").collect()]
    solar_days = star.read("mart_prosumer_offset").agg(F.min(F.to_date("hour")), F.max(F.to_date("hour"))).first()
    assert days[0] <= solar_days[0] and days[-1] >= solar_days[1] and len(days) == (days[-1] - days[0]).days + 1
    told = {r.table_name: r for r in report.collect()}
    assert {name: r.rows for name, r in told.items()} == {name: star.read(name).count() for name in star_schema.KEYS}
    assert told["fct_charging_session"].orphans == facts.where("station_valid_from is null").count()
    assert told["dim_date"].control_kwh is None and told["mart_prosumer_offset"].control_kwh > 0


def made_up_inputs(spark, *solar):
    """Stations, systems and solar readings made up for the test; system 2 has no metadata."""
    day = dt.datetime(2021, 5, 1)
    stations = [("alpha", "s-1", 32.0, "M1", None, True, dt.datetime(2021, 1, 1))]
    systems = [(1, "alpha", "5", "20", "30", "Roof", day)]
    readings = [(1, day, 4.0, 2021, 5, 1), (2, day, 2.0, 2021, 5, 1), *solar]
    return [spark.createDataFrame(*x) for x in ((stations, STATIONS), (systems, SYSTEMS), (readings, SOLAR))]


def test_building_twice_and_merging_sessions(spark, scratch_dir):
    lake, meter = Lake(scratch_dir), small_meter_log(spark)
    star = star_schema.StarSchema(spark, lake)
    told = {r.table_name: tuple(r)[1:] for r in star_schema.build_star_schema(spark, meter, *made_up_inputs(spark), lake).collect()}
    assert told["fct_solar_production_hourly"] == (2, 1, 1.5) and told["fct_charging_session"][0] == 4
    first = rows_of(star)
    star_schema.build_star_schema(spark, meter, *made_up_inputs(spark), lake)
    assert rows_of(star) == first
    star_schema.build_star_schema(spark, meter.where("file_path not like 'alpha/%'"), *made_up_inputs(spark), lake)
    assert rows_of(star)["fct_charging_session"] == first["fct_charging_session"]


def test_a_faulty_key_holds_back_the_mart(spark, scratch_dir):
    lake, meter = Lake(scratch_dir), small_meter_log(spark)
    star = star_schema.StarSchema(spark, lake)
    nameless = (None, dt.datetime(2021, 5, 1, 12), 4.0, 2021, 5, 1)
    names = [r.table_name for r in star_schema.build_star_schema(spark, meter, *made_up_inputs(spark, nameless), lake).collect()]
    assert star_schema.MART not in names and len(names) == 5
    with pytest.raises(FileNotFoundError, match=star_schema.MART):
        star.read(star_schema.MART)
    star_schema.build_star_schema(spark, meter, *made_up_inputs(spark), lake)
    mart = rows_of(star)[star_schema.MART]
    more = (1, dt.datetime(2021, 5, 2, 12), 4.0, 2021, 5, 2)
    star_schema.build_star_schema(spark, meter, *made_up_inputs(spark, more, nameless), lake)
    after = rows_of(star)
    assert after[star_schema.MART] == mart and len(after["fct_solar_production_hourly"]) == 4


def test_a_bad_time_changes_nothing(spark, scratch_dir):
    lake = Lake(scratch_dir)
    star = star_schema.StarSchema(spark, lake)
    star_schema.build_star_schema(spark, small_meter_log(spark), *made_up_inputs(spark), lake)
    before = star.folders()
    bad = spark.createDataFrame([line("beta/s-1-2021-05-01T09-00-00-000001.csv.gz", 10, "noon")], SCHEMA)
    with pytest.raises(QualityError, match="1 readings"):
        star_schema.build_star_schema(spark, bad, *made_up_inputs(spark), lake)
    assert star.folders() == before

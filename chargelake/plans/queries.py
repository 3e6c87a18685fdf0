"""Runnable reports and jobs over a folder of input tables.

Every function takes a Spark session and the folder holding the input tables
(``meter_log.parquet`` and friends), plus optional parameters, and returns a
DataFrame. Read-only reports return lazy plans; jobs that write tables do
their writes first and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators import (
    approx,
    bronze,
    calendar,
    charging_plan,
    driver_counts,
    energy_cost,
    gold,
    prices,
    quality,
    restatements,
    sequences,
    serving,
    session_meta,
    session_pairing as pairing,
    silver,
    solar,
    stations,
)
from chargelake.functions import path_site
from chargelake.plans import dashboard, jobs, layers, refresh, star_schema
from chargelake.plans.storage import Lake, read_bronze
from chargelake.session import fresh_folder, materialize, use_utc
from chargelake.sources.tables import Tables, tasks_for


def _tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


# --- silver and gold as plans -------------------------------------------------


def silver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per charging session from the typed meter readings."""
    return layers.silver_sessions(_tables(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Gold session mart: rounded measures, hours plugged in and idle flag."""
    return layers.session_summary(_tables(spark, folder))


def daily_site_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Gold daily mart: energy, sessions, stations and plug-in time per site-day."""
    return layers.daily_site_energy(_tables(spark, folder))


def filename_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter file: site, station, start text, date, session key and lines."""
    return bronze.filename_provenance(_tables(spark, folder).meter_log)


# --- dashboard ------------------------------------------------------------------


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total energy, sessions, charging sessions, stations and mean plug-in minutes."""
    return serving.dashboard_kpis(layers.daily_site_energy(_tables(spark, folder)))


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy and sessions by date, one row per site-day."""
    return serving.daily_series(layers.daily_site_energy(_tables(spark, folder)))


def daily_extract(spark: SparkSession, folder: str) -> DataFrame:
    """All daily mart columns ordered by date."""
    return serving.daily_extract(layers.daily_site_energy(_tables(spark, folder)))


def session_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The session mart as served to the dashboard."""
    return serving.session_extract(layers.session_summary(_tables(spark, folder)))


def station_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, energy and mean minutes per station, largest energy first."""
    return serving.station_throughput(layers.session_summary(_tables(spark, folder)))


def recent_sessions(spark: SparkSession, folder: str, n: int = serving.RECENT_SESSIONS) -> DataFrame:
    """The most recently started sessions."""
    return serving.recent_sessions(layers.session_summary(_tables(spark, folder)), n)


def filtered_daily_series(spark, folder, sites=None, first=None, last=None) -> DataFrame:
    """Daily series for chosen sites and an inclusive date range."""
    daily = layers.daily_site_energy(_tables(spark, folder))
    return serving.filtered_daily_series(daily, sites, first, last)


def duration_histogram(spark: SparkSession, folder: str, width_min: float = 30.0) -> DataFrame:
    """Sessions per site in fixed-width plug-in minute buckets."""
    return serving.duration_histogram(layers.session_summary(_tables(spark, folder)), width_min)


def monthly_site_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sessions, stations, energy and plug-in hours per site."""
    return serving.monthly_site_energy(layers.session_summary(_tables(spark, folder)))


def top_sessions_by_energy(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k sessions with the most energy at each site."""
    return serving.top_sessions_by_energy(layers.session_summary(_tables(spark, folder)), k)


def daily_energy_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What the dashboard showed of each site-day and when, and how late and re-sent files changed it."""
    return restatements.daily_energy_restatements(restatements.energy_by_landing_day(_tables(spark, folder).meter_log))


# --- quality --------------------------------------------------------------------


def check_reading_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a missing or unparseable reading time or session start."""
    return quality.reading_timestamp_counts(_tables(spark, folder).meter_log)


def check_session_uid_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Session keys occurring more than once among the sessions."""
    return quality.duplicated_keys(layers.silver_sessions(_tables(spark, folder)))


def check_session_uid_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose key is NULL."""
    return quality.null_keys(layers.silver_sessions(_tables(spark, folder)))


def plausibility_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions reporting over 200 kWh within at most four hours plugged in."""
    return quality.implausible_sessions(layers.session_summary(_tables(spark, folder)))


def measure_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Junk, NaN and NULL measure cells per site and column."""
    return quality.measure_parse_failures(_tables(spark, folder).meter_log)


def duplicate_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter file, lines repeating an earlier line verbatim."""
    meter_log = _tables(spark, folder).meter_log
    return quality.duplicate_readings(meter_log, tasks_for(meter_log))


def pilot_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose current exceeds the offered pilot."""
    return quality.pilot_violations(layers.silver_readings(_tables(spark, folder)))


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Child keys without a parent across the lake's tables."""
    t = _tables(spark, folder)
    return quality.referential_integrity(
        bronze.metered_sessions(t.meter_log), t.session_meta, t.charging_sites, t.station_snapshots, t.pv_readings, t.pv_systems
    )


def source_freshness(spark, folder, as_of=None, warn_hours: float = 24.0, error_hours: float = 48.0) -> DataFrame:
    """Age of each source's newest record at ``as_of`` (now by default)."""
    t = _tables(spark, folder)
    sources = {
        "meter_log": (t.meter_log, "file_modified_at"),
        "session_meta": (t.session_meta, "updated_at"),
        "pv_readings": (t.pv_readings, "ts"),
        "grid_prices": (t.grid_prices, "interval_start"),
    }
    return quality.source_freshness(sources, as_of, warn_hours, error_hours)


def counter_decrease_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose energy counter goes down."""
    t = _tables(spark, folder)
    return sequences.counter_decreases(layers.silver_readings(t), tasks_for(t.meter_log))


def reading_gap_report(spark: SparkSession, folder: str, min_gap_s: int = 300) -> DataFrame:
    """Sessions with long silences between readings."""
    t = _tables(spark, folder)
    return sequences.reading_gaps(layers.silver_readings(t), min_gap_s, tasks_for(t.meter_log))


# --- landing folder ---------------------------------------------------------------


# --- sessions over time -------------------------------------------------------------


def session_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy each session drew in each clock hour."""
    return layers.session_hourly_energy(_tables(spark, folder))


def charging_state_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each session spent in each charging state."""
    t = _tables(spark, folder)
    return sequences.state_durations(layers.silver_readings(t), tasks_for(t.meter_log))


# --- API session records --------------------------------------------------------------


def session_metadata_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each API session record."""
    return session_meta.latest_versions(_tables(spark, folder).session_meta)


def _enriched(t: Tables) -> DataFrame:
    return session_meta.enrich_sessions(layers.session_summary(t), session_meta.latest_versions(t.session_meta))


def session_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Metered sessions with driver, API energy, disconnect time and latest request."""
    return _enriched(_tables(spark, folder))


def energy_vs_request(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered against requested energy per session."""
    return session_meta.energy_vs_request(_enriched(_tables(spark, folder)))


def user_monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, energy and sites per driver and month."""
    return session_meta.user_monthly_usage(_enriched(_tables(spark, folder)))


def user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly driver cohorts and their activity by age in months."""
    return session_meta.user_cohorts(session_meta.latest_versions(_tables(spark, folder).session_meta))


def approx_distinct_users_by_site_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct drivers per site and month."""
    return session_meta.approx_distinct_users(_tables(spark, folder).session_meta)


# --- stations -------------------------------------------------------------------------


def station_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's configuration from its latest export."""
    return stations.current(_tables(spark, folder).station_snapshots)


def sessions_station_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each session with the station configuration valid at its start."""
    t = _tables(spark, folder)
    return stations.as_of(layers.session_summary(t), stations.history(t.station_snapshots))


def date_dimension(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """One row per day over the sessions' date range."""
    return calendar.date_dimension(layers.silver_sessions(_tables(spark, folder)), first, last)


# --- solar and prices -------------------------------------------------------------------


def solar_readings_scan(spark, folder, system_ids=None, first=None, last=None) -> DataFrame:
    """Solar readings of chosen systems within a date range."""
    return solar.scan_readings(_tables(spark, folder).pv_readings, system_ids, first, last)


def hourly_solar_production(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly solar kWh per system."""
    return solar.hourly_production(_tables(spark, folder).pv_readings)


def solar_daily_production(spark: SparkSession, folder: str) -> DataFrame:
    """Daily solar kWh and reporting coverage per system."""
    return solar.daily_production(solar.hourly_production(_tables(spark, folder).pv_readings))


def pv_system_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed metadata per solar system."""
    return solar.system_dimension(_tables(spark, folder).pv_systems)


def solar_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly capacity factor and performance ratio per system."""
    t = _tables(spark, folder)
    return solar.monthly_performance(solar.hourly_production(t.pv_readings), solar.system_dimension(t.pv_systems))


def underperforming_systems(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """System-months whose performance ratio falls below the threshold."""
    t = _tables(spark, folder)
    dim = solar.system_dimension(t.pv_systems)
    perf = solar.monthly_performance(solar.hourly_production(t.pv_readings), dim)
    return solar.underperforming(perf, dim, threshold)


def pv_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days with missing quarter-hour solar readings."""
    return solar.data_gaps(_tables(spark, folder).pv_readings)


def hourly_grid_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean price per node and market."""
    return prices.hourly_prices(_tables(spark, folder).grid_prices)


def price_daily_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Daily low, high and spread of hourly prices per node."""
    return prices.daily_spread(prices.hourly_prices(_tables(spark, folder).grid_prices))


def _rt_prices(t: Tables) -> DataFrame:
    return prices.real_time(prices.hourly_prices(t.grid_prices))


def session_energy_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Wholesale cost of each session's energy."""
    t = _tables(spark, folder)
    return energy_cost.session_energy_cost(layers.session_hourly_energy(t), t.charging_sites, _rt_prices(t))


def site_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Daily wholesale cost of charging per site."""
    t = _tables(spark, folder)
    return energy_cost.site_daily_cost(layers.session_hourly_energy(t), t.charging_sites, _rt_prices(t))


def _solar_offset(t: Tables) -> DataFrame:
    site_solar = solar.site_hourly_production(
        solar.hourly_production(t.pv_readings), solar.system_dimension(t.pv_systems)
    )
    return energy_cost.solar_offset_hourly(layers.session_hourly_energy(t), site_solar)


def solar_offset_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """EV demand against on-site solar per site and hour."""
    return _solar_offset(_tables(spark, folder))


def solar_peak_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Charging cost at actual hours versus at the day's solar peak."""
    t = _tables(spark, folder)
    return energy_cost.solar_peak_savings(_solar_offset(t), t.charging_sites, _rt_prices(t))


# --- approximate statistics ------------------------------------------------------------


def approx_power_quantiles_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate power percentiles per station."""
    return approx.power_quantiles_by_station(layers.silver_readings(_tables(spark, folder)))


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate plug-in duration percentiles per site."""
    return approx.duration_quantiles_by_site(layers.session_summary(_tables(spark, folder)))


def approx_price_quantiles_by_node(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles per node and month."""
    return approx.price_quantiles_by_node_month(_tables(spark, folder).grid_prices)


# --- jobs that write the lake ------------------------------------------------------------


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(fresh_folder(spark, label))


def _first_site(meter_log: DataFrame) -> str:
    """The alphabetically first site with meter files (one small aggregate)."""
    row = bronze.meter_files(meter_log).agg(F.min(path_site("file_path")).alias("s")).first()
    if row["s"] is None:
        raise FileNotFoundError("no meter files landed")
    return row["s"]


def bronze_ingest_site(spark: SparkSession, folder: str, site: str | None = None) -> DataFrame:
    """Land one site's meter lines in bronze; return the site's stored rows."""
    t = _tables(spark, folder)
    lake = _lake(spark, "bronze-site")
    site = site or _first_site(t.meter_log)
    jobs.ingest_site(spark, t.meter_log, lake.bronze, site)
    return read_bronze(spark, lake.bronze).where(F.col("site") == site)


def bronze_ingest_all_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Land every site's meter lines in bronze; return the stored rows."""
    t = _tables(spark, folder)
    lake = _lake(spark, "bronze-all")
    jobs.ingest_all_sites(spark, t.meter_log, lake.bronze)
    return read_bronze(spark, lake.bronze)


def bronze_sample_ingest(spark: SparkSession, folder: str, site: str | None = None, n: int = 500) -> DataFrame:
    """Land at most n meter lines of one site in bronze; return what was stored."""
    t = _tables(spark, folder)
    lake = _lake(spark, "bronze-sample")
    site = site or _first_site(t.meter_log)
    jobs.ingest_site(spark, t.meter_log, lake.bronze, site, sample=n)
    return read_bronze(spark, lake.bronze).where(F.col("site") == site)


def bronze_site_count(spark: SparkSession, folder: str, sites=None) -> DataFrame:
    """Land bronze, then count the rows stored per site."""
    t = _tables(spark, folder)
    lake = _lake(spark, "bronze-count")
    jobs.ingest_all_sites(spark, t.meter_log, lake.bronze)
    return jobs.site_row_counts(spark, lake.bronze, sites)


def bronze_compaction(spark: SparkSession, folder: str, max_files_per_partition: int = 1) -> DataFrame:
    """Land bronze in small files, compact each partition, report rows and files."""
    t = _tables(spark, folder)
    lake = _lake(spark, "bronze-compaction")
    jobs.ingest_all_sites(spark, t.meter_log, lake.bronze)
    return jobs.compact_bronze(spark, lake, max_files_per_partition)


def bronze_incremental_ingest(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Append bronze rows of files landed after ``since``; return the rows this run added."""
    t = _tables(spark, folder)
    lake = _lake(spark, "bronze-increment")
    return jobs.ingest_increment(spark, t.meter_log, lake, since).rows


def _with_silver(spark: SparkSession, folder: str, label: str) -> tuple[Tables, Lake, DataFrame]:
    t = _tables(spark, folder)
    lake = _lake(spark, label)
    jobs.ingest_all_sites(spark, t.meter_log, lake.bronze)
    counts = jobs.build_silver(spark, lake)
    return t, lake, counts


def silver_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Land bronze, build silver (timestamps checked first); return the stored readings."""
    _, lake, _ = _with_silver(spark, folder, "silver-readings")
    return jobs.read_silver(spark, lake, "readings")


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Land bronze and build both silver tables; return their row and column counts."""
    return _with_silver(spark, folder, "silver-build")[2]


def silver_backfill_partitions(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """Land bronze, then rebuild silver readings for a session-date range only."""
    t = _tables(spark, folder)
    lake = _lake(spark, "silver-backfill")
    jobs.ingest_all_sites(spark, t.meter_log, lake.bronze)
    return jobs.backfill_silver(spark, lake, first, last)


def publish_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and load it into catalog tables; return their counts."""
    _, lake, _ = _with_silver(spark, folder, "publish")
    return jobs.publish_silver(spark, lake)


def gold_build(spark: SparkSession, folder: str, target: str = jobs.GOLD_NAMESPACE) -> DataFrame:
    """Build and publish silver, test it, rebuild both marts; return their row counts."""
    _, lake, _ = _with_silver(spark, folder, "gold")
    jobs.publish_silver(spark, lake)
    return jobs.build_gold(spark, lake, target)


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver, catalog and gold in order; return the rebuilt daily mart."""
    t = _tables(spark, folder)
    return jobs.refresh_all(spark, t.meter_log, _lake(spark, "refresh"))


def session_metadata_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land API session records flat, one row per version and request."""
    return jobs.land_session_records(spark, _tables(spark, folder).session_meta, _lake(spark, "session-records"))


def session_merge_incremental(spark, folder, cutoff=None, lookback_hours: float = 72.0) -> DataFrame:
    """Store the session table as of a cutoff and merge later record versions into it."""
    t = _tables(spark, folder)
    return jobs.merge_session_records(spark, t.session_meta, _lake(spark, "session-merge"), cutoff, lookback_hours)


def station_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the type-2 station history."""
    t = _tables(spark, folder)
    return jobs.store_station_history(spark, t.station_snapshots, _lake(spark, "station-scd2"))


# --- models ------------------------------------------------------------------------------------


def _site_daily_price(t: Tables) -> DataFrame:
    nodes = t.charging_sites.select("site", F.col("price_node").alias("node"))
    return (
        _rt_prices(t)
        .join(nodes, "node")
        .groupBy("site", F.to_date("hour").alias("day"))
        .agg(F.avg("price_per_mwh").alias("price"))
    )


def _site_daily_solar(t: Tables) -> DataFrame:
    site_solar = solar.site_hourly_production(solar.hourly_production(t.pv_readings), solar.system_dimension(t.pv_systems))
    return site_solar.groupBy("site", F.to_date("hour").alias("day")).agg(F.sum("solar_kwh").alias("solar_kwh"))


def session_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each session was plugged in, charging, and idle (plugged in without current)."""
    t = _tables(spark, folder)
    return sequences.idle_time(layers.silver_readings(t), tasks_for(t.meter_log))


def station_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    """Faults per station and day, and the charging sessions they interrupted, to send out repairs."""
    t = _tables(spark, folder)
    return sequences.station_faults(layers.silver_readings(t), tasks_for(t.meter_log))


def session_least_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's wholesale cost beside the least it could have cost while plugged in."""
    t = _tables(spark, folder)
    hours = energy_cost.plugged_hours(layers.silver_readings(t))
    return energy_cost.session_least_cost(hours, t.charging_sites, _rt_prices(t))


def meter_api_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Metered sessions against charging-API records, per site and month."""
    t = _tables(spark, folder)
    return session_meta.reconcile_sessions(layers.timed_sessions(t), session_meta.latest_versions(t.session_meta))


def session_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land JSON exports of session records; return the stored rows."""
    return jobs.land_session_exports(spark, _tables(spark, folder).session_exports, _lake(spark, "session-exports"))


def incremental_refresh(
    spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2021, 10, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Build all layers from files landed up to ``since``, then carry the later ones through.

    Returns the daily mart and whether the second run brought rows for the site-day.
    """
    t, lake = _tables(spark, folder), _lake(spark, "incremental-refresh")
    earlier = F.col("file_modified_at") <= F.lit(since.isoformat()).cast("timestamp")
    refresh.refresh_new_files(spark, t.meter_log.where(earlier), lake)
    brought = refresh.refresh_new_files(spark, t.meter_log, lake).withColumn("refreshed", F.lit(True))
    daily = refresh.RefreshedLayers(spark, lake).read("daily")
    return daily.join(brought, ["site", "session_dt"], "left").fillna(False, ["refreshed"])


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, test and publish the gold model as a star; return rows, orphans and energy of its tables."""
    t = _tables(spark, folder)
    return star_schema.build_star_schema(
        spark, t.meter_log, t.station_snapshots, t.site_solar_systems, t.site_solar_readings, _lake(spark, "star-schema")
    )


def active_drivers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drivers per site for every span of months, from stored monthly summaries."""
    summaries = jobs.add_driver_months(spark, _tables(spark, folder).session_meta, _lake(spark, "driver-months"))
    return driver_counts.drivers_of_all_periods(summaries)


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the data of all dashboard pages as files with a manifest, all together or none."""
    t = _tables(spark, folder)
    summary, offset = materialize(layers.session_summary(t)), materialize(_solar_offset(t))
    datasets = {
        "session_extract": serving.session_extract(summary),
        "daily_extract": serving.daily_extract(gold.daily_site_energy(summary)),
        "duration_histogram": serving.duration_histogram(summary),
        "user_cohorts": user_cohorts(spark, folder),
        "solar_monthly_performance": solar_monthly_performance(spark, folder),
        "solar_offset_hourly": offset,
        "solar_peak_savings": energy_cost.solar_peak_savings(offset, t.charging_sites, _rt_prices(t)),
    }
    return dashboard.publish(spark, datasets, _lake(spark, "dashboard"))


def solar_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Complete quarter-hour series of every solar system, missing readings filled and marked."""
    return solar.filled_readings(_tables(spark, folder).pv_readings)


def site_charging_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Plan each site's charging within its capacity and solar power; return real and least cost per site."""
    t = _tables(spark, folder)
    site_solar = solar.site_hourly_production(
        solar.hourly_production(t.site_solar_readings), solar.system_dimension(t.site_solar_systems)
    )
    plugged = energy_cost.plugged_hours(layers.silver_readings(t))
    hours = charging_plan.contended_hours(plugged, t.charging_sites, _rt_prices(t), site_solar)
    return charging_plan.schedule_costs(jobs.plan_site_charging(spark, hours, _lake(spark, "site-charging")))


def session_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Metered sessions paired with API records by time and energy, to find records under a wrong key."""
    t = _tables(spark, folder)
    metered = materialize(pairing.metered_spans(layers.silver_readings(t)))
    recorded = pairing.recorded_spans(session_meta.latest_versions(t.session_meta))
    return pairing.best_pairs(pairing.overlapping_pairs(metered, recorded))

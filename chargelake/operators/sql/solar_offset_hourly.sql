WITH {{layers:silver_readings}},
per_time AS (
    SELECT session_uid, site, reading_ts, max(energy_delivered_kwh) AS e
    FROM silver_readings
    WHERE energy_delivered_kwh IS NOT NULL AND NOT isnan(energy_delivered_kwh) AND reading_ts IS NOT NULL
    GROUP BY ALL
),
rises AS (
    SELECT session_uid, site, reading_ts,
           e - coalesce(max(e) OVER (PARTITION BY session_uid ORDER BY reading_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rise
    FROM per_time
),
hourly_energy AS (
    SELECT session_uid, site, date_trunc('hour', timezone('UTC', reading_ts)) AS hour, sum(rise) AS kwh
    FROM rises WHERE rise > 0 GROUP BY ALL
),
rt_prices AS (
    SELECT node, date_trunc('hour', timezone('UTC', interval_start)) AS hour,
           CAST(sum(CAST(price_per_mwh AS DECIMAL(28,6))) AS DOUBLE) / count(price_per_mwh) AS price_per_mwh
    FROM (SELECT DISTINCT ON (node, market, interval_start) * FROM grid_prices)
    WHERE price_per_mwh IS NOT NULL AND market = 'RTM'
    GROUP BY ALL
),
priced AS (
    SELECT h.*, p.price_per_mwh
    FROM hourly_energy h
    LEFT JOIN charging_sites c ON h.site = c.site
    LEFT JOIN rt_prices p ON p.node = c.price_node AND p.hour = h.hour
),
site_solar AS (
    SELECT d.site, date_trunc('hour', timezone('UTC', r.ts)) AS hour, sum(r.ac_power_kw * 0.25::DOUBLE) AS solar_kwh
    FROM (SELECT DISTINCT ON (system_id, ts) * FROM pv_readings) r
    JOIN (SELECT system_id, site FROM (
              SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY updated_at DESC) AS rn FROM pv_systems
          ) WHERE rn = 1 AND site IS NOT NULL) d USING (system_id)
    WHERE r.ac_power_kw IS NOT NULL AND NOT isnan(r.ac_power_kw)
    GROUP BY ALL
),
ev AS (
    SELECT site, hour, sum(kwh) AS ev_kwh FROM hourly_energy GROUP BY ALL
),
offset_hourly AS (
    SELECT coalesce(ev.site, s.site) AS site, coalesce(ev.hour, s.hour) AS hour,
           coalesce(ev.ev_kwh, 0.0) AS ev_kwh, coalesce(s.solar_kwh, 0.0) AS solar_kwh,
           least(coalesce(ev.ev_kwh, 0.0), coalesce(s.solar_kwh, 0.0)) AS offset_kwh
    FROM ev FULL OUTER JOIN site_solar s ON ev.site = s.site AND ev.hour = s.hour
)
SELECT site, timezone('UTC', hour) AS hour, ev_kwh, solar_kwh, offset_kwh FROM offset_hourly

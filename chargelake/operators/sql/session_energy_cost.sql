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
)
SELECT session_uid, site, sum(kwh) AS kwh,
       sum(CASE WHEN price_per_mwh IS NOT NULL THEN kwh ELSE 0.0 END) AS priced_kwh,
       sum(CASE WHEN price_per_mwh IS NOT NULL THEN kwh * price_per_mwh / 1000.0::DOUBLE END) AS cost,
       CASE WHEN sum(CASE WHEN price_per_mwh IS NOT NULL THEN kwh ELSE 0.0 END) <> 0
            THEN sum(CASE WHEN price_per_mwh IS NOT NULL THEN kwh * price_per_mwh / 1000.0::DOUBLE END) * 1000.0::DOUBLE
                 / sum(CASE WHEN price_per_mwh IS NOT NULL THEN kwh ELSE 0.0 END) END AS avg_price_per_mwh
FROM priced
GROUP BY session_uid, site

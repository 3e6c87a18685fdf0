WITH {{layers:silver_sessions}},
bounds AS (SELECT min(session_dt) AS lo, max(session_dt) AS hi FROM silver_sessions),
days AS (SELECT CAST(d AS DATE) AS date FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d))
SELECT date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(isodow(date) AS INTEGER) AS day_of_week,
       CAST(weekofyear(date) AS INTEGER) AS iso_week,
       isodow(date) IN (6, 7) AS is_weekend,
       CAST(date_trunc('month', date) AS DATE) AS month_start
FROM days

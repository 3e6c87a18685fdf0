WITH prices AS (
    SELECT DISTINCT ON (node, market, interval_start) * FROM grid_prices
),
hourly AS (
    SELECT node, market, timezone('UTC', date_trunc('hour', timezone('UTC', interval_start))) AS hour,
           CAST(sum(CAST(price_per_mwh AS DECIMAL(28,6))) AS DOUBLE) / count(price_per_mwh) AS price
    FROM prices WHERE price_per_mwh IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(timezone('UTC', hour) AS DATE) AS day,
           row_number() OVER (PARTITION BY node, market, CAST(timezone('UTC', hour) AS DATE) ORDER BY price, hour) AS lo_rank,
           row_number() OVER (PARTITION BY node, market, CAST(timezone('UTC', hour) AS DATE) ORDER BY price DESC, hour) AS hi_rank
    FROM hourly
)
SELECT node, market, day, min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread,
       max(CASE WHEN lo_rank = 1 THEN hour END) AS min_hour, max(CASE WHEN hi_rank = 1 THEN hour END) AS max_hour
FROM ranked
GROUP BY ALL

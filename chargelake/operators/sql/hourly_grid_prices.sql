WITH prices AS (
    SELECT DISTINCT ON (node, market, interval_start) * FROM grid_prices
)
SELECT node, market, timezone('UTC', date_trunc('hour', timezone('UTC', interval_start))) AS hour,
       CAST(sum(CAST(price_per_mwh AS DECIMAL(28,6))) AS DOUBLE) / count(price_per_mwh) AS price_per_mwh, count(*) AS intervals
FROM prices
WHERE price_per_mwh IS NOT NULL
GROUP BY ALL

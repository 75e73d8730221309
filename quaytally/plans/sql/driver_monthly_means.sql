-- Each market series' monthly mean, without skipping a month.
-- uses: market_readings
WITH readings AS (
    SELECT *, date_trunc('month', read_on)::DATE AS month_start FROM market_readings
), months AS (
    SELECT driver,
           unnest(generate_series(min(r.month_start), max(r.month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM readings r
    GROUP BY driver
)
SELECT driver, month_start, count(value) AS observations, avg(value) AS mean_value
FROM months LEFT JOIN readings USING (driver, month_start)
GROUP BY ALL

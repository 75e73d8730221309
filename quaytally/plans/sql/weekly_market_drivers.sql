-- Total official tonnes by week with the market series, gaps filled forwards and then backwards.
-- uses: market_readings, official_lots
WITH lots AS (
    SELECT date_trunc('week', lot_date)::DATE AS week_start, tonnes FROM official_lots
), weeks AS (
    SELECT unnest(generate_series(min(o.week_start), max(o.week_start), INTERVAL 1 WEEK))::DATE
               AS week_start
    FROM lots o
), means AS (
    SELECT week_start,
           avg(value) FILTER (driver = 'freight') AS freight,
           avg(value) FILTER (driver = 'fx_rate') AS fx_rate,
           avg(value) FILTER (driver = 'enso') AS enso,
           avg(value) FILTER (driver = 'urea') AS urea,
           avg(value) FILTER (driver = 'dap') AS dap,
           avg(value) FILTER (driver = 'tsp') AS tsp,
           avg(value) FILTER (driver = 'potash') AS potash
    FROM weeks LEFT JOIN market_readings ON CASE
        WHEN driver IN ('freight', 'fx_rate') THEN date_trunc('week', read_on) = week_start
        WHEN driver = 'enso' THEN read_on = date_trunc('month', week_start)
        ELSE read_on BETWEEN date_trunc('month', week_start) AND week_start + 6 END
    GROUP BY week_start
), unfilled AS (
    SELECT *,
           urea / nullif(fx_rate, 0) AS urea_rel,
           dap / nullif(fx_rate, 0) AS dap_rel,
           tsp / nullif(fx_rate, 0) AS tsp_rel,
           potash / nullif(fx_rate, 0) AS potash_rel
    FROM means
    LEFT JOIN (SELECT week_start, sum(tonnes) AS tonnes FROM lots GROUP BY ALL)
        USING (week_start)
)
SELECT week_start, coalesce(tonnes, 0)::DOUBLE AS volume_total,
       coalesce(last_value(freight IGNORE NULLS) OVER earlier,
                first_value(freight IGNORE NULLS) OVER later) AS freight,
       coalesce(last_value(fx_rate IGNORE NULLS) OVER earlier,
                first_value(fx_rate IGNORE NULLS) OVER later) AS fx_rate,
       coalesce(last_value(enso IGNORE NULLS) OVER earlier,
                first_value(enso IGNORE NULLS) OVER later) AS enso,
       coalesce(last_value(urea IGNORE NULLS) OVER earlier,
                first_value(urea IGNORE NULLS) OVER later) AS urea,
       coalesce(last_value(dap IGNORE NULLS) OVER earlier,
                first_value(dap IGNORE NULLS) OVER later) AS dap,
       coalesce(last_value(tsp IGNORE NULLS) OVER earlier,
                first_value(tsp IGNORE NULLS) OVER later) AS tsp,
       coalesce(last_value(potash IGNORE NULLS) OVER earlier,
                first_value(potash IGNORE NULLS) OVER later) AS potash,
       coalesce(last_value(urea_rel IGNORE NULLS) OVER earlier,
                first_value(urea_rel IGNORE NULLS) OVER later) AS urea_rel,
       coalesce(last_value(dap_rel IGNORE NULLS) OVER earlier,
                first_value(dap_rel IGNORE NULLS) OVER later) AS dap_rel,
       coalesce(last_value(tsp_rel IGNORE NULLS) OVER earlier,
                first_value(tsp_rel IGNORE NULLS) OVER later) AS tsp_rel,
       coalesce(last_value(potash_rel IGNORE NULLS) OVER earlier,
                first_value(potash_rel IGNORE NULLS) OVER later) AS potash_rel
FROM unfilled
WINDOW earlier AS (ORDER BY week_start ROWS UNBOUNDED PRECEDING),
       later AS (ORDER BY week_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)

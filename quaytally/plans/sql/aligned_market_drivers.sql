-- Total official tonnes by month with the market series, gaps filled forwards and then backwards.
-- uses: driver_monthly_means, official_lots
WITH months AS (
    SELECT unnest(generate_series(min(o.month_start), max(o.month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM official_lots o
), means AS (
    SELECT month_start,
           max(mean_value) FILTER (driver = 'freight') AS freight,
           max(mean_value) FILTER (driver = 'fx_rate') AS fx_rate,
           max(mean_value) FILTER (driver = 'enso') AS enso,
           max(mean_value) FILTER (driver = 'urea') AS urea,
           max(mean_value) FILTER (driver = 'dap') AS dap,
           max(mean_value) FILTER (driver = 'tsp') AS tsp,
           max(mean_value) FILTER (driver = 'potash') AS potash
    FROM months LEFT JOIN driver_monthly_means USING (month_start)
    GROUP BY month_start
), unfilled AS (
    SELECT *,
           urea / nullif(fx_rate, 0) AS urea_rel,
           dap / nullif(fx_rate, 0) AS dap_rel,
           tsp / nullif(fx_rate, 0) AS tsp_rel,
           potash / nullif(fx_rate, 0) AS potash_rel
    FROM means
    LEFT JOIN (SELECT month_start, sum(tonnes) AS tonnes FROM official_lots GROUP BY ALL)
        USING (month_start)
)
SELECT month_start, coalesce(tonnes, 0)::DOUBLE AS volume_total,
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
WINDOW earlier AS (ORDER BY month_start ROWS UNBOUNDED PRECEDING),
       later AS (ORDER BY month_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)

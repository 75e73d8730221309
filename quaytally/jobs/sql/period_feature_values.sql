-- Imports and market series by day, quarter and year, with their lags and past means, unrounded.
-- uses: market_readings, official_lots
WITH runs (frequency, step, lags, spans) AS (
    VALUES ('day', INTERVAL 1 DAY, [60, 90], [30]),
           ('quarter', INTERVAL 3 MONTH, [1, 4], [2, 4]),
           ('year', INTERVAL 1 YEAR, [1], [2])
), volumes AS (
    SELECT frequency, step, date_trunc(frequency, lot_date)::DATE AS begins, sum(tonnes) AS tonnes
    FROM official_lots, runs
    WHERE lot_date IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT frequency, step, unnest(generate_series(min(begins), max(begins), step))::DATE AS begins
    FROM volumes
    GROUP BY frequency, step
), means AS (
    SELECT frequency, begins, coalesce(any_value(tonnes), 0)::DOUBLE AS volume_total,
           avg(value) FILTER (driver = 'freight' AND read_on >= begins) AS freight,
           avg(value) FILTER (driver = 'fx_rate' AND read_on >= begins) AS fx_rate,
           avg(value) FILTER (driver = 'enso' AND read_on <= begins) AS enso,
           avg(value) FILTER (driver = 'urea') AS urea,
           avg(value) FILTER (driver = 'dap') AS dap,
           avg(value) FILTER (driver = 'tsp') AS tsp,
           avg(value) FILTER (driver = 'potash') AS potash,
           urea / nullif(fx_rate, 0) AS urea_rel, dap / nullif(fx_rate, 0) AS dap_rel,
           tsp / nullif(fx_rate, 0) AS tsp_rel, potash / nullif(fx_rate, 0) AS potash_rel
    FROM periods
    LEFT JOIN volumes USING (frequency, step, begins)
    LEFT JOIN market_readings ON read_on >= date_trunc('month', begins) AND read_on < begins + step
    GROUP BY frequency, begins
), filled AS (
    SELECT frequency, begins, variable, row_number() OVER in_order AS n,
           coalesce(last_value(own IGNORE NULLS) OVER in_order,
                    arg_min(own, begins) OVER (PARTITION BY frequency, variable)) AS amount
    FROM means
    UNPIVOT INCLUDE NULLS (own FOR variable IN (COLUMNS(* EXCLUDE (frequency, begins))))
    WINDOW in_order AS (PARTITION BY frequency, variable ORDER BY begins)
), features AS (
    SELECT frequency, unnest([{feature: 'value', steps: [0]}]
                             || [{feature: 'lag_' || k, steps: [k]} FOR k IN lags]
                             || [{feature: 'mean_' || k, steps: range(1, k + 1)} FOR k IN spans],
                             max_depth := 2)
    FROM runs
), wanted AS (
    SELECT frequency, begins AS period_start, variable, feature, n - unnest(steps) AS n
    FROM filled JOIN features USING (frequency)
    WHERE feature = 'value' OR variable IN ('volume_total', 'freight', 'fx_rate', 'enso')
)
SELECT frequency, period_start, variable, feature,
       IF(count(amount) = count(*), avg(amount), NULL) AS feature_value
FROM wanted LEFT JOIN filled USING (frequency, variable, n)
GROUP BY ALL

-- Each series' simple model with the lowest mean MAPE, and its forecast for next month.
-- uses: forecast_backtest, series_monthly_volume
WITH best AS (
    SELECT port, product, model, count(mape) AS folds, avg(mape) AS mean_mape,
           (SELECT max(month_start) + INTERVAL 1 MONTH FROM series_monthly_volume)::DATE AS ahead
    FROM forecast_backtest
    WHERE mape IS NOT NULL
    GROUP BY port, product, model
    QUALIFY row_number() OVER (PARTITION BY port, product ORDER BY round(avg(mape), 9), model) = 1
)
SELECT port, product, model, folds, mean_mape, ahead AS month_start,
       round_even(greatest(0, CASE model
           WHEN 'last' THEN arg_max(tonnes, s.month_start)
           WHEN 'mean' THEN avg(tonnes)
           ELSE coalesce(avg(tonnes) FILTER (month(s.month_start) = month(ahead)), avg(tonnes))
       END), 6) AS forecast_tonnes
FROM best JOIN series_monthly_volume s USING (port, product)
GROUP BY port, product, model, folds, mean_mape, ahead

-- The errors of three simple forecasts on each series and fold.
-- uses: expanding_folds, series_monthly_volume
WITH months AS (
    SELECT *, month(month_start) AS month_no
    FROM expanding_folds JOIN series_monthly_volume USING (port, product)
), plain AS (
    SELECT port, product, fold_no, arg_max(tonnes, month_start) AS latest, avg(tonnes) AS mean
    FROM months
    WHERE month_start <= train_end
    GROUP BY ALL
), seasons AS (
    SELECT port, product, fold_no, month_no, avg(tonnes) AS seasonal
    FROM months
    WHERE month_start <= train_end
    GROUP BY ALL
), forecasts AS (
    SELECT port, product, fold_no, tonnes, unnest(['last', 'mean', 'seasonal']) AS model,
           unnest([latest, mean, coalesce(seasonal, mean)]) AS forecast
    FROM months JOIN plain USING (port, product, fold_no)
    LEFT JOIN seasons USING (port, product, fold_no, month_no)
    WHERE month_start BETWEEN test_start AND test_end
)
SELECT port, product, fold_no, model, count(nullif(tonnes, 0)) AS scored_months,
       round_even(avg(abs(tonnes - forecast) / abs(nullif(tonnes, 0))), 6) AS mape,
       round_even(sqrt(avg((tonnes - forecast) ** 2)), 6) AS rmse
FROM forecasts
GROUP BY ALL

-- Pearson's correlation of each series of 24 months or more with each lagged market driver.
-- uses: aligned_market_drivers, series_monthly_volume
WITH market AS (
    SELECT month_start AS read_in, unnest(['fx_rate', 'freight', 'enso']) AS name,
           unnest([fx_rate, freight, enso]) AS value
    FROM aligned_market_drivers
), months AS (
    SELECT *, unnest(['fx_rate', 'freight', 'enso']) AS driver
    FROM (SELECT *, unnest([0, 1, 2, 12]) AS lag_months
          FROM (SELECT * FROM series_monthly_volume
                QUALIFY count(*) OVER (PARTITION BY port, product) >= 24))
)
SELECT port, product, driver, lag_months, count(value) AS pairs,
       if(min(value) < max(value)
          AND min(tonnes) FILTER (value IS NOT NULL) < max(tonnes) FILTER (value IS NOT NULL),
          corr(tonnes, value), NULL) AS correlation
FROM months LEFT JOIN market ON name = driver AND read_in = month_start - to_months(lag_months)
GROUP BY ALL

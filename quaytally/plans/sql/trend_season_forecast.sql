-- A straight trend plus a calendar-month effect for each series, seven months ahead.
-- uses: series_monthly_volume
WITH observed AS (
    SELECT *, 12 * year(month_start) + month(month_start) AS t
    FROM series_monthly_volume
    WHERE lots > 0
), lines AS (
    SELECT port, product, regr_intercept(tonnes, t) AS a, regr_slope(tonnes, t) AS b,
           max(t) AS last_t
    FROM observed
    GROUP BY ALL
    HAVING count(*) >= 2
), effects AS (
    SELECT port, product, t % 12 AS season, avg(tonnes - a - b * t) AS effect
    FROM observed JOIN lines USING (port, product)
    GROUP BY ALL
), points AS (
    SELECT port, product, t, tonnes, a + b * t + coalesce(effect, 0) AS fitted
    FROM (SELECT *, t % 12 AS season
          FROM (SELECT port, product, t, tonnes FROM observed
                UNION ALL SELECT port, product, last_t + unnest(range(1, 8)), NULL FROM lines))
    JOIN lines USING (port, product)
    LEFT JOIN effects USING (port, product, season)
)
SELECT port, product, make_date((t - 1) // 12, (t - 1) % 12 + 1, 1) AS month_start,
       tonnes AS actual,
       round_even(round(fitted * 100, 5), 0) / 100 AS predicted,
       round_even(round((fitted - margin) * 100, 5), 0) / 100 AS lower_bound,
       round_even(round((fitted + margin) * 100, 5), 0) / 100 AS upper_bound
FROM (SELECT *, 1.2816 * stddev_samp(tonnes - fitted) OVER (PARTITION BY port, product) AS margin
      FROM points)

-- Each series' earlier tonnes and its means over the months before.
-- uses: series_monthly_volume
SELECT port, product, month_start, tonnes,
       lag(tonnes, 1) OVER series AS lag_1,
       lag(tonnes, 2) OVER series AS lag_2,
       lag(tonnes, 12) OVER series AS lag_12,
       if(row_number() OVER series > 3,
          round(avg(tonnes) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 6),
          NULL) AS mean_3,
       if(row_number() OVER series > 6,
          round(avg(tonnes) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 6),
          NULL) AS mean_6,
       if(row_number() OVER series > 12,
          round(avg(tonnes) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 6),
          NULL) AS mean_12
FROM series_monthly_volume
WINDOW series AS (PARTITION BY port, product ORDER BY month_start)

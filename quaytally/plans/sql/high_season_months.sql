-- Each series' calendar-month means against their median.
-- uses: series_monthly_volume
SELECT port, product, month_no, month_count,
       round_even(mean, 6) AS mean_tonnes,
       round_even(median(mean) OVER (PARTITION BY port, product), 6) AS median_tonnes,
       (mean_tonnes >= median_tonnes)::INT AS high_season
FROM (SELECT port, product, month(month_start)::INT AS month_no, count(*) AS month_count,
             avg(tonnes) AS mean
      FROM series_monthly_volume GROUP BY ALL)

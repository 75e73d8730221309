-- Each port's monthly rain per station, and the tonnes it discharged.
-- uses: official_lots, rain_records
SELECT clean_port AS port, month_start, stations, rain_mm, rainy_days,
       round_even(coalesce(weight, 0), 2)::DOUBLE AS tonnes
FROM (
    SELECT upper(trim(port, ' ')) AS clean_port,
           date_trunc('month', rain_date)::DATE AS month_start,
           count(DISTINCT station) AS stations, sum(rain) / count(DISTINCT station) AS rain_mm,
           count(DISTINCT rain_date) FILTER (rain > 0) AS rainy_days
    FROM rain_records
    WHERE is_last AND trim(port, ' ') <> ''
    GROUP BY ALL
)
LEFT JOIN (SELECT clean_port, month_start, sum(tonnes) AS weight FROM official_lots GROUP BY ALL)
    USING (clean_port, month_start)

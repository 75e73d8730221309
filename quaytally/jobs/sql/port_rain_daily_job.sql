-- Daily rain per station, from each request's last usable answer.
-- uses: rain_records
SELECT station, rain_date, count(*) AS readings, sum(rain)::DOUBLE AS rain_mm
FROM rain_records
WHERE is_last
GROUP BY ALL

-- Each station's wet hours, grouped into spells wherever they are at most three hours apart.
-- uses: rain_records
WITH hours AS (
    SELECT station, rain_date + to_hours(hour_no) AS wet_at, max(rain) AS most
    FROM rain_records
    WHERE hour_no IS NOT NULL AND rain > 0
    GROUP BY ALL
), marked AS (
    SELECT *, wet_at - INTERVAL 3 HOUR > lag(wet_at) OVER (PARTITION BY station ORDER BY wet_at)
                  AS begins
    FROM hours
)
SELECT station, min(wet_at) AS first_hour, max(wet_at) AS last_hour, count(*) AS wet_hours,
       sum(most)::DOUBLE AS rain_mm
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY station ORDER BY wet_at) AS spell_no
      FROM marked)
GROUP BY station, spell_no

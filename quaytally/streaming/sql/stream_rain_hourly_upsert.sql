-- Each station and hour's reading that was fetched last.
-- uses: rain_records
SELECT station, rain_date, hour_no, rain::DOUBLE AS rain_mm, response_id
FROM rain_records
WHERE hour_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, rain_date, hour_no
                           ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1

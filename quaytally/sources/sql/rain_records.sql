-- The dated records of all usable weather responses; `is_last` marks each request's last answer.
-- uses: rain_answers
SELECT * EXCLUDE (record, day_text, hour_text, rain_text)
FROM (
    SELECT *,
           trim(record ->> 'DT_MEDICAO', ' ') AS day_text,
           record ->> 'HR_MEDICAO' AS hour_text,
           trim(record ->> 'CHUVA', ' ') AS rain_text,
           CASE WHEN regexp_full_match(day_text,
                                       '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(left(day_text, 10) AS DATE) END AS rain_date,
           CASE WHEN regexp_full_match(hour_text, '([01]\d|2[0-3])00')
                THEN left(hour_text, 2)::INT END AS hour_no,
           CASE WHEN regexp_full_match(rain_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN rain_text::DECIMAL(24, 6) ELSE 0 END AS rain
    FROM (
        SELECT station, port, fetched_at, response_id,
               row_number() OVER (PARTITION BY station, start_day
                                  ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_last,
               unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM rain_answers
        WHERE usable
    )
)
WHERE rain_date IS NOT NULL

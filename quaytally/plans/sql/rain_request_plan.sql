-- The monthly requests from 2025-07-01 to 2026-06-25 for each station, and their state.
-- uses: rain_answers
WITH pieces AS (
    SELECT *, least(last_day(start_day), DATE '2026-06-25') AS end_day
    FROM (SELECT DISTINCT station,
                 unnest(range(DATE '2025-07-01', DATE '2026-06-25', INTERVAL 1 MONTH))::DATE
                     AS start_day
          FROM rain_responses)
)
SELECT station, start_day, end_day, count(response_id) AS attempts,
       CASE WHEN bool_or(usable) THEN 'done' WHEN attempts > 0 THEN 'failed' ELSE 'missing' END
           AS request_state
FROM pieces LEFT JOIN rain_answers USING (station, start_day, end_day)
GROUP BY station, start_day, end_day

-- Each call's positions, and how its berthing date moved between them.
-- uses: lineup_rows
SELECT call_id, min(position_date) AS first_position, max(position_date) AS last_position,
       count(*) AS positions,
       arg_min(berthing, position_date) AS first_etb, arg_max(berthing, position_date) AS last_etb,
       (last_etb - first_etb)::INT AS slip_days,
       count(*) FILTER (berthing <> berthing_before) AS etb_changes
FROM (
    SELECT call_id, position_date, max(etb) AS berthing,
           lag(max(etb)) OVER (PARTITION BY call_id ORDER BY position_date) AS berthing_before
    FROM lineup_rows
    WHERE agent = 'ATOL' AND call_id IS NOT NULL AND position_date IS NOT NULL AND etb IS NOT NULL
    GROUP BY call_id, position_date
)
GROUP BY call_id

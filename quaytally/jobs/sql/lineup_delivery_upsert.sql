-- Each agent, position and clean port with its latest delivery.
-- uses: lineup_rows
SELECT agent, position_date, clean_port AS port, received_at, count(*) AS row_count,
       round_even(sum(tonnes), 2)::DOUBLE AS tonnes
FROM lineup_rows
WHERE position_date IS NOT NULL AND clean_port IS NOT NULL
GROUP BY agent, position_date, clean_port, received_at
QUALIFY received_at = max(received_at) OVER (PARTITION BY agent, position_date, clean_port)

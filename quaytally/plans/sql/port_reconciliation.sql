-- Each agent's error at each port, for position 2026-06-11 and the month 2026-05.
-- uses: agent_names, lineup_rows, official_lots
WITH scheduled AS (
    SELECT agent, clean_port, clean_product, sum(tonnes) AS tonnes
    FROM lineup_rows
    WHERE position_date = DATE '2026-06-11' AND month_start = DATE '2026-05-01'
    GROUP BY ALL
), cleared AS (
    SELECT unnest((SELECT list(agent) FROM agent_names)) AS agent, clean_port, clean_product,
           sum(tonnes) AS tonnes
    FROM official_lots
    WHERE month_start = DATE '2026-05-01'
    GROUP BY clean_port, clean_product
), ports AS (
    SELECT agent, clean_port AS port,
           coalesce(sum(s.tonnes), 0) AS lineup,
           coalesce(sum(c.tonnes), 0) AS official,
           sum(abs(coalesce(s.tonnes, 0) - coalesce(c.tonnes, 0))) AS miss
    FROM scheduled s FULL JOIN cleared c USING (agent, clean_port, clean_product)
    WHERE clean_port IS NOT NULL AND clean_product IS NOT NULL
    GROUP BY ALL
)
SELECT agent, port,
       round_even(lineup, 2)::DOUBLE AS volume_lineup,
       round_even(official, 2)::DOUBLE AS volume_official,
       round_even(miss, 2)::DOUBLE AS abs_error,
       round_even(round(1e4 *
           CASE WHEN official > 0 THEN miss / official ELSE 0 END, 6), 0) / 1e4 AS wape,
       row_number() OVER (PARTITION BY port ORDER BY round_even(miss, 2), agent)::INT AS place
FROM ports

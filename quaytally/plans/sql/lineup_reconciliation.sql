-- Each agent's May tonnes at position 2026-06-11 against the official tonnes of 2026-05.
-- uses: agent_names, lineup_rows, official_lots
WITH scheduled AS (
    SELECT agent, product, sum(tonnes) AS tonnes
    FROM lineup_rows
    WHERE position_date = DATE '2026-06-11' AND month(etb) = 5 AND product IS NOT NULL
    GROUP BY ALL
), cleared AS (
    SELECT unnest((SELECT list(agent) FROM agent_names)) AS agent, product, sum(tonnes) AS tonnes
    FROM official_lots
    WHERE month_start = DATE '2026-05-01' AND product IS NOT NULL
    GROUP BY product
), cells AS (
    SELECT agent, product, coalesce(s.tonnes, 0) AS lineup, coalesce(c.tonnes, 0) AS official
    FROM scheduled s FULL JOIN cleared c USING (agent, product)
), lines AS (
    SELECT agent, product, false AS is_total, lineup, official,
           CASE WHEN official > 0 THEN (lineup - official) / official
                WHEN lineup > 0 THEN 1 ELSE 0 END AS share
    FROM cells
    UNION ALL
    SELECT agent, 'TOTAL', true, coalesce(sum(lineup), 0), coalesce(sum(official), 0),
           CASE WHEN sum(official) > 0 THEN sum(abs(lineup - official)) / sum(official) ELSE 0 END
    FROM agent_names LEFT JOIN cells USING (agent)
    GROUP BY agent
)
SELECT agent, product, is_total,
       round_even(lineup, 2)::DOUBLE AS volume_lineup,
       round_even(official, 2)::DOUBLE AS volume_official,
       round_even(lineup - official, 2)::DOUBLE AS discrepancy,
       round_even(round(1e4 * share, 6), 0) / 1e4 AS pct_disc
FROM lines

-- The cells on which the agents' outlooks are blended: each agent's tonnes and the official ones.
-- uses: lineup_rows, official_lots
WITH outlooks AS (
    SELECT agent, (date_trunc('month', position_date) + INTERVAL 1 MONTH)::DATE AS target,
           max(position_date) AS last_position
    FROM lineup_rows
    WHERE target IN (SELECT month_start FROM official_lots)
    GROUP BY agent, target
    QUALIFY count(*) OVER (PARTITION BY target) = 4
)
SELECT month_start, clean_port, clean_product,
       coalesce(sum(tonnes) FILTER (agent = 'ATOL'), 0)::DOUBLE AS ATOL,
       coalesce(sum(tonnes) FILTER (agent = 'BRISA'), 0)::DOUBLE AS BRISA,
       coalesce(sum(tonnes) FILTER (agent = 'CORAL'), 0)::DOUBLE AS CORAL,
       coalesce(sum(tonnes) FILTER (agent = 'DUNA'), 0)::DOUBLE AS DUNA,
       coalesce(sum(tonnes) FILTER (agent IS NULL), 0)::DOUBLE AS official
FROM (
    SELECT l.agent, month_start, clean_port, clean_product, tonnes
    FROM lineup_rows l
    JOIN outlooks o ON o.agent = l.agent AND last_position = position_date AND target = month_start
    UNION ALL
    SELECT NULL, month_start, clean_port, clean_product, tonnes
    FROM official_lots
    WHERE month_start IN (SELECT target FROM outlooks)
)
WHERE clean_port IS NOT NULL AND clean_product IS NOT NULL
GROUP BY ALL

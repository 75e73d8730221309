-- The groups whose tonnes differ between an agent's neighbouring positions.
-- uses: lineup_rows
WITH steps AS (
    SELECT *,
           lag(position_date) OVER (PARTITION BY agent ORDER BY position_date) AS previous_position
    FROM (SELECT DISTINCT agent, position_date FROM lineup_rows WHERE position_date IS NOT NULL)
    QUALIFY previous_position IS NOT NULL
), sums AS (
    SELECT agent AS listed_by, position_date AS listed_on, month_start,
           clean_port AS port, clean_product AS product, round_even(sum(tonnes), 2) AS tonnes
    FROM lineup_rows
    WHERE clean_port IS NOT NULL AND clean_product IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT * FROM steps JOIN sums ON listed_by = agent AND listed_on = previous_position
), later AS (
    SELECT * FROM steps JOIN sums ON listed_by = agent AND listed_on = position_date
)
SELECT agent, position_date, month_start, port, product, previous_position,
       coalesce(earlier.tonnes, 0)::DOUBLE AS tonnes_before,
       coalesce(later.tonnes, 0)::DOUBLE AS tonnes_after,
       round(tonnes_after - tonnes_before, 2) AS tonnes_change,
       CASE WHEN earlier.tonnes IS NULL THEN 'added'
            WHEN later.tonnes IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind
FROM earlier
FULL JOIN later USING (agent, position_date, previous_position, month_start, port, product)
WHERE month_start >= date_trunc('month', position_date) AND tonnes_change <> 0

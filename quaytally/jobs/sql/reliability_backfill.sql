-- Every position's error against the official month before it.
-- uses: lineup_rows, official_lots
WITH comparisons AS (
    SELECT *, (date_trunc('month', position_date) + to_months(lead_months))::DATE AS month_start
    FROM (SELECT DISTINCT agent, position_date, unnest([-1]) AS lead_months FROM lineup_rows)
    WHERE month_start IN (SELECT o.month_start FROM official_lots o)
), cells AS (
    SELECT agent, position_date, lead_months, product,
           sum(lineup) AS lineup, sum(official) AS official
    FROM (
        SELECT c.*, product, tonnes AS lineup, 0 AS official
        FROM comparisons c JOIN lineup_rows USING (agent, position_date, month_start)
        UNION ALL
        SELECT c.*, product, 0, tonnes FROM comparisons c JOIN official_lots USING (month_start)
    )
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT agent, position_date, month_start,
       count(product) AS products,
       round_even(coalesce(sum(lineup), 0), 2)::DOUBLE AS volume_lineup,
       round_even(coalesce(sum(official), 0), 2)::DOUBLE AS volume_official,
       round_even(round(1e4 *
           CASE WHEN sum(official) > 0 THEN sum(abs(lineup - official)) / sum(official)
                ELSE 0 END, 6), 0) / 1e4 AS wape
FROM comparisons LEFT JOIN cells USING (agent, position_date, lead_months)
GROUP BY ALL

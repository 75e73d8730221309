-- The main agent's position of 2026-04-16 against the official tonnes of March to May 2026.
-- uses: lineup_rows, official_lots
WITH sides AS (
    SELECT product, month(month_start) - 2 AS period_no, lineup, official
    FROM (
        SELECT product, month_start, tonnes AS lineup, 0 AS official
        FROM lineup_rows
        WHERE agent = 'ATOL' AND position_date = DATE '2026-04-16'
        UNION ALL SELECT product, month_start, 0, tonnes FROM official_lots
    )
    WHERE product IS NOT NULL AND month_start BETWEEN DATE '2026-03-01' AND DATE '2026-05-01'
)
SELECT coalesce(sides.product, 'TOTAL') AS product, grouping(sides.product) = 1 AS is_total,
       round_even(coalesce(sum(lineup) FILTER (period_no = 1), 0), 2)::DOUBLE AS lineup_1,
       round_even(coalesce(sum(official) FILTER (period_no = 1), 0), 2)::DOUBLE AS official_1,
       round_even(coalesce(sum(lineup - official) FILTER (period_no = 1), 0), 2)::DOUBLE AS diff_1,
       round_even(coalesce(sum(lineup) FILTER (period_no = 2), 0), 2)::DOUBLE AS lineup_2,
       round_even(coalesce(sum(official) FILTER (period_no = 2), 0), 2)::DOUBLE AS official_2,
       round_even(coalesce(sum(lineup - official) FILTER (period_no = 2), 0), 2)::DOUBLE AS diff_2,
       round_even(coalesce(sum(lineup) FILTER (period_no = 3), 0), 2)::DOUBLE AS lineup_3,
       round_even(coalesce(sum(official) FILTER (period_no = 3), 0), 2)::DOUBLE AS official_3,
       round_even(coalesce(sum(lineup - official) FILTER (period_no = 3), 0), 2)::DOUBLE AS diff_3
FROM sides
GROUP BY ROLLUP (sides.product)

-- Each position's tonnes for the month before it against that month's official tonnes.
-- uses: lineup_rows, official_lots
WITH scheduled AS (
    SELECT agent, position_date, month_start, product, sum(tonnes) AS lineup
    FROM lineup_rows
    WHERE product IS NOT NULL AND date_diff('month', month_start, position_date) = 1
    GROUP BY ALL
), cleared AS (
    SELECT month_start, product, sum(tonnes) AS weight FROM official_lots GROUP BY ALL
)
SELECT agent, position_date, product,
       round_even(lineup, 2)::DOUBLE AS volume_lineup,
       round_even(official, 2)::DOUBLE AS volume_official,
       round_even(lineup - official, 2)::DOUBLE AS discrepancy,
       round_even(round(1e4 *
           CASE WHEN official > 0 THEN (lineup - official) / official
                WHEN lineup > 0 THEN 1 ELSE 0 END, 6), 0) / 1e4 AS pct_disc
FROM (SELECT *, coalesce(weight, 0) AS official
      FROM scheduled LEFT JOIN cleared USING (month_start, product))

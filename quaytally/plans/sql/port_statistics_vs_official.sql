-- The ports' published tonnes by product against the official tonnes of the same port and month.
-- uses: official_lots, port_statistics_wide
WITH published AS (
    SELECT upper(trim(s.port, ' ')) AS port, date_trunc('month', report_month)::DATE AS month_start,
           upper(row_label) AS product, sum(tonnes::DECIMAL(24, 6)) AS weight
    FROM port_statistics_wide s
    WHERE report_kind = 'product' AND trim(s.port, ' ') <> '' AND report_month IS NOT NULL
    GROUP BY ALL
), cleared AS (
    SELECT *
    FROM (SELECT clean_port AS port, month_start, clean_product AS product, sum(tonnes) AS weight
          FROM official_lots WHERE clean_product IS NOT NULL GROUP BY ALL)
    SEMI JOIN published USING (port, month_start)
)
SELECT port, month_start, product,
       round_even(stated, 2)::DOUBLE AS tonnes_port,
       round_even(official, 2)::DOUBLE AS tonnes_official,
       round_even(stated - official, 2)::DOUBLE AS discrepancy,
       round_even(round(1e4 *
           CASE WHEN official > 0 THEN (stated - official) / official
                WHEN stated > 0 THEN 1 ELSE 0 END, 6), 0) / 1e4 AS pct_disc
FROM (SELECT port, month_start, product,
             coalesce(p.weight, 0) AS stated, coalesce(c.weight, 0) AS official
      FROM published p FULL JOIN cleared c USING (port, month_start, product))

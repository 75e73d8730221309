-- Scheduled tonnes of the watched products by agent, position and arrival month.
-- uses: lineup_rows
SELECT agent, position_date, month_start, count(*) AS row_count,
       round_even(sum(tonnes), 2)::DOUBLE AS tonnes
FROM lineup_rows
WHERE position_date IS NOT NULL AND etb IS NOT NULL AND clean_product IN ('MOP', 'MAP', 'UREA')
GROUP BY ALL

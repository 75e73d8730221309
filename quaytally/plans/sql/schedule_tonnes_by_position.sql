-- The main agent's tonnes by position, month, port and product; ports are trimmed after grouping.
-- uses: lineup_rows
SELECT position_date, strftime(month_start, '%Y-%m') AS ym, trim(l.port, ' ') AS port, product,
       round_even(sum(l.tonnes), 2)::DOUBLE AS tonnes
FROM lineup_rows l
WHERE agent = 'ATOL' AND position_date IS NOT NULL AND etb IS NOT NULL
  AND l.port IS NOT NULL AND product IS NOT NULL
GROUP BY position_date, month_start, l.port, product
HAVING sum(l.tonnes) <> 0

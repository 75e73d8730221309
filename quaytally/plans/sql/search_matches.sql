-- The line-up rows that match the default search.
-- uses: lineup_rows
SELECT *
FROM lineup_rows
WHERE etb BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  AND clean_product IN ('MOP', 'MAP', 'UREA')

-- The lines of the six reports.
-- uses: lineup_reconciliation, official_product_totals, top_discrepancies
SELECT 'summary' AS report, * RENAME (place AS line_no), false AS is_total
FROM top_discrepancies
UNION ALL BY NAME
SELECT 'comp_' || lower(agent) AS report, *,
       row_number() OVER (PARTITION BY agent ORDER BY is_total, abs(discrepancy) DESC, product)::INT
           AS line_no
FROM lineup_reconciliation
UNION ALL BY NAME
SELECT 'official_base' AS report, *, false AS is_total,
       row_number() OVER (ORDER BY volume_official DESC, product)::INT AS line_no
FROM official_product_totals

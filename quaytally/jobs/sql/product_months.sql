-- The observed months of the overall series and of each main product.
-- uses: official_lots
SELECT series, month_start, round_even(sum(tonnes), 2)::DOUBLE AS actual
FROM (
    SELECT 'GERAL' AS series, month_start, tonnes FROM official_lots
    UNION ALL
    SELECT upper(product), month_start, tonnes
    FROM official_lots
    WHERE upper(product) IN ('MOP', 'SAM', 'UREA', 'MAP', 'NP', 'SSP', 'TSP')
)
WHERE month_start IS NOT NULL
GROUP BY ALL

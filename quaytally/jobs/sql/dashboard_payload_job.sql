-- The records and tonnes of each dashboard dataset and agent.
-- uses: lineup_rows, official_lots, reconciliation_report_job
SELECT dataset, coalesce(listed_by, 'OFFICIAL') AS agent, count(*) AS records,
       count(*) FILTER (coalesce(product, '0') = '0') AS zero_products,
       round_even(sum(weight), 2)::DOUBLE AS tonnes
FROM (
    SELECT report AS dataset, agent AS listed_by, product,
           coalesce(volume_lineup, volume_official)::DECIMAL(24, 6) AS weight
    FROM reconciliation_report_job
    WHERE NOT is_total
    UNION ALL SELECT 'official_raw', NULL, product, tonnes FROM official_lots
    UNION ALL SELECT 'lineup_raw', agent, product, tonnes FROM lineup_rows
)
GROUP BY ALL

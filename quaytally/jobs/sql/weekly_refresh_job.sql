-- The number of records in each report, dataset and forecast series of the week of 2026-06-13.
-- uses: dashboard_payload_job, product_months, reconciliation_report_job
WITH reports AS (
    SELECT unnest(['summary', 'comp_atol', 'comp_brisa', 'comp_coral', 'comp_duna',
                   'official_base']) AS dataset
), expected AS (
    SELECT unnest(['reports', 'payload']) AS stage, dataset FROM reports
    UNION ALL SELECT 'payload', unnest(['official_raw', 'lineup_raw'])
    UNION ALL SELECT 'forecast', unnest(['GERAL', 'MOP', 'SAM', 'UREA', 'MAP', 'NP', 'SSP', 'TSP'])
), counts AS (
    SELECT 'reports' AS stage, report AS dataset, count(*) AS stored
    FROM reconciliation_report_job GROUP BY ALL
    UNION ALL SELECT 'payload', dataset, sum(records) FROM dashboard_payload_job GROUP BY ALL
    UNION ALL
    SELECT 'forecast', series, count(*) + 7 FROM product_months GROUP BY ALL HAVING count(*) >= 2
)
SELECT '11-06-2026' AS week_stamp, stage, dataset, coalesce(stored, 0)::BIGINT AS records
FROM expected LEFT JOIN counts USING (stage, dataset)

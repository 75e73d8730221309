-- The nutrient figures of two chosen periods, by month and whole, for chosen ports and products.
-- uses: lineup_rows, nutrient_mass_monthly, product_grades
WITH months AS (
    SELECT period_no, position,
           strftime(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)), '%Y-%m')
               AS month
    FROM (VALUES (1, DATE '2026-03-01', DATE '2026-05-01', DATE '2026-04-16'),
                 (2, DATE '2025-08-01', DATE '2025-11-01', DATE '2025-09-18'))
        AS periods (period_no, first_month, last_month, position)
), amounts AS (
    SELECT 'official' AS source, NULL AS position_date, ym AS month,
           upper(trim(port, ' ')) AS port, upper(trim(product, ' ')) AS product,
           tonnes::DECIMAL(30, 8) AS weight, mass_n::DECIMAL(30, 8) AS n,
           mass_p::DECIMAL(30, 8) AS p, mass_k::DECIMAL(30, 8) AS k
    FROM nutrient_mass_monthly
    UNION ALL
    SELECT 'schedule', position_date, strftime(etb, '%Y-%m'), clean_port, clean_product, tonnes,
           IF(nutrient = 'N', tonnes * grade, 0), IF(nutrient = 'P', tonnes * grade, 0),
           IF(nutrient = 'K', tonnes * grade, 0)
    FROM lineup_rows LEFT JOIN product_grades USING (clean_product)
    WHERE agent = 'ATOL' AND clean_port IS NOT NULL AND clean_product IS NOT NULL
), lines AS (
    SELECT *, unnest(['ports', 'products', 'both']) AS pick
    FROM (SELECT *, unnest(['official', 'schedule']) AS base FROM months)
), sums AS (
    SELECT pick, base, period_no, coalesce(l.month, 'ALL') AS ym,
           coalesce(sum(weight), 0)::DOUBLE AS tonnes, coalesce(sum(n), 0)::DOUBLE AS mass_n,
           coalesce(sum(p), 0)::DOUBLE AS mass_p, coalesce(sum(k), 0)::DOUBLE AS mass_k,
           nullif(sum(n + p + k), 0) AS together
    FROM lines l LEFT JOIN amounts a
        ON source = base AND a.month = l.month AND (base = 'official' OR position_date = position)
       AND (pick = 'products' OR port IN ('PORTO VUVEÇÁ', 'PORTO MÉNUKA'))
       AND (pick = 'ports' OR product IN ('MOP', 'MAP', 'UREA', 'DAP'))
    GROUP BY pick, base, period_no, ROLLUP (l.month)
)
SELECT * EXCLUDE (together),
       mass_n / together AS share_n, mass_p / together AS share_p, mass_k / together AS share_k,
       mass_n / nullif(tonnes, 0) AS avg_n, mass_p / nullif(tonnes, 0) AS avg_p,
       mass_k / nullif(tonnes, 0) AS avg_k
FROM sums

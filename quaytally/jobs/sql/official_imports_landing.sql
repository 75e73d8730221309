-- The official rows with a readable date, typed.
-- uses: official_lots
SELECT lot_date AS period_date, strftime(lot_date, '%Y-%m') AS ym, port, product, importer_id,
       tonnes::DOUBLE AS volume, n::DOUBLE AS n, p2o5::DOUBLE AS p2o5, k2o::DOUBLE AS k2o,
       plain_volume IS NULL AS volume_defaulted
FROM official_lots
WHERE lot_date IS NOT NULL

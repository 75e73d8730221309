-- The records of the nutrient payload for the week of 2026-06-13.
-- uses: nutrient_mass_monthly, schedule_tonnes_by_position
SELECT '11-06-2026' AS week_stamp, section, position_date, ym, port, product, tonnes,
       mass_n, mass_p, mass_k, coefficient
FROM (
    SELECT 'official' AS section, * FROM nutrient_mass_monthly
    UNION ALL BY NAME SELECT 'schedule' AS section, * FROM schedule_tonnes_by_position
    UNION ALL BY NAME
    SELECT 'coefficients' AS section,
           unnest(['SAM', 'UREA', 'MAP', 'NP', 'SSP', 'TSP', 'MOP']) AS product,
           unnest([0.21, 0.46, 0.52, 0.42, 0.20, 0.45, 0.60])::DOUBLE AS coefficient
)

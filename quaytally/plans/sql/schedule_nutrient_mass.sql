-- The main agent's scheduled nutrient tonnes, from fixed product coefficients.
-- uses: lineup_rows
SELECT position_date, strftime(month_start, '%Y-%m') AS ym, clean_port AS port,
       round_even(sum(l.tonnes), 2)::DOUBLE AS tonnes,
       round_even(sum(l.tonnes * n), 2)::DOUBLE AS mass_n,
       round_even(sum(l.tonnes * p), 2)::DOUBLE AS mass_p,
       round_even(sum(l.tonnes * k), 2)::DOUBLE AS mass_k,
       round_even(sum(if(n + p + k = 0, l.tonnes, 0)), 2)::DOUBLE AS unrated_tonnes
FROM (
    SELECT *,
           CASE clean_product WHEN 'SAM' THEN 0.21 WHEN 'UREA' THEN 0.46 ELSE 0 END AS n,
           CASE clean_product WHEN 'MAP' THEN 0.52 WHEN 'NP' THEN 0.42
                              WHEN 'SSP' THEN 0.20 WHEN 'TSP' THEN 0.45 ELSE 0 END AS p,
           CASE clean_product WHEN 'MOP' THEN 0.60 ELSE 0 END AS k
    FROM lineup_rows
) l
WHERE agent = 'ATOL' AND position_date IS NOT NULL AND etb IS NOT NULL
  AND clean_port IS NOT NULL AND clean_product IS NOT NULL
GROUP BY position_date, month_start, clean_port

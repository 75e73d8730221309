-- Official tonnes and nutrient masses by month, port and product as written.
-- uses: official_lots
SELECT strftime(month_start, '%Y-%m') AS ym, port, product,
       round_even(sum(lot.tonnes), 2)::DOUBLE AS tonnes,
       round_even(sum(lot.tonnes * n), 2)::DOUBLE AS mass_n,
       round_even(sum(lot.tonnes * p2o5), 2)::DOUBLE AS mass_p,
       round_even(sum(lot.tonnes * k2o), 2)::DOUBLE AS mass_k
FROM official_lots lot
WHERE month_start IS NOT NULL AND port IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
HAVING [sum(lot.tonnes), sum(lot.tonnes * n), sum(lot.tonnes * p2o5), sum(lot.tonnes * k2o)]
       <> [0, 0, 0, 0]

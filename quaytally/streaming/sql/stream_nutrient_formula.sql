-- Each clean port's monthly tonnes and volume-weighted formula.
-- uses: official_lots
SELECT month_start, clean_port AS port, count(*) AS lots,
       round_even(sum(lot.tonnes), 2)::DOUBLE AS tonnes,
       round_even(sum(lot.tonnes * n) / nullif(sum(lot.tonnes), 0), 6) AS avg_n,
       round_even(sum(lot.tonnes * p2o5) / nullif(sum(lot.tonnes), 0), 6) AS avg_p,
       round_even(sum(lot.tonnes * k2o) / nullif(sum(lot.tonnes), 0), 6) AS avg_k
FROM official_lots lot
WHERE month_start IS NOT NULL AND clean_port IS NOT NULL
GROUP BY month_start, clean_port

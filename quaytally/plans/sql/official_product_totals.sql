-- The official tonnes of 2026-05 by product as written.
-- uses: official_lots
SELECT product, round_even(sum(tonnes), 2)::DOUBLE AS volume_official
FROM official_lots
WHERE month_start = DATE '2026-05-01' AND product IS NOT NULL
GROUP BY product

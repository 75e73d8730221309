-- Product mix and average formula by port over the last five months, with subtotals.
-- uses: nutrient_mass_monthly
WITH sums AS (
    SELECT ['product', 'port', NULL, 'all'][grouping(port, product) + 1] AS grain, port, product,
           sum(tonnes::DECIMAL(24, 2)) AS weight, sum(mass_n::DECIMAL(24, 2)) AS n,
           sum(mass_p::DECIMAL(24, 2)) AS p, sum(mass_k::DECIMAL(24, 2)) AS k
    FROM (SELECT * FROM nutrient_mass_monthly QUALIFY dense_rank() OVER (ORDER BY ym DESC) <= 5)
    GROUP BY ROLLUP (port, product)
    HAVING count(*) > 0
)
SELECT grain, coalesce(sums.port, 'ALL') AS port, coalesce(product, 'ALL') AS product,
       weight::DOUBLE AS tonnes,
       weight / nullif(sum(weight) OVER (PARTITION BY grain, if(grain = 'product', sums.port, '')),
                       0) AS tonnes_share,
       n / nullif(weight, 0) AS avg_n,
       p / nullif(weight, 0) AS avg_p,
       k / nullif(weight, 0) AS avg_k
FROM sums

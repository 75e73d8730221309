-- Every clean port and product's lots and tonnes, from its first month to the last of any.
-- uses: official_lots
WITH named AS (
    SELECT clean_port AS port, clean_product AS product, month_start, tonnes AS weight
    FROM official_lots
    WHERE month_start IS NOT NULL AND clean_port IS NOT NULL AND clean_product IS NOT NULL
), months AS (
    SELECT port, product,
           unnest(generate_series(min(named.month_start), (SELECT max(a.month_start) FROM named a),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM named
    GROUP BY port, product
)
SELECT port, product, month_start, count(weight) AS lots,
       round_even(coalesce(sum(weight), 0), 2)::DOUBLE AS tonnes
FROM months LEFT JOIN named USING (port, product, month_start)
GROUP BY ALL

-- The main schedule's product mix at every position, beside the official mix of the same months.
-- uses: lineup_rows, official_lots, product_grades
WITH listed AS (
    SELECT * FROM lineup_rows WHERE agent = 'ATOL'
), sides AS (
    SELECT position_date, month_start, clean_port, clean_product, tonnes AS own, 0 AS cleared
    FROM listed
    UNION ALL
    SELECT position_date, month_start, clean_port, clean_product, 0, tonnes
    FROM official_lots JOIN (SELECT DISTINCT position_date FROM listed)
        ON datediff('month', month_start, position_date) IN (0, 1)
), mix AS (
    SELECT position_date, IF(grouping(clean_port) = 0, 'port', 'all') AS grain,
           coalesce(clean_port, 'ALL') AS port, clean_product,
           sum(own) AS own, sum(cleared) AS cleared
    FROM sides
    WHERE datediff('month', month_start, position_date) IN (0, 1)
      AND clean_port IS NOT NULL AND clean_product IS NOT NULL
    GROUP BY position_date, clean_product, ROLLUP (clean_port)
)
SELECT position_date, grain, port, clean_product AS product,
       own::DOUBLE AS tonnes, own / nullif(sum(own) OVER panel, 0) AS tonnes_share, nutrient,
       fed::DOUBLE AS mass, fed / nullif(sum(fed) OVER panel, 0) AS mass_share,
       cleared::DOUBLE AS official_tonnes,
       cleared / nullif(sum(cleared) OVER panel, 0) AS official_share
FROM (SELECT *, coalesce(own * grade, 0) AS fed
      FROM mix LEFT JOIN product_grades USING (clean_product))
WINDOW panel AS (PARTITION BY position_date, grain, port)

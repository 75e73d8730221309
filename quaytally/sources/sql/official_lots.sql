-- Every official row with its date, numbers and clean names.
SELECT * EXCLUDE (numbers, n, p2o5, k2o),
       date_trunc('month', lot_date)::DATE AS month_start,
       numbers[1] AS plain_volume,
       numbers[2] AS local_volume,
       coalesce(numbers[1], 0) AS tonnes,
       coalesce(numbers[3], 0) AS n,
       coalesce(numbers[4], 0) AS p2o5,
       coalesce(numbers[5], 0) AS k2o,
       nullif(upper(trim(port, ' ')), '') AS clean_port,
       nullif(upper(trim(product, ' ')), '') AS clean_product
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(trim(period_date, ' '),
                                       '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(left(trim(period_date, ' '), 10) AS DATE) END AS lot_date,
           [CASE WHEN regexp_full_match(trim(cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(cell AS DECIMAL(24, 6)) END
            FOR cell IN [volume, replace(replace(volume, '.', ''), ',', '.'), n, p2o5, k2o]
           ] AS numbers
    FROM official_imports
)

-- Every line-up row with its dates, tonnes and clean names.
-- uses: raw_lineups
SELECT * EXCLUDE (iso, slashed, position_date, etb, eta),
       iso[1] AS position_date,
       coalesce(iso[2], slashed[1]) AS etb,
       coalesce(iso[3], slashed[2]) AS eta,
       date_trunc('month', coalesce(iso[2], slashed[1]))::DATE AS month_start,
       coalesce(plain_quantity, 0) AS tonnes,
       nullif(upper(trim(port, ' ')), '') AS clean_port,
       nullif(upper(trim(product, ' ')), '') AS clean_product,
       upper(trim(stage, ' ')) AS clean_stage
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(trim(cell, ' '),
                                        '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 THEN try_cast(left(trim(cell, ' '), 10) AS DATE) END
            FOR cell IN [position_date, etb, eta]] AS iso,
           [CASE WHEN regexp_full_match(trim(cell, ' '), '\d\d?/\d\d?/\d{4}')
                 THEN coalesce(try(strptime(trim(cell, ' '), '%m/%d/%Y')),
                               try(strptime(trim(cell, ' '), '%d/%m/%Y')))::DATE END
            FOR cell IN [etb, eta]] AS slashed,
           CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(quantity AS DECIMAL(24, 6)) END AS plain_quantity
    FROM raw_lineups
)

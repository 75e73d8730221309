-- The freight index's closing prices by wall time, from 2020 on.
SELECT try_cast(left(trim(quote_time, ' '), 19) AS TIMESTAMP) AS quoted_at,
       if(isfinite(close_price), close_price, NULL) AS freight
FROM freight_quotes
WHERE regexp_full_match(trim(quote_time, ' '),
                        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d:\d\d)?')
  AND quoted_at >= TIMESTAMP '2020-01-01'

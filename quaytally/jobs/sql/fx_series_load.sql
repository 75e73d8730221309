-- Each day's exchange rate, from the good record that was fetched last.
-- uses: fx_answers
SELECT rate_date, rate_text::DOUBLE AS fx_rate, response_id
FROM (
    SELECT *, trim(record ->> 'data', ' ') AS day_text, trim(record ->> 'valor', ' ') AS rate_text,
           try(strptime(day_text, '%d/%m/%Y'))::DATE AS rate_date
    FROM (SELECT response_id, fetched_at, unnest(records) AS record,
                 generate_subscripts(records, 1) AS record_no
          FROM fx_answers WHERE usable)
)
WHERE rate_date IS NOT NULL AND regexp_full_match(day_text, '\d\d/\d\d/\d{4}')
  AND regexp_full_match(rate_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
QUALIFY row_number() OVER (PARTITION BY rate_date
                           ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1

-- Official totals by month, clean port and clean product, in one pass.
-- uses: official_lots
SELECT month_start, clean_port AS port, clean_product AS product, count(*) AS lots,
       round_even(sum(lot.tonnes), 2)::DOUBLE AS tonnes,
       round_even(sum(if(received_at >= month_start + INTERVAL 2 MONTH, lot.tonnes, 0)), 2)::DOUBLE
           AS late_tonnes,
       max(received_at) AS last_received
FROM official_lots lot
WHERE month_start IS NOT NULL AND clean_port IS NOT NULL AND clean_product IS NOT NULL
GROUP BY month_start, clean_port, clean_product

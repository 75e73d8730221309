-- Days from arrival to berthing by port and month, each call by its last listing.
-- uses: lineup_rows
SELECT clean_port AS port, month_start, count(*) AS calls, avg(etb - eta) AS mean_wait,
       median(etb - eta)::DOUBLE AS median_wait, max(etb - eta)::INT AS max_wait
FROM (
    SELECT *
    FROM lineup_rows
    WHERE agent = 'ATOL' AND call_id IS NOT NULL AND clean_port IS NOT NULL
      AND position_date IS NOT NULL AND etb - eta IS NOT NULL
      AND clean_stage IN ('BERTHED', 'SAILED')
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY position_date DESC, received_at DESC,
                                                             etb DESC, eta DESC, clean_port) = 1
)
WHERE etb >= eta
GROUP BY clean_port, month_start

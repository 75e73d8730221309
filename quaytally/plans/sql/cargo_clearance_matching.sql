-- Each agent's cargoes with the official lots nearest to them, and the lots that have none.
-- uses: lineup_rows, official_lots
WITH judged AS (
    SELECT agent, (date_trunc('month', position_date) - INTERVAL 1 MONTH)::DATE AS judged_month,
           max(position_date) AS list_date
    FROM lineup_rows
    WHERE agent IN ('ATOL', 'CORAL') AND judged_month IN (SELECT month_start FROM official_lots)
    GROUP BY ALL
), cargoes AS (
    SELECT l.agent, clean_port, clean_product, importer_id, etb AS cargo_date, sum(tonnes) AS listed
    FROM lineup_rows l
    JOIN judged j ON (l.agent, position_date, month_start) = (j.agent, list_date, judged_month)
    WHERE clean_port IS NOT NULL AND clean_product IS NOT NULL AND importer_id IS NOT NULL
    GROUP BY ALL
), assigned AS (
    SELECT agent, clean_port, clean_product, importer_id, tonnes,
           coalesce((SELECT arg_min(cargo_date, (abs(cargo_date - lot_date), cargo_date))
                     FROM cargoes c
                     WHERE c.agent = j.agent AND c.clean_port = o.clean_port
                       AND c.clean_product = o.clean_product AND c.importer_id = o.importer_id
                       AND abs(cargo_date - lot_date) <= 5), lot_date) AS cargo_date
    FROM official_lots o JOIN judged j ON month_start = judged_month
    WHERE clean_port IS NOT NULL AND clean_product IS NOT NULL AND importer_id IS NOT NULL
)
SELECT agent, clean_port AS port, clean_product AS product, importer_id, cargo_date,
       CASE WHEN listed IS NULL THEN 'unlisted'
            WHEN cleared IS NULL THEN 'not_cleared' ELSE 'matched' END AS outcome,
       coalesce(lot_count, 0) AS lots,
       round_even(coalesce(listed, 0), 2)::DOUBLE AS volume_lineup,
       round_even(coalesce(cleared, 0), 2)::DOUBLE AS volume_official
FROM cargoes
FULL JOIN (SELECT * EXCLUDE (tonnes), count(*) AS lot_count, sum(tonnes) AS cleared
           FROM assigned GROUP BY ALL)
    USING (agent, clean_port, clean_product, importer_id, cargo_date)

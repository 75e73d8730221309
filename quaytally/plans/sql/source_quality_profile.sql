-- Each source's faulty and repeated rows, and its range of dates.
-- uses: agent_names, lineup_rows, official_lots, raw_lineups
SELECT 'OFFICIAL' AS source_name,
       count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM official_imports)) AS repeated_rows,
       count(*) - count(lot_date) AS bad_dates,
       NULL::BIGINT AS bad_positions,
       count(*) - count(plain_volume) AS bad_tonnes,
       count(*) - count(product) AS null_products,
       count(product) FILTER (product IS DISTINCT FROM clean_product) AS unclean_products,
       min(lot_date) AS first_date,
       max(lot_date) AS last_date
FROM official_lots
UNION ALL
SELECT a.agent,
       count(l.agent),
       count(l.agent) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_lineups) r
                         WHERE r.agent = a.agent),
       count(l.agent) - count(etb),
       count(l.agent) - count(position_date),
       count(l.agent) - count(plain_quantity),
       count(l.agent) - count(product),
       count(product) FILTER (product IS DISTINCT FROM clean_product),
       min(etb),
       max(etb)
FROM agent_names a LEFT JOIN lineup_rows l ON l.agent = a.agent
GROUP BY a.agent

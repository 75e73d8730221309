-- The matches of the default search in total and by port, product, month and agent.
-- uses: search_matches
SELECT breakdown, label, count(*) AS row_count, count(DISTINCT vessel_id) AS vessels,
       round_even(sum(weight), 2)::DOUBLE AS tonnes,
       sum(weight) / nullif((SELECT sum(m.tonnes) FROM search_matches m), 0) AS tonnes_share
FROM (
    SELECT vessel_id, tonnes AS weight,
           unnest(['port', 'product', 'month', 'agent', 'total']) AS breakdown,
           unnest([coalesce(clean_port, '(none)'), clean_product, strftime(etb, '%Y-%m'), agent,
                   'ALL']) AS label
    FROM search_matches
)
GROUP BY breakdown, label

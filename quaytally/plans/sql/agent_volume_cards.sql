-- Each agent's tonnes, counts and five leading products at position 2026-06-11.
-- uses: lineup_rows
WITH listed AS (
    SELECT * FROM lineup_rows WHERE position_date = DATE '2026-06-11'
), leading_products AS (
    SELECT agent, list(clean_product ORDER BY weight DESC, clean_product)[:5] AS badges
    FROM (SELECT agent, clean_product, round_even(sum(tonnes), 2) AS weight
          FROM listed WHERE clean_product IS NOT NULL GROUP BY ALL)
    GROUP BY agent
)
SELECT agent, count(*) AS row_count, round_even(sum(listed.tonnes), 2)::DOUBLE AS tonnes,
       count(DISTINCT vessel_id) AS vessels,
       count(DISTINCT clean_port) AS ports,
       count(DISTINCT clean_product) AS products,
       coalesce(any_value(badges), []) AS top_products,
       greatest(count(DISTINCT clean_product) - 5, 0) AS more_products
FROM listed LEFT JOIN leading_products USING (agent)
GROUP BY agent

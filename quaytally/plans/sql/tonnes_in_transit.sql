-- The main agent's tonnes at sea and waiting, and their change since its previous position.
-- uses: lineup_rows
WITH listed AS (
    SELECT * FROM lineup_rows WHERE agent = 'ATOL' AND position_date IS NOT NULL
), steps AS (
    SELECT position_date, lag(position_date) OVER (ORDER BY position_date) AS previous_position
    FROM (SELECT DISTINCT position_date FROM listed)
), sums AS (
    SELECT position_date, clean_product AS product,
           sum(if(clean_stage = 'EXPECTED', tonnes, 0)) AS at_sea,
           sum(if(clean_stage = 'WAITING', tonnes, 0)) AS waiting,
           sum(tonnes) AS together, count(DISTINCT vessel_id) AS vessels
    FROM listed
    WHERE clean_product IS NOT NULL AND clean_stage IN ('EXPECTED', 'WAITING')
    GROUP BY position_date, clean_product
)
SELECT s.position_date, s.product,
       round_even(s.at_sea, 2)::DOUBLE AS tonnes_at_sea,
       round_even(s.waiting, 2)::DOUBLE AS tonnes_waiting,
       s.vessels,
       if(previous_position IS NULL, NULL,
          round_even(s.together - coalesce(p.together, 0), 2))::DOUBLE AS tonnes_change
FROM sums s JOIN steps USING (position_date)
LEFT JOIN sums p ON p.position_date = previous_position AND p.product = s.product

-- For each two agents, their ranges of berthing dates and their tonnes on the shared days.
-- uses: lineup_rows
WITH ranges AS (
    SELECT agent, min(etb) AS first_day, max(etb) AS last_day
    FROM lineup_rows
    WHERE etb IS NOT NULL
    GROUP BY agent
), pairs AS (
    SELECT a.agent AS agent_a, b.agent AS agent_b,
           a.first_day AS first_a, a.last_day AS last_a,
           b.first_day AS first_b, b.last_day AS last_b,
           if(first_a <= last_b AND first_b <= last_a, greatest(first_a, first_b), NULL)
               AS overlap_start,
           if(first_a <= last_b AND first_b <= last_a, least(last_a, last_b), NULL) AS overlap_end
    FROM ranges a JOIN ranges b ON a.agent < b.agent
)
SELECT *, coalesce(overlap_end - overlap_start + 1, 0)::INT AS overlap_days,
       (SELECT round_even(coalesce(sum(tonnes), 0), 2)::DOUBLE FROM lineup_rows
        WHERE agent = agent_a AND etb BETWEEN overlap_start AND overlap_end) AS tonnes_a,
       (SELECT round_even(coalesce(sum(tonnes), 0), 2)::DOUBLE FROM lineup_rows
        WHERE agent = agent_b AND etb BETWEEN overlap_start AND overlap_end) AS tonnes_b
FROM pairs

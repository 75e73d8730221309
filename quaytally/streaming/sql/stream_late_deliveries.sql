-- Each agent's rows by the week in which they came, with those that came late.
-- uses: lineup_rows
SELECT agent, date_trunc('week', received_at)::DATE AS week_start, count(*) AS row_count,
       count(*) - count(position_date) AS undated_rows,
       count(*) FILTER (received_at::DATE > position_date) AS late_rows,
       max(received_at::DATE - position_date)::INT AS max_delay
FROM lineup_rows
GROUP BY ALL

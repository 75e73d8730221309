-- Monthly official tonnes without and with the volumes written as local numbers.
-- uses: official_lots
SELECT month_start,
       count(plain_volume) AS plain_rows,
       count(local_volume) FILTER (plain_volume IS NULL) AS repaired_rows,
       count(*) - count(coalesce(plain_volume, local_volume)) AS unreadable_rows,
       round_even(sum(tonnes), 2)::DOUBLE AS tonnes_before,
       round_even(sum(coalesce(plain_volume, local_volume, 0)), 2)::DOUBLE AS tonnes_after
FROM official_lots
WHERE month_start IS NOT NULL
GROUP BY ALL

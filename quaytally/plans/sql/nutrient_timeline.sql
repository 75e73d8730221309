-- Official nutrient tonnes by month, with share and mean content.
-- uses: official_lots
SELECT strftime(month_start, '%Y-%m') AS ym, nutrient,
       round_even(sum(tonnes * content), 2)::DOUBLE AS mass,
       sum(tonnes * content) / nullif(sum(tonnes * (n + p2o5 + k2o)), 0) AS mass_share,
       sum(tonnes * content) / nullif(sum(tonnes), 0) AS mean_content
FROM (SELECT *, unnest(['N', 'P', 'K']) AS nutrient, unnest([n, p2o5, k2o]) AS content
      FROM official_lots)
WHERE month_start IS NOT NULL AND port IS NOT NULL AND product IS NOT NULL
GROUP BY ALL

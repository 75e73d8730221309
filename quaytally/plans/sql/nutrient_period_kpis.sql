-- Tonnes, nutrient shares and average formula of each base in its default range and a year before.
-- uses: nutrient_filter_metadata, nutrient_mass_monthly, schedule_nutrient_mass
WITH defaults AS (
    SELECT unnest(['official', 'schedule']) AS base,
           unnest([official_from, schedule_from]) AS first_ym,
           unnest([official_to, schedule_to]) AS last_ym
    FROM nutrient_filter_metadata
), periods AS (
    SELECT base, period_no,
           strftime((first_ym || '-01')::DATE - to_years(period_no - 1), '%Y-%m') AS from_ym,
           strftime((last_ym || '-01')::DATE - to_years(period_no - 1), '%Y-%m') AS to_ym
    FROM (SELECT *, unnest([1, 2]) AS period_no FROM defaults)
), positioned AS (
    SELECT *, (SELECT max(position_date) FROM schedule_nutrient_mass
               WHERE base = 'schedule' AND strftime(position_date, '%Y-%m') <= to_ym
              ) AS position_date
    FROM periods
), amounts AS (
    SELECT 'official' AS base, * FROM nutrient_mass_monthly
    UNION ALL BY NAME SELECT 'schedule' AS base, * FROM schedule_nutrient_mass
), sums AS (
    SELECT p.*, coalesce(sum(tonnes::DECIMAL(24, 2)), 0)::DOUBLE AS tonnes,
           sum(mass_n::DECIMAL(24, 2)) AS n, sum(mass_p::DECIMAL(24, 2)) AS p,
           sum(mass_k::DECIMAL(24, 2)) AS k
    FROM positioned p
    LEFT JOIN amounts a ON a.base = p.base AND a.ym BETWEEN from_ym AND to_ym
                       AND a.position_date IS NOT DISTINCT FROM p.position_date
    GROUP BY ALL
)
SELECT * EXCLUDE (n, p, k),
       n / nullif(n + p + k, 0) AS share_n,
       p / nullif(n + p + k, 0) AS share_p,
       k / nullif(n + p + k, 0) AS share_k,
       n / nullif(tonnes, 0) AS avg_n,
       p / nullif(tonnes, 0) AS avg_p,
       k / nullif(tonnes, 0) AS avg_k
FROM sums

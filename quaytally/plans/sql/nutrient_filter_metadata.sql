-- The nutrient dashboard's filter lists and default ranges.
-- uses: nutrient_mass_monthly, schedule_tonnes_by_position
WITH official AS (
    SELECT coalesce(list_sort(list(DISTINCT ym)), []) AS official_months,
           coalesce(list_sort(list(DISTINCT port) FILTER (port <> '')), []) AS official_ports,
           coalesce(list_sort(list(DISTINCT product) FILTER (product <> '')), [])
               AS official_products,
           coalesce(official_months[-5], min(ym)) AS official_from,
           max(ym) AS official_to
    FROM nutrient_mass_monthly
), schedule AS (
    SELECT coalesce(list_sort(list(DISTINCT position_date::VARCHAR)), []) AS schedule_positions,
           coalesce(list_sort(list(DISTINCT ym)), []) AS schedule_months,
           coalesce(list_sort(list(DISTINCT port) FILTER (port <> '')), []) AS schedule_ports,
           coalesce(list_sort(list(DISTINCT product) FILTER (product <> '')), [])
               AS schedule_products,
           max(position_date)::VARCHAR AS default_position,
           strftime(max(position_date) - INTERVAL 1 MONTH, '%Y-%m') AS schedule_from,
           strftime(max(position_date), '%Y-%m') AS schedule_to
    FROM schedule_tonnes_by_position
)
SELECT * FROM official POSITIONAL JOIN schedule

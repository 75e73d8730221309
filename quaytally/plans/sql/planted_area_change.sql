-- Each season's latest planted area against that of the season before.
WITH seasons AS (
    SELECT region_id, crop, season_year, arg_max(e.planted_area, survey_no) AS planted_area
    FROM crop_estimates e
    WHERE isfinite(e.planted_area)
    GROUP BY ALL
)
SELECT s.*, p.planted_area AS previous_area,
       s.planted_area / nullif(p.planted_area, 0) - 1 AS area_change
FROM seasons s
LEFT JOIN seasons p
    ON p.region_id = s.region_id AND p.crop = s.crop AND p.season_year = s.season_year - 1

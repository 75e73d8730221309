-- The latest estimate for each region, crop and season.
SELECT region_id, crop, season_year, survey_no, count(*) OVER season AS surveys,
       region_name, published_on, planted_area, production
FROM (SELECT DISTINCT * FROM crop_estimates)
WINDOW season AS (PARTITION BY region_id, crop, season_year)
QUALIFY survey_no = max(survey_no) OVER season

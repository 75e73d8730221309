-- Every series' months, and one more, with what was known when each began.
-- uses: fx_series_load, lineup_rows, series_monthly_volume
WITH months AS (
    SELECT port, product, month_start, tonnes FROM series_monthly_volume
    UNION ALL
    SELECT port, product, (max(month_start) + INTERVAL 1 MONTH)::DATE, NULL
    FROM series_monthly_volume
    GROUP BY port, product
), listed AS (
    SELECT *, (date_trunc('month', position_date) + INTERVAL 1 MONTH)::DATE AS coming
    FROM lineup_rows
    WHERE agent = 'ATOL'
), lists AS (
    SELECT * FROM listed
    WHERE received_at < coming
    QUALIFY rank() OVER (PARTITION BY clean_port, coming
                         ORDER BY position_date DESC, received_at DESC) = 1
), calendar AS (
    SELECT month_start,
           (SELECT arg_max(fx_rate, rate_date) FROM fx_series_load
            WHERE rate_date <= month_start - 60) AS fx_lag_60,
           (SELECT arg_max(fx_rate, rate_date) FROM fx_series_load
            WHERE rate_date <= month_start - 90) AS fx_lag_90,
           (SELECT sum(area)
            FROM (SELECT arg_max(e.planted_area, (season_year, survey_no)) AS area
                  FROM crop_estimates e
                  WHERE isfinite(e.planted_area) AND published_on < month_start
                  GROUP BY region_id, crop)) AS planted_area,
           (make_date(year(month_start) + (month(month_start) > 9)::INT, 9, 15) - month_start)::INT
               AS days_to_planting
    FROM (SELECT DISTINCT coming AS month_start FROM listed)
), schedules AS (
    SELECT m.*,
           round_even(coalesce(sum(l.tonnes) FILTER (
               clean_product = m.product AND l.month_start = m.month_start), 0), 2)::DOUBLE
               AS scheduled_tonnes,
           round_even(coalesce(sum(l.tonnes) FILTER (
               clean_product = m.product AND clean_stage = 'EXPECTED' AND vessel_id IS NOT NULL),
               0), 2)::DOUBLE AS transit_tonnes,
           count(DISTINCT vessel_id) FILTER (clean_stage = 'WAITING') AS queue_vessels
    FROM months m LEFT JOIN lists l ON clean_port = m.port AND coming = m.month_start
    GROUP BY ALL
)
SELECT * FROM schedules JOIN calendar USING (month_start)

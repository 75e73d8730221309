-- Lags, past means, calendar codes and the high-season flag of the aligned months.
-- uses: aligned_market_drivers
WITH seasons AS (
    SELECT month(month_start) AS month_no, avg(volume_total) AS mean_volume
    FROM aligned_market_drivers
    GROUP BY ALL
), features AS (
    SELECT month_start, volume_total,
           lag(volume_total, 1) OVER months AS volume_total_lag_1,
           lag(volume_total, 2) OVER months AS volume_total_lag_2,
           lag(volume_total, 12) OVER months AS volume_total_lag_12,
           avg(volume_total) OVER before_3 AS volume_total_mean_3,
           avg(volume_total) OVER before_6 AS volume_total_mean_6,
           avg(volume_total) OVER before_12 AS volume_total_mean_12,
           lag(fx_rate, 1) OVER months AS fx_rate_lag_1,
           lag(fx_rate, 2) OVER months AS fx_rate_lag_2,
           lag(fx_rate, 12) OVER months AS fx_rate_lag_12,
           avg(fx_rate) OVER before_3 AS fx_rate_mean_3,
           avg(fx_rate) OVER before_6 AS fx_rate_mean_6,
           avg(fx_rate) OVER before_12 AS fx_rate_mean_12,
           lag(freight, 1) OVER months AS freight_lag_1,
           lag(freight, 2) OVER months AS freight_lag_2,
           lag(freight, 12) OVER months AS freight_lag_12,
           avg(freight) OVER before_3 AS freight_mean_3,
           avg(freight) OVER before_6 AS freight_mean_6,
           avg(freight) OVER before_12 AS freight_mean_12,
           lag(enso, 1) OVER months AS enso_lag_1,
           lag(enso, 2) OVER months AS enso_lag_2,
           lag(enso, 12) OVER months AS enso_lag_12,
           avg(enso) OVER before_3 AS enso_mean_3,
           avg(enso) OVER before_6 AS enso_mean_6,
           avg(enso) OVER before_12 AS enso_mean_12,
           year(month_start)::INT AS year_no,
           month_no::INT AS month_no,
           quarter(month_start)::INT AS quarter_no,
           sin(2 * pi() * month_no / 12) AS month_sin,
           cos(2 * pi() * month_no / 12) AS month_cos,
           (mean_volume >= (SELECT median(mean_volume) FROM seasons))::INT AS high_season
    FROM aligned_market_drivers JOIN seasons ON month_no = month(month_start)
    WHERE fx_rate + freight + enso IS NOT NULL
    WINDOW months AS (ORDER BY month_start),
           before_3 AS (ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           before_6 AS (ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           before_12 AS (ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER months > 12
)
SELECT month_start,
       round_even(round(COLUMNS('^(volume_total|fx_rate|freight|enso).*') * 1e6, 3), 0) / 1e6
           AS "\0",
       year_no, month_no, quarter_no,
       round(month_sin, 6) AS month_sin, round(month_cos, 6) AS month_cos, high_season
FROM features

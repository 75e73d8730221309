-- All market series in one long table.
-- uses: enso_index_load, fertilizer_prices_load, freight_series_load, fx_series_load
SELECT 'freight' AS driver, quoted_at::DATE AS read_on, freight AS value FROM freight_series_load
UNION ALL SELECT 'fx_rate', rate_date, fx_rate FROM fx_series_load
UNION ALL SELECT 'enso', month_start, enso FROM enso_index_load
UNION ALL
SELECT unnest(['urea', 'dap', 'tsp', 'potash']), month_start, unnest([urea, dap, tsp, potash])
FROM fertilizer_prices_load

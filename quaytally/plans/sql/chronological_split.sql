-- The first 80% of each series' months for training, the rest for testing.
-- uses: series_monthly_volume
SELECT port, product, month_start,
       row_number() OVER (PARTITION BY port, product ORDER BY month_start)::INT AS month_index,
       tonnes,
       if(month_index <= count(*) OVER (PARTITION BY port, product) * 4 // 5, 'train', 'test')
           AS split_name
FROM series_monthly_volume

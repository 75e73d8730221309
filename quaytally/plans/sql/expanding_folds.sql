-- Five expanding folds for each series of at least six months.
-- uses: series_monthly_volume
SELECT port, product, fold_no,
       (n - (6 - fold_no) * (n // 6))::INT AS train_months,
       (n // 6)::INT AS test_months,
       train_start,
       (train_start + to_months(train_months - 1))::DATE AS train_end,
       (train_start + to_months(train_months))::DATE AS test_start,
       (train_start + to_months(train_months + test_months - 1))::DATE AS test_end
FROM (SELECT port, product, count(*) AS n, min(month_start) AS train_start,
             unnest([1, 2, 3, 4, 5]) AS fold_no
      FROM series_monthly_volume GROUP BY port, product)
WHERE n >= 6

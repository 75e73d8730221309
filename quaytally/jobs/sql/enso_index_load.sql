-- The ocean index by month, from each season's first line.
SELECT make_date(fields[2]::INT, month_no, 1) AS month_start, fields[1] AS season,
       CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN fields[4]::DOUBLE END AS enso
FROM (
    SELECT line_no, regexp_split_to_array(trim(line_text, E' \t'), '[ \t]+') AS fields,
           list_position(['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ',
                          'JJA', 'JAS', 'ASO', 'SON', 'OND', 'NDJ'], fields[1]) AS month_no
    FROM market_lines
    WHERE file_name = 'enso.txt'
)
WHERE len(fields) = 4 AND month_no IS NOT NULL AND regexp_full_match(fields[2], '\d{4}')
QUALIFY row_number() OVER (PARTITION BY fields[2], month_no ORDER BY line_no) = 1

-- The four fertilizer prices of each dated line of the price sheet.
WITH sheet AS (
    SELECT line_no,
           [trim(trim(cell, '"'), ' ')
            FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM market_lines
    WHERE file_name = 'prices.csv'
), lines AS (
    SELECT line_no,
           cells[coalesce(list_position(header, 'Data'), list_position(header, 'data'),
                          list_position(header, 'Date'), list_position(header, 'DATE'), 1)] AS code,
           [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN cell::DOUBLE END
            FOR cell IN [cells[list_position(header, name)]
                         FOR name IN ['Urea', 'DAP', 'TSP', 'Potassium chloride **']]] AS prices
    FROM (SELECT *, (SELECT h.cells FROM sheet h WHERE h.line_no = 5) AS header FROM sheet)
    WHERE line_no > 6
)
SELECT line_no, strptime(code, '%YM%m')::DATE AS month_start,
       prices[1] AS urea, prices[2] AS dap, prices[3] AS tsp, prices[4] AS potash
FROM lines
WHERE regexp_full_match(code, '\d{4}M(0[1-9]|1[0-2])') AND list_count(prices) > 0

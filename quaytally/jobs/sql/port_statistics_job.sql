-- One row per data row and header cell of the ports' statistics.
WITH statistics AS (
    SELECT DISTINCT doc_id, page_no, row_no,
           CASE WHEN file_name ILIKE '%OPERADORES%' THEN 'operator'
                WHEN file_name ILIKE '%IMPORTADOR%' THEN 'importer'
                WHEN file_name ILIKE '%PRODUTO%' THEN 'product' END AS report_kind,
           [trim(regexp_replace(coalesce(cell, ''), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ')
            FOR cell IN cells] AS texts
    FROM report_rows
    WHERE file_name ILIKE '%.pdf' AND report_kind IS NOT NULL AND NOT (page_no > 0 AND row_no = 0)
), headed AS (
    SELECT *, first_value(texts) OVER document AS header
    FROM statistics
    WINDOW document AS (PARTITION BY doc_id ORDER BY page_no, row_no)
    QUALIFY row_number() OVER document > 1
), cells AS (
    SELECT doc_id, page_no, row_no, col_no, report_kind, header[col_no + 1] AS column_name,
           coalesce(texts[col_no + 1], '') AS cell_text,
           trim(replace(replace(cell_text, '.', ''), ',', '.'), ' ') AS plain
    FROM (SELECT *, unnest(range(len(header)))::INT AS col_no FROM headed)
)
SELECT * EXCLUDE (plain),
       CASE WHEN col_no > 0 AND regexp_full_match(plain, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN plain::DOUBLE END AS cell_number
FROM cells

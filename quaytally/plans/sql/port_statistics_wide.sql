-- The statistics' named rows, with the figures found by their headers.
-- uses: port_statistics_job
SELECT doc_id, page_no, row_no, report_kind, port, report_month,
       first(cell_text) FILTER (col_no = 0) AS row_label,
       first(cell_number ORDER BY col_no) FILTER (column_name = 'NAVIOS') AS ships,
       first(cell_number ORDER BY col_no) FILTER (column_name = 'TONELADAS') AS tonnes,
       first(cell_number ORDER BY col_no) FILTER (column_name = 'DIAS ATRACADO') AS berth_days,
       first(cell_text ORDER BY col_no) FILTER (column_name = 'PARTICIPAÇÃO') AS share_text
FROM port_statistics_job
JOIN (SELECT DISTINCT doc_id, page_no, row_no, port, report_month FROM report_rows)
    USING (doc_id, page_no, row_no)
GROUP BY doc_id, page_no, row_no, report_kind, port, report_month
HAVING upper(row_label) NOT IN ('', 'TOTAL')

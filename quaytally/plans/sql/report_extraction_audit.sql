-- Each extracted document's repeated, ragged and blank rows, and its missing pages.
WITH headed AS (
    SELECT *, first_value(cells) OVER document AS header, row_number() OVER document AS line_no
    FROM (SELECT doc_id, page_no, row_no, cells, count(*) AS copies FROM report_rows GROUP BY ALL)
    WINDOW document AS (PARTITION BY doc_id ORDER BY page_no, row_no)
), gaps AS (
    SELECT doc_id, list(page_no ORDER BY page_no) AS pages
    FROM (SELECT doc_id, unnest(range(max(h.page_no)))::INT AS page_no
          FROM headed h GROUP BY doc_id)
    ANTI JOIN headed USING (doc_id, page_no)
    GROUP BY doc_id
)
SELECT doc_id, count(*) AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(DISTINCT page_no) AS page_count,
       coalesce((SELECT pages FROM gaps WHERE gaps.doc_id = headed.doc_id), []) AS missing_pages,
       max(len(header))::INT AS header_cells,
       count(*) FILTER (len(cells) <> len(header)) AS ragged_rows,
       count(*) FILTER (len([cell FOR cell IN cells
                             IF NOT regexp_full_match(' ' || cell, '[\s\v\x1c-\x1f\x85\pZ]+')]) = 0)
           AS blank_rows,
       count(*) FILTER (line_no > 1 AND cells IS NOT DISTINCT FROM header) AS repeated_headers
FROM headed
GROUP BY doc_id

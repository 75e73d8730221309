-- The exported rows of the default search.
-- uses: search_matches
SELECT agent, position_date, etb, port, product, tonnes::DOUBLE AS tonnes, vessel_id, remarks
FROM search_matches

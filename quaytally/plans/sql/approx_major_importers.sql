-- The importers with at least one in a hundred official lots.
SELECT importer_id, count(*) AS lots, (sum(count(*)) OVER ())::BIGINT AS total_lots
FROM official_imports
WHERE importer_id IS NOT NULL
GROUP BY importer_id
QUALIFY lots * 100 >= total_lots

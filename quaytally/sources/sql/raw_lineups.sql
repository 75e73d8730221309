-- All agents' rows as they came, stamped with the agent.
SELECT 'ATOL' AS agent, * RENAME (qtty AS quantity) FROM lineup_atol
UNION ALL BY NAME SELECT 'BRISA' AS agent, * RENAME (tonnage AS quantity) FROM lineup_brisa
UNION ALL BY NAME SELECT 'CORAL' AS agent, * FROM lineup_coral
UNION ALL BY NAME SELECT 'DUNA' AS agent, * RENAME (weight AS quantity) FROM lineup_duna

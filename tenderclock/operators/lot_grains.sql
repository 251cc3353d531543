-- Each lot at lot grain and at procedure grain.
SELECT id, procedure_id, 'lot' AS grain, id AS lot_id FROM lots
UNION ALL
SELECT id, procedure_id, 'procedure' AS grain, CAST(NULL AS BIGINT) AS lot_id FROM lots

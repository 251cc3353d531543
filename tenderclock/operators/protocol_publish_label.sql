-- Register label of every protocol row.
SELECT procedure_id, lot_id, subprocedure_id, status, type,
       CASE WHEN oos_id IS NULL AND oos_publish_status < 0 AND status = 9 THEN 'Удалён в ЕИС'
            WHEN oos_publish_status IN (-1, 1, 3) THEN 'Ожидает публикации в ЕИС'
            ELSE '' END AS label
FROM protocol

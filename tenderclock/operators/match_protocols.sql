-- Every final protocol fitting each task's lot, subprocedure and step status.
WITH t AS (
  SELECT t.id, t.procedure_id, t.lot_id, t.subprocedure_id, c.lots_count = 1 AS single_lot,
         v.status AS step_status
  FROM calendar_todos t
  LEFT JOIN (SELECT procedure_id, count(*) AS lots_count FROM lots GROUP BY procedure_id) c
         ON c.procedure_id = t.procedure_id
  LEFT JOIN procedure_steps ps ON ps.id = t.procedure_step_id
  LEFT JOIN vocab_procedure_steps v ON v.pseudo = ps.step_id)
SELECT t.id, pr.type AS protocol_type, pr.status AS protocol_status, pr.oos_id AS protocol_oos_id,
       pr.oos_publish_status AS protocol_oos_publish_status,
       CASE WHEN pr.procedure_id IS NULL THEN ''
            WHEN pr.oos_id IS NULL AND pr.oos_publish_status < 0 AND pr.status = 9 THEN 'Удалён в ЕИС'
            WHEN pr.oos_publish_status IN (-1, 1, 3) THEN 'Ожидает публикации в ЕИС'
            ELSE '' END AS label
FROM t
LEFT JOIN protocol pr
  ON pr.procedure_id = t.procedure_id
 AND (pr.lot_id IS NULL OR (t.single_lot AND pr.lot_id = t.lot_id))
 AND pr.subprocedure_id IS NOT DISTINCT FROM t.subprocedure_id
 AND pr.status IN (4, 9)
 AND (pr.type = t.step_status
      OR (t.step_status = 5 AND pr.type IN (5, 44, 45, 46, 47, 48, 501))
      OR (t.step_status = 3 AND pr.type IN (3, 83))
      OR (t.step_status = 6 AND pr.type IN (6, 62))
      OR (t.step_status = 45 AND pr.type = 502))

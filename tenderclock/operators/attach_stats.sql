-- Lot count of the task's procedure and bid count of its lot.
SELECT t.id, c.lots_count, c.lots_count = 1 AS single_lot, s.applics_count
FROM calendar_todos t
LEFT JOIN (SELECT procedure_id, count(*) AS lots_count FROM lots GROUP BY procedure_id) c
       ON c.procedure_id = t.procedure_id
LEFT JOIN lot_stats s ON s.lot_id = t.lot_id

-- Lot attributes of each task by lot id alone.
SELECT t.id, l.number AS lot_number, l.status AS lot_status, l.rpz_number, l.subject AS lot_name,
       l.actual AS lot_actual
FROM calendar_todos t LEFT JOIN lots l ON l.id = t.lot_id

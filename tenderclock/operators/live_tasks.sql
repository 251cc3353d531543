-- Tasks whose procedure and lot both exist and are current.
SELECT t.id FROM calendar_todos t
JOIN procedures p ON p.id = t.procedure_id AND p.actual
JOIN lots l ON l.id = t.lot_id AND l.actual

-- Typed tasks passing the trade-start rule.
SELECT t.id
FROM calendar_todos t
JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id
LEFT JOIN lots l ON l.id = t.lot_id
LEFT JOIN lot_stats s ON s.lot_id = t.lot_id
WHERE (ty.pseudo IS NOT NULL AND ty.pseudo <> 'trade-start')
   OR (ty.pseudo = 'trade-start'
       AND (coalesce(l.status IN (2, 12), false) OR coalesce(s.applics_count > 1, false)))
